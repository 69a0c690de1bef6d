"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

The landing tables are expected as views named after them. Times are
handled as epoch microseconds, so the results do not depend on the
connection's time zone. Each constant is a complete query; the shared
steps (clean rows, cube, per-bucket totals, scores) are spelled out once
below and composed into the queries that need them.
"""

from __future__ import annotations


def _bucket(col: str, seconds: int = 300) -> str:
    unit = seconds * 1_000_000
    return f"to_timestamp((epoch_us({col}) - (((epoch_us({col}) % {unit}) + {unit}) % {unit})) / 1000000.0)"


def _ts(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def _rate(num: str, den: str) -> str:
    return f"((20000 * ({num}) + ({den})) // (2 * ({den}))) / 10000.0::DOUBLE"


HOUR = "((epoch_us(bucket_5m) // 3600000000) % 24)::INTEGER"
MINUTE = "((epoch_us(bucket_5m) // 60000000) % 60)::INTEGER"
DAY = "(epoch_us(bucket_5m) // 86400000000)"

CLEAN = """clean AS (
  SELECT DISTINCT ON (attempt_id) * FROM payment_attempts
  WHERE event_ts IS NOT NULL AND user_id IS NOT NULL
)"""

CLEAN_EVENTS = """clean_events AS (
  SELECT DISTINCT ON (event_id) * FROM game_events
  WHERE event_ts IS NOT NULL AND user_id IS NOT NULL
)"""


def _cube(dims: str = "platform, app_version, region, provider",
          revenue: str = "sum(amount)") -> str:
    return f"""kpi AS (
  SELECT bucket_5m, {dims},
    {revenue} AS revenue,
    count(*) AS pay_attempts,
    count(*) FILTER (WHERE payment_status = 'success') AS pay_success,
    {_rate("count(*) FILTER (WHERE payment_status = 'success')", "count(*)")} AS pay_success_rate,
    count(DISTINCT user_id) AS dau_5m
  FROM (SELECT *, {_bucket("event_ts")} AS bucket_5m FROM clean)
  GROUP BY bucket_5m, {dims}
)"""


KPI = _cube()

TOTALS = """totals AS (
  SELECT bucket_5m, sum(revenue) AS revenue, sum(pay_attempts)::BIGINT AS pay_attempts,
    sum(pay_success)::BIGINT AS pay_success, sum(dau_5m)::BIGINT AS dau_5m,
    sum(pay_success)::DOUBLE / sum(pay_attempts) AS pay_success_rate
  FROM kpi GROUP BY bucket_5m
)"""

LONG = f"""long AS (
  SELECT bucket_5m, pay_attempts, 'pay_success_rate' AS metric, pay_success_rate AS actual,
    {HOUR} AS h, {MINUTE} AS m, {DAY} AS day FROM totals
  UNION ALL
  SELECT bucket_5m, pay_attempts, 'revenue' AS metric, revenue AS actual,
    {HOUR} AS h, {MINUTE} AS m, {DAY} AS day FROM totals
)"""

IN_SAMPLE = """anomaly AS (
  SELECT bucket_5m, metric, actual, baseline, std,
    (actual - baseline) / greatest(std, 1e-9) AS z_score,
    (actual - baseline) / greatest(std, 1e-9) < -3 AS is_anomaly,
    CASE WHEN actual IS NULL THEN NULL
         WHEN metric = 'pay_success_rate' THEN (baseline - actual) * pay_attempts * 50
         ELSE baseline - actual END AS impact_estimated
  FROM (SELECT *, avg(actual) OVER w AS baseline, coalesce(stddev_samp(actual) OVER w, 0) AS std
        FROM long WINDOW w AS (PARTITION BY metric, h, m))
)"""


def _trailing(center: str, source: str = "long", floors: str = "CASE WHEN metric = 'pay_success_rate' THEN 0.03 ELSE 1e-9 END") -> str:
    return f"""rolling AS (
  SELECT bucket_5m, metric, actual,
    CASE WHEN n_history >= 5 THEN center END AS baseline,
    CASE WHEN n_history >= 5 THEN sd END AS std,
    CASE WHEN n_history >= 5 AND actual IS NOT NULL THEN (actual - center) / greatest(sd, {floors}) END AS z_score,
    coalesce(CASE WHEN n_history >= 5 AND actual IS NOT NULL THEN (actual - center) / greatest(sd, {floors}) < -3 END, false) AS is_anomaly,
    CASE WHEN n_history >= 5 AND actual IS NOT NULL THEN
      CASE WHEN metric = 'pay_success_rate' THEN (center - actual) * pay_attempts * 50 ELSE center - actual END
    END AS impact_estimated,
    n_history
  FROM (SELECT *, count(actual) OVER w::INTEGER AS n_history, {center} OVER w AS center, stddev_samp(actual) OVER w AS sd
        FROM {source} WINDOW w AS (PARTITION BY metric, h, m ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING))
)"""


ROLLING = _trailing("avg(actual)")
ROLLING_MEDIAN = _trailing("quantile_cont(actual, 0.5)")

WINDOW = f"{_ts('2026-02-11 13:00:00')} AND {_ts('2026-02-11 14:00:00')}"
YESTERDAY = f"{_ts('2026-02-11 10:00:00')} AND {_ts('2026-02-11 11:00:00')}"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _slices(dims: str, bounds: str) -> str:
    lo, hi = bounds.split(" AND ")
    return _with(CLEAN, KPI) + f"""SELECT {dims}, sum(pay_attempts)::BIGINT AS attempts, sum(pay_success)::BIGINT AS success,
  {_rate("sum(pay_success)", "sum(pay_attempts)")} AS pay_success_rate
FROM kpi WHERE bucket_5m >= {lo} AND bucket_5m < {hi}
GROUP BY {dims} ORDER BY pay_success_rate"""


def _error_codes(bounds: str) -> str:
    lo, hi = bounds.split(" AND ")
    return _with(CLEAN) + f"""SELECT coalesce(error_code, 'SUCCESS') AS error_code, cnt FROM (
  SELECT error_code, count(*) AS cnt FROM clean WHERE event_ts >= {lo} AND event_ts < {hi} GROUP BY error_code)
ORDER BY cnt DESC"""


PV = "platform, app_version"
RPV = "region, platform, app_version"
PPV = "provider, platform, app_version"

INGEST_PAYMENTS = _with(CLEAN) + "SELECT * FROM clean"

INGEST_GAME_EVENTS = _with(CLEAN_EVENTS) + "SELECT * FROM clean_events"

PAYMENT_QUARANTINE = """SELECT DISTINCT ON (attempt_id) attempt_id,
  CASE WHEN event_ts IS NULL THEN 'missing_event_ts' ELSE 'missing_user_id' END AS reason,
  event_ts, user_id, received_ts
FROM payment_attempts WHERE event_ts IS NULL OR user_id IS NULL"""

HOURLY_EVENT_VOLUME = _with(CLEAN_EVENTS) + f"""SELECT {_bucket("event_ts", 3600)} AS h, count(*) AS cnt
FROM clean_events GROUP BY 1 ORDER BY 1"""

GOLD_KPI_5M = _with(CLEAN, KPI) + "SELECT * FROM kpi"

KPI_OVERALL = _with(CLEAN, KPI, TOTALS) + "SELECT * FROM totals"

DASHBOARD_TREND = _with(CLEAN, KPI, TOTALS) + """SELECT bucket_5m AS time_bucket, revenue,
  100.0 * pay_success / pay_attempts AS pay_success_rate_pct, pay_attempts, pay_success, dau_5m
FROM totals ORDER BY time_bucket"""

SEASONAL_BASELINE = _with(CLEAN, KPI, TOTALS) + f"""SELECT {HOUR} AS h, {MINUTE} AS m,
  avg(pay_success_rate) AS baseline_rate, stddev_samp(pay_success_rate) AS std_rate,
  avg(revenue) AS baseline_revenue, stddev_samp(revenue) AS std_revenue
FROM totals GROUP BY 1, 2"""

GOLD_ANOMALY = _with(CLEAN, KPI, TOTALS, LONG, IN_SAMPLE) + "SELECT * FROM anomaly"

RATE_ANOMALY = _with(CLEAN, KPI, TOTALS, LONG, IN_SAMPLE) + "SELECT * FROM anomaly WHERE metric = 'pay_success_rate'"

REVENUE_ANOMALY = _with(CLEAN, KPI, TOTALS, LONG, IN_SAMPLE) + "SELECT * FROM anomaly WHERE metric = 'revenue'"

ANOMALY_FEED = _with(CLEAN, KPI, TOTALS, LONG, IN_SAMPLE) + """SELECT bucket_5m AS anomaly_start, metric, actual, baseline,
  z_score, impact_estimated FROM anomaly WHERE is_anomaly ORDER BY anomaly_start"""

RCA_ANOMALY_WINDOWS = _with(CLEAN, KPI, TOTALS, LONG, IN_SAMPLE) + """SELECT bucket_5m, metric, actual, baseline,
  z_score, impact_estimated FROM anomaly WHERE is_anomaly ORDER BY bucket_5m"""

ANOMALY_SUMMARY = _with(CLEAN, KPI, TOTALS, LONG, IN_SAMPLE) + """SELECT
  (SELECT min(bucket_5m) FROM anomaly WHERE is_anomaly) AS window_start,
  (SELECT max(bucket_5m) FROM anomaly WHERE is_anomaly) AS window_end,
  (SELECT sum(impact_estimated) FROM anomaly WHERE is_anomaly) AS estimated_loss,
  (SELECT sum(dau_5m) FROM kpi WHERE bucket_5m IN (SELECT bucket_5m FROM anomaly WHERE is_anomaly))::BIGINT AS affected_dau"""

INCIDENT_SUMMARY = _with(CLEAN, KPI, TOTALS, LONG, IN_SAMPLE) + """SELECT min(bucket_5m) AS window_start,
  max(bucket_5m) AS window_end, sum(impact_estimated) AS estimated_impact FROM anomaly WHERE is_anomaly"""

ROLLING_ANOMALY = _with(CLEAN, KPI, TOTALS, LONG, ROLLING) + "SELECT * FROM rolling"

ROLLING_MEDIAN_ANOMALY = _with(CLEAN, KPI, TOTALS, LONG, ROLLING_MEDIAN) + "SELECT * FROM rolling"

SETTLED_LONG = f"""settled AS (
  SELECT bucket_5m, count(*) AS pay_attempts, 'settled_revenue' AS metric,
    coalesce(sum(amount) FILTER (WHERE payment_status = 'success'), 0)::DOUBLE AS actual,
    {HOUR} AS h, {MINUTE} AS m, {DAY} AS day
  FROM (SELECT *, {_bucket("event_ts")} AS bucket_5m FROM clean) GROUP BY bucket_5m
)"""

ROLLING_ANOMALY_SETTLED = _with(CLEAN, SETTLED_LONG, _trailing("avg(actual)", "settled", "1e-9")) + "SELECT * FROM rolling"

RATE_SLICES = _slices(PV, WINDOW)
RATE_SLICES_REGION = _slices(RPV, WINDOW)
RATE_SLICES_PROVIDER = _slices(PPV, WINDOW)
RCA_RATE_SLICES_YESTERDAY = _slices(PV, YESTERDAY)
RCA_REGION_SLICES_YESTERDAY = _slices(RPV, YESTERDAY)
RCA_PROVIDER_SLICES_YESTERDAY = _slices(PPV, YESTERDAY)
ERROR_CODE_RANKING = _error_codes(WINDOW)
RCA_ERROR_CODES_YESTERDAY = _error_codes(YESTERDAY)

FAILURE_SAMPLES = _with(CLEAN) + f"""SELECT event_ts, user_id, provider, payment_status, error_code, amount
FROM clean WHERE event_ts >= {_ts('2026-02-11 13:00:00')} AND event_ts < {_ts('2026-02-11 14:00:00')}
  AND payment_status = 'fail'
ORDER BY event_ts, attempt_id LIMIT 20"""

AFFECTED_USERS = _with(CLEAN) + f"""SELECT user_id, count(*) AS failures, sum(amount) AS failed_amount,
  min(event_ts) AS first_failure
FROM clean WHERE event_ts >= {_ts('2026-02-11 13:00:00')} AND event_ts < {_ts('2026-02-11 14:00:00')}
  AND payment_status = 'fail'
GROUP BY user_id"""

DEVICE_SLICES = _with(CLEAN_EVENTS) + f"""SELECT device_model, platform,
  count(*) FILTER (WHERE event_name = 'purchase_success') AS successes,
  count(*) FILTER (WHERE event_name = 'purchase_fail') AS failures,
  {_rate("count(*) FILTER (WHERE event_name = 'purchase_success')", "count(*)")} AS rate
FROM clean_events
WHERE event_ts >= {_ts('2026-02-11 13:00:00')} AND event_ts < {_ts('2026-02-11 14:00:00')}
  AND event_name IN ('purchase_success', 'purchase_fail')
GROUP BY device_model, platform ORDER BY rate"""

SLICE_TREND = _with(CLEAN, KPI) + f"""SELECT bucket_5m AS time_bucket, sum(revenue) AS revenue,
  100.0 * sum(pay_success) / sum(pay_attempts) AS pay_success_rate_pct,
  sum(pay_attempts)::BIGINT AS pay_attempts, sum(pay_success)::BIGINT AS pay_success, sum(dau_5m)::BIGINT AS dau_5m
FROM kpi WHERE platform = 'iOS' AND app_version = '1.3.0' AND region = 'SG'
  AND bucket_5m >= {_ts('2026-02-11 12:00:00')} AND bucket_5m < {_ts('2026-02-11 15:00:00')}
GROUP BY bucket_5m ORDER BY time_bucket"""

KPI_5M_SETTLED = _with(CLEAN, _cube(revenue="coalesce(sum(amount) FILTER (WHERE payment_status = 'success'), 0)::DOUBLE")) + "SELECT * FROM kpi"

KPI_5M_BY_CURRENCY = _with(CLEAN, _cube(dims="platform, app_version, region, provider, currency")) + "SELECT * FROM kpi"

EXACT_DAU_PER_BUCKET = _with(CLEAN, KPI) + f"""SELECT e.bucket_5m, e.dau_exact, c.dau_cell_sum FROM
  (SELECT {_bucket("event_ts")} AS bucket_5m, count(DISTINCT user_id) AS dau_exact FROM clean GROUP BY 1) e
  JOIN (SELECT bucket_5m, sum(dau_5m)::BIGINT AS dau_cell_sum FROM kpi GROUP BY 1) c USING (bucket_5m)"""

BASELINE_BY_DAY = f"""alert_baseline AS (
  SELECT (DATE '1970-01-01' + d.day::INTEGER) AS day, r.h, r.m,
    count(*)::INTEGER AS n_history, avg(r.rate) AS baseline, stddev_samp(r.rate) AS std
  FROM (SELECT DISTINCT {DAY} AS day FROM totals) d
  JOIN (SELECT {DAY} AS day, {HOUR} AS h, {MINUTE} AS m, pay_success_rate AS rate FROM totals) r
    ON r.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY 1, 2, 3
)"""

ALERT_BASELINE = _with(CLEAN, KPI, TOTALS, BASELINE_BY_DAY) + "SELECT * FROM alert_baseline"


def _parse_bound(col: str) -> str:
    x = f"trim({col})"
    return f"""CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
      AND substr({x}, 12, 2) < '24' AND substr({x}, 15, 2) < '60' AND (length({x}) = 16 OR substr({x}, 18, 2) < '60')
    THEN to_timestamp(epoch_us(try_strptime(replace({x}, 'T', ' ') || CASE WHEN length({x}) = 16 THEN ':00' ELSE '' END,
                                            '%Y-%m-%d %H:%M:%S')) / 1000000.0) END"""


REQUEST_WINDOWS = f"""windows AS (
  SELECT request_id, window_start, window_end, reason IS NULL AS is_valid, reason FROM (
    SELECT *, CASE WHEN window_start IS NULL THEN 'unparsable_start'
                   WHEN window_end IS NULL THEN 'unparsable_end'
                   WHEN window_start >= window_end THEN 'empty_or_reversed' END AS reason
    FROM (SELECT request_id, {_parse_bound("window_start")} AS window_start,
                 {_parse_bound("window_end")} AS window_end FROM drill_requests))
)"""

DRILL_REQUEST_WINDOWS = _with(REQUEST_WINDOWS) + "SELECT * FROM windows"

DRILL_REQUEST_REGION_SLICES = _with(CLEAN, KPI, REQUEST_WINDOWS) + f"""SELECT w.request_id, region, platform, app_version,
  sum(pay_attempts)::BIGINT AS attempts, sum(pay_success)::BIGINT AS success,
  {_rate("sum(pay_success)", "sum(pay_attempts)")} AS pay_success_rate
FROM windows w JOIN kpi k ON k.bucket_5m >= w.window_start AND k.bucket_5m < w.window_end
WHERE w.is_valid GROUP BY w.request_id, region, platform, app_version"""

DRILL_REQUEST_ERROR_CODES = _with(CLEAN, REQUEST_WINDOWS) + """SELECT request_id, coalesce(error_code, 'SUCCESS') AS error_code, cnt
FROM (SELECT w.request_id, c.error_code, count(*) AS cnt
      FROM windows w JOIN clean c ON c.event_ts >= w.window_start AND c.event_ts < w.window_end
      WHERE w.is_valid GROUP BY w.request_id, c.error_code)"""


def _ranked_failures(key: str, source: str) -> str:
    return f"""SELECT {key}, rank, attempt_id, event_ts, user_id, provider, payment_status, error_code, amount FROM (
  SELECT s.{key}, row_number() OVER (PARTITION BY s.{key} ORDER BY c.event_ts, c.attempt_id)::INTEGER AS rank, c.*
  FROM {source} s JOIN clean c ON c.event_ts >= s.window_start AND c.event_ts < s.window_end
  WHERE c.payment_status = 'fail')
WHERE rank <= 20"""


DRILL_REQUEST_FAILURE_SAMPLES = _with(CLEAN, REQUEST_WINDOWS) + _ranked_failures(
    "request_id", "(SELECT * FROM windows WHERE is_valid)")

INTERVALS = """flag_buckets AS (
  SELECT bucket_5m, max(impact_estimated) AS imp FROM rolling WHERE is_anomaly GROUP BY bucket_5m
),
steps AS (
  SELECT *, CASE WHEN lag(bucket_5m) OVER (ORDER BY bucket_5m) IS NULL
                   OR epoch_us(bucket_5m) - epoch_us(lag(bucket_5m) OVER (ORDER BY bucket_5m)) > 600000000
              THEN 1 ELSE 0 END AS new FROM flag_buckets
),
grouped AS (
  SELECT *, sum(new) OVER (ORDER BY bucket_5m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM steps
),
incidents AS (
  SELECT min(bucket_5m) AS incident, min(bucket_5m) AS window_start,
    to_timestamp(epoch_us(max(bucket_5m)) / 1000000.0 + 300) AS window_end,
    count(*) AS n_buckets, sum(imp) AS impact
  FROM grouped GROUP BY g
)"""

DETECT = (CLEAN, KPI, TOTALS, LONG, ROLLING, INTERVALS)

ANOMALY_INTERVALS = _with(*DETECT) + "SELECT * FROM incidents"

AFFECTED_DAU_SHARE = _with(*DETECT) + """SELECT incident, affected, dau, affected::DOUBLE / dau AS share FROM (
  SELECT i.incident,
    (SELECT count(DISTINCT c.user_id) FROM clean c
      WHERE c.event_ts >= i.window_start AND c.event_ts < i.window_end) AS affected,
    (SELECT count(DISTINCT c.user_id) FROM clean c
      WHERE epoch_us(c.event_ts) // 86400000000 BETWEEN epoch_us(i.window_start) // 86400000000
            AND (epoch_us(i.window_end) - 1) // 86400000000) AS dau
  FROM incidents i)"""

METRIC_DROP = _with(*DETECT) + """, q AS (
  SELECT i.incident, r.metric, r.actual, r.baseline, t.pay_attempts, t.pay_success
  FROM incidents i JOIN rolling r ON r.bucket_5m >= i.window_start AND r.bucket_5m < i.window_end
  JOIN totals t ON t.bucket_5m = r.bucket_5m
  WHERE r.actual IS NOT NULL AND r.baseline IS NOT NULL
), agg AS (
  SELECT incident, metric,
    CASE WHEN metric = 'pay_success_rate' THEN sum(pay_success)::DOUBLE / sum(pay_attempts) ELSE sum(actual) END AS actual,
    CASE WHEN metric = 'pay_success_rate' THEN sum(baseline * pay_attempts) / sum(pay_attempts) ELSE sum(baseline) END AS baseline
  FROM q GROUP BY incident, metric
), skeleton AS (
  SELECT incident, 'pay_success_rate' AS metric FROM incidents UNION ALL SELECT incident, 'revenue' FROM incidents
)
SELECT s.incident, s.metric, a.actual, a.baseline,
  CASE WHEN a.baseline <> 0 THEN 100.0 * (a.actual - a.baseline) / a.baseline END AS change_pct
FROM skeleton s LEFT JOIN agg a ON a.incident = s.incident AND a.metric = s.metric"""

EARLIER_BUCKETS = """earlier AS (
  SELECT DISTINCT incident, bu - k * 86400000000 AS us FROM
    (SELECT incident, unnest(generate_series(epoch_us(window_start), epoch_us(window_end) - 300000000, 300000000)) AS bu
     FROM incidents) b, range(1, 8) t(k)
)"""

SLICES = """phased AS (
  SELECT i.incident, 'B' AS ph, k.* FROM incidents i JOIN kpi k ON k.bucket_5m >= i.window_start AND k.bucket_5m < i.window_end
  UNION ALL
  SELECT e.incident, 'C' AS ph, k.* FROM earlier e JOIN kpi k ON epoch_us(k.bucket_5m) = e.us
),
fam AS (
  SELECT incident, ph, 'region' AS family, region AS slice_value, platform, app_version, pay_attempts, pay_attempts - pay_success AS fails FROM phased
  UNION ALL
  SELECT incident, ph, 'provider' AS family, provider AS slice_value, platform, app_version, pay_attempts, pay_attempts - pay_success AS fails FROM phased
),
agg AS (
  SELECT incident, family, slice_value, platform, app_version,
    coalesce(sum(pay_attempts) FILTER (WHERE ph = 'B'), 0)::BIGINT AS attempts,
    coalesce(sum(fails) FILTER (WHERE ph = 'B'), 0)::BIGINT AS failures,
    count(*) FILTER (WHERE ph = 'B') AS b_rows,
    coalesce(sum(pay_attempts) FILTER (WHERE ph = 'C'), 0)::BIGINT AS earlier_attempts,
    coalesce(sum(fails) FILTER (WHERE ph = 'C'), 0)::BIGINT AS earlier_failures
  FROM fam GROUP BY incident, family, slice_value, platform, app_version
),
overall AS (
  SELECT incident, family, CASE WHEN sum(earlier_attempts) > 0 THEN sum(earlier_failures)::DOUBLE / sum(earlier_attempts) END AS rate
  FROM agg GROUP BY incident, family
),
slices AS (
  SELECT a.incident, a.family, a.slice_value, a.platform, a.app_version, a.attempts, a.failures,
    a.failures::DOUBLE / a.attempts AS fail_rate, a.earlier_attempts, a.earlier_failures,
    CASE WHEN a.earlier_attempts > 0 THEN a.earlier_failures::DOUBLE / a.earlier_attempts ELSE o.rate END AS earlier_fail_rate,
    a.failures - a.attempts * (CASE WHEN a.earlier_attempts > 0 THEN a.earlier_failures::DOUBLE / a.earlier_attempts ELSE o.rate END) AS excess_failures
  FROM agg a JOIN overall o ON o.incident = a.incident AND o.family = a.family
  WHERE a.b_rows > 0
)"""

SPIKES = """spikes_base AS (
  SELECT n.incident, n.error_code, n.cnt, n.cnt::DOUBLE / tb.attempts AS share, tb.attempts,
    coalesce(e.cnt, 0) AS earlier_cnt,
    CASE WHEN coalesce(tc.n, 0) > 0 THEN coalesce(e.cnt, 0)::DOUBLE / tc.n END AS earlier_share
  FROM (SELECT incident, error_code, count(*) AS cnt FROM pb WHERE error_code IS NOT NULL GROUP BY 1, 2) n
  JOIN (SELECT incident, count(*) AS attempts FROM pb GROUP BY 1) tb ON tb.incident = n.incident
  LEFT JOIN (SELECT incident, error_code, count(*) AS cnt FROM pc GROUP BY 1, 2) e
    ON e.incident = n.incident AND e.error_code = n.error_code
  LEFT JOIN (SELECT incident, count(*) AS n FROM pc GROUP BY 1) tc ON tc.incident = n.incident
),
spikes AS (
  SELECT incident, error_code, cnt, share, earlier_cnt, earlier_share,
    CASE WHEN earlier_share <> 0 THEN share / earlier_share END AS lift,
    cnt - attempts * coalesce(earlier_share, 0) AS excess_failures
  FROM spikes_base
)"""

PAYMENT_PHASES = f"""pb AS (SELECT i.incident, c.error_code FROM incidents i JOIN clean c ON c.event_ts >= i.window_start AND c.event_ts < i.window_end),
pc AS (SELECT e.incident, c.error_code FROM earlier e JOIN clean c ON epoch_us({_bucket("c.event_ts")}) = e.us)"""

SLICE_COMPARISON = _with(*DETECT, EARLIER_BUCKETS, SLICES) + "SELECT * FROM slices"

ERROR_CODE_SPIKE = _with(*DETECT, EARLIER_BUCKETS, PAYMENT_PHASES, SPIKES) + "SELECT * FROM spikes"

CARDS = """cands AS (
  SELECT incident, family, coalesce(slice_value, 'NULL') || ' / ' || coalesce(platform, 'NULL') || ' / '
           || coalesce(app_version, 'NULL') AS cause,
    slice_value AS cause_value, excess_failures FROM slices WHERE excess_failures > 0
  UNION ALL
  SELECT incident, 'error_code', error_code, error_code, excess_failures FROM spikes WHERE excess_failures > 0
),
winners AS (
  SELECT * FROM cands QUALIFY row_number() OVER (PARTITION BY incident, family ORDER BY excess_failures DESC, cause) = 1
),
cards AS (
  SELECT incident, row_number() OVER (PARTITION BY incident ORDER BY excess_failures DESC, family)::INTEGER AS rank,
    family, cause, cause_value, excess_failures,
    CASE WHEN family = 'error_code' THEN 'silver_payments' ELSE 'gold_kpi_5m' END AS source_table
  FROM winners
)"""

ACTIONS = """actions AS (
  SELECT incident, rank, family, rule_id, mitigation, follow_up FROM (
    SELECT c.incident, c.rank, c.family, r.rule_id, r.mitigation, r.follow_up,
      row_number() OVER (PARTITION BY c.incident, c.rank
                         ORDER BY r.match_value IS NULL, r.priority, r.rule_id) AS rn
    FROM cards c LEFT JOIN action_rules r
      ON r.family = c.family AND (r.match_value IS NULL OR r.match_value = c.cause_value))
  WHERE rn = 1
)"""

CAUSES = (*DETECT, EARLIER_BUCKETS, SLICES, PAYMENT_PHASES, SPIKES, CARDS)

ROOT_CAUSE_CARDS = _with(*CAUSES) + "SELECT * FROM cards"

RECOMMENDED_ACTIONS = _with(*CAUSES, ACTIONS) + "SELECT * FROM actions"

INCIDENT_TRIAGE = _with(*CAUSES, ACTIONS) + """SELECT i.incident, i.window_start, i.window_end, i.impact, c.rank, c.family,
  c.cause, c.excess_failures, a.mitigation, a.follow_up
FROM incidents i JOIN cards c ON c.incident = i.incident
LEFT JOIN actions a ON a.incident = c.incident AND a.rank = c.rank"""

INCIDENT_AFFECTED_USERS = _with(*DETECT) + """SELECT i.incident, c.user_id, count(*) AS failures, sum(c.amount) AS failed_amount,
  min(c.event_ts) AS first_failure
FROM incidents i JOIN clean c ON c.event_ts >= i.window_start AND c.event_ts < i.window_end
WHERE c.payment_status = 'fail' GROUP BY i.incident, c.user_id"""

INCIDENT_DEVICE_SLICES = _with(*DETECT, CLEAN_EVENTS) + f"""SELECT i.incident, e.device_model, e.platform,
  count(*) FILTER (WHERE e.event_name = 'purchase_success') AS successes,
  count(*) FILTER (WHERE e.event_name = 'purchase_fail') AS failures,
  {_rate("count(*) FILTER (WHERE e.event_name = 'purchase_success')", "count(*)")} AS rate
FROM incidents i JOIN clean_events e ON e.event_ts >= i.window_start AND e.event_ts < i.window_end
WHERE e.event_name IN ('purchase_success', 'purchase_fail')
GROUP BY i.incident, e.device_model, e.platform"""

INCIDENT_FAILURE_SAMPLES = _with(*DETECT) + _ranked_failures("incident", "incidents")


def _fixed4(x: str) -> str:
    return f"coalesce(CAST(CAST(round({x}, 4) AS DECIMAL(38, 4)) AS VARCHAR), 'NULL')"


def _fmt(ts: str, pattern: str) -> str:
    return f"strftime(make_timestamp(epoch_us({ts})), '{pattern}')"


def _label(*cols: str) -> str:
    return " || ' / ' || ".join(f"coalesce({c}, 'NULL')" for c in cols)


def _slice_lines(section: str, dims: tuple) -> str:
    label = _label(*dims)
    return f"""SELECT incident, '{section}' AS section, 'gold_kpi_5m' AS source_table, rate AS k1, label AS k2,
    label || ': ' || success || '/' || attempts || ' (' || {_fixed4("rate")} || ')' AS line
  FROM (SELECT incident, {label} AS label, sum(pay_success)::BIGINT AS success, sum(pay_attempts)::BIGINT AS attempts,
          {_rate("sum(pay_success)", "sum(pay_attempts)")} AS rate
        FROM inside_kpi GROUP BY incident, {", ".join(dims)})"""


EVIDENCE = f"""inside_kpi AS (
  SELECT i.incident, k.* FROM incidents i JOIN kpi k ON k.bucket_5m >= i.window_start AND k.bucket_5m < i.window_end
),
lines AS (
  SELECT i.incident, 'anomaly_windows' AS section, 'gold_anomaly' AS source_table,
    epoch_us(r.bucket_5m)::DOUBLE AS k1, r.metric AS k2,
    {_fmt("r.bucket_5m", "%Y-%m-%d %H:%M")} || ' ' || r.metric || ' actual=' || {_fixed4("r.actual")}
      || ' baseline=' || {_fixed4("r.baseline")} || ' z=' || {_fixed4("r.z_score")} AS line
  FROM incidents i JOIN rolling r ON r.bucket_5m >= i.window_start AND r.bucket_5m < i.window_end
  WHERE r.is_anomaly
  UNION ALL
  {_slice_lines("platform_version", ("platform", "app_version"))}
  UNION ALL
  {_slice_lines("region_slice", ("region", "platform", "app_version"))}
  UNION ALL
  {_slice_lines("provider_slice", ("provider", "platform", "app_version"))}
  UNION ALL
  SELECT incident, 'error_codes', 'silver_payments', -cnt::DOUBLE, label, label || ': ' || cnt FROM (
    SELECT i.incident, coalesce(c.error_code, 'SUCCESS') AS label, count(*) AS cnt
    FROM incidents i JOIN clean c ON c.event_ts >= i.window_start AND c.event_ts < i.window_end
    GROUP BY i.incident, c.error_code)
),
evidence AS (
  SELECT incident, section, rank, source_table, line FROM (
    SELECT *, row_number() OVER (PARTITION BY incident, section ORDER BY k1, k2)::INTEGER AS rank FROM lines)
  WHERE rank <= 5
)"""

EVIDENCE_PACK = _with(*DETECT, EVIDENCE) + "SELECT * FROM evidence"

RCA_PROMPT = _with(*DETECT, EVIDENCE) + f""", sections AS (
  SELECT * FROM (VALUES (0, 'anomaly_windows', 'gold_anomaly'), (1, 'platform_version', 'gold_kpi_5m'),
    (2, 'region_slice', 'gold_kpi_5m'), (3, 'error_codes', 'silver_payments'), (4, 'provider_slice', 'gold_kpi_5m'))
    s(ord, section, source_table)
), bodies AS (
  SELECT incident, section, string_agg(line, chr(10) ORDER BY rank) AS body FROM evidence GROUP BY incident, section
), blocks AS (
  SELECT i.incident, i.window_start, i.window_end, s.ord,
    chr(10) || chr(10) || '## ' || s.section || ' (' || s.source_table || ')' || chr(10) || coalesce(b.body, 'none') AS block
  FROM incidents i JOIN sections s ON true LEFT JOIN bodies b ON b.incident = i.incident AND b.section = s.section
)
SELECT incident, 'Incident ' || {_fmt("window_start", "%Y-%m-%d %H:%M")} || ' to ' || {_fmt("window_end", "%Y-%m-%d %H:%M")}
  || ' UTC.' || string_agg(block, '' ORDER BY ord) || chr(10) || chr(10)
  || 'List up to three root causes; cite table, window and numbers for each.' AS prompt
FROM blocks GROUP BY incident, window_start, window_end"""

RCA_FETCH_EVIDENCE = _with(CLEAN, KPI, TOTALS, LONG, IN_SAMPLE) + f"""SELECT 'anomaly_windows' AS section,
  coalesce(string_agg({_fmt("bucket_5m", "%Y-%m-%d %H:%M:%S")} || ' ' || metric || ' actual=' || {_fixed4("actual")}
    || ' baseline=' || {_fixed4("baseline")} || ' z=' || {_fixed4("z_score")}, chr(10) ORDER BY bucket_5m, metric), 'None') AS text
FROM anomaly WHERE is_anomaly
UNION ALL SELECT 'platform_version', '(see Step 2 query result above)'
UNION ALL SELECT 'region_slice', '(see Step 2b above)'
UNION ALL SELECT 'error_codes', '(see Step 3 above)'
UNION ALL SELECT 'provider_slice', '(see Step 4 above)'"""

STREAM_ANOMALY_ALERTS = _with(CLEAN, KPI, TOTALS, BASELINE_BY_DAY) + f""", closed AS (
  SELECT bucket_5m, count(*) AS attempts, count(*) FILTER (WHERE payment_status = 'success') AS successes,
    {DAY} AS day, {HOUR} AS h, {MINUTE} AS m
  FROM (SELECT *, {_bucket("event_ts")} AS bucket_5m FROM clean)
  WHERE epoch_us(received_ts) < epoch_us(bucket_5m) + 900000000
    AND epoch_us(bucket_5m) + 900000000 <= (SELECT max(epoch_us(received_ts)) FROM payment_attempts)
  GROUP BY bucket_5m
), scored AS (
  SELECT c.bucket_5m, c.successes::DOUBLE / c.attempts AS actual, b.baseline, b.std, c.attempts,
    (c.successes::DOUBLE / c.attempts - b.baseline) / greatest(b.std, 0.03) AS z_score
  FROM closed c JOIN alert_baseline b ON b.day = DATE '1970-01-01' + c.day::INTEGER AND b.h = c.h AND b.m = c.m
  WHERE b.n_history >= 5
)
SELECT bucket_5m, 'pay_success_rate' AS metric, actual, baseline, std, z_score,
  (baseline - actual) * attempts * 50 AS impact_estimated,
  to_timestamp(epoch_us(bucket_5m) / 1000000.0 + 900) AS alert_ts
FROM scored WHERE z_score < -3"""


HOURLY_PAYMENT_VOLUME = _with(CLEAN) + f"""SELECT {_bucket("event_ts", 3600)} AS h, count(*) AS attempts,
  count(*) FILTER (WHERE payment_status = 'success') AS successes,
  count(*) FILTER (WHERE payment_status = 'fail') AS failures
FROM clean GROUP BY 1 ORDER BY 1"""

GAME_EVENT_QUARANTINE = """SELECT DISTINCT ON (event_id) event_id,
  CASE WHEN event_ts IS NULL THEN 'missing_event_ts' ELSE 'missing_user_id' END AS reason,
  event_ts, user_id, received_ts
FROM game_events WHERE event_ts IS NULL OR user_id IS NULL"""

ARRIVAL_LAG_PROFILE = _with(CLEAN) + """SELECT DATE '1970-01-01' + (epoch_us(event_ts) // 86400000000)::INTEGER AS event_date,
  CASE WHEN lag < 0 THEN 'clock_ahead' WHEN lag < 300 THEN 'on_time' WHEN lag < 3600 THEN 'late_5m_1h'
       WHEN lag < 216000 THEN 'late_1h_60h' ELSE 'later' END AS band,
  count(*) AS attempts, max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(received_ts) - epoch_us(event_ts)) / 1000000.0 AS lag FROM clean)
GROUP BY 1, 2"""


INCIDENT_METRIC_SERIES = _with(*DETECT) + """SELECT i.incident, r.bucket_5m, r.metric, r.actual, r.baseline, r.z_score, r.is_anomaly,
  r.bucket_5m >= i.window_start AND r.bucket_5m < i.window_end AS in_incident
FROM incidents i JOIN rolling r
  ON epoch_us(r.bucket_5m) >= epoch_us(i.window_start) - 3600000000
 AND epoch_us(r.bucket_5m) < epoch_us(i.window_end) + 3600000000"""


PROVIDER_PHASES = f"""pb AS (SELECT i.incident, c.provider, c.error_code FROM incidents i
               JOIN clean c ON c.event_ts >= i.window_start AND c.event_ts < i.window_end),
pc AS (SELECT e.incident, c.provider, c.error_code FROM earlier e
       JOIN clean c ON epoch_us({_bucket("c.event_ts")}) = e.us)"""

PROVIDER_SPIKES = """base AS (
  SELECT n.incident, n.provider, n.error_code, n.cnt, n.cnt::DOUBLE / tb.attempts AS share, tb.attempts,
    coalesce(e.cnt, 0) AS earlier_cnt,
    CASE WHEN coalesce(tc.n, 0) > 0 THEN coalesce(e.cnt, 0)::DOUBLE / tc.n END AS earlier_share
  FROM (SELECT incident, provider, error_code, count(*) AS cnt FROM pb WHERE error_code IS NOT NULL GROUP BY 1, 2, 3) n
  JOIN (SELECT incident, provider, count(*) AS attempts FROM pb GROUP BY 1, 2) tb
    ON tb.incident = n.incident AND tb.provider IS NOT DISTINCT FROM n.provider
  LEFT JOIN (SELECT incident, provider, error_code, count(*) AS cnt FROM pc GROUP BY 1, 2, 3) e
    ON e.incident = n.incident AND e.provider IS NOT DISTINCT FROM n.provider AND e.error_code = n.error_code
  LEFT JOIN (SELECT incident, provider, count(*) AS n FROM pc GROUP BY 1, 2) tc
    ON tc.incident = n.incident AND tc.provider IS NOT DISTINCT FROM n.provider
)"""

PROVIDER_ERROR_MATRIX = _with(*DETECT, EARLIER_BUCKETS, PROVIDER_PHASES, PROVIDER_SPIKES) + """SELECT incident, provider,
  error_code, cnt, share, earlier_cnt, earlier_share,
  CASE WHEN earlier_share <> 0 THEN share / earlier_share END AS lift,
  cnt - attempts * coalesce(earlier_share, 0) AS excess_failures
FROM base"""


_CLEAN = "clean AS (SELECT DISTINCT * FROM payment_attempts WHERE event_ts IS NOT NULL AND user_id IS NOT NULL)"
_INCIDENTS = f"incidents AS ({ANOMALY_INTERVALS})"

PAYMENT_OUTAGES = f"""
WITH {_CLEAN},
grid AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 00:00:00+00', TIMESTAMPTZ '2026-02-15 23:55:00+00', INTERVAL 5 MINUTE)) AS b),
counted AS (SELECT b, count(event_ts) AS n FROM grid LEFT JOIN clean ON event_ts >= b AND event_ts < b + INTERVAL 5 MINUTE GROUP BY b),
history AS (
  SELECT a.b, a.n, count(p.b) AS days, avg(p.n) AS mean, stddev_samp(p.n) AS dev
  FROM counted a LEFT JOIN counted p ON p.b IN (a.b - INTERVAL 24 HOUR, a.b - INTERVAL 48 HOUR, a.b - INTERVAL 72 HOUR,
    a.b - INTERVAL 96 HOUR, a.b - INTERVAL 120 HOUR, a.b - INTERVAL 144 HOUR, a.b - INTERVAL 168 HOUR)
  GROUP BY a.b, a.n),
scored AS (
  SELECT b, n, days, CASE WHEN days >= 5 THEN mean END AS expected,
         CASE WHEN days >= 5 THEN (n - mean) / greatest(dev, sqrt(mean), 1e-9) END AS z FROM history),
judged AS (SELECT *, coalesce(z < -3, false) AS out FROM scored)
SELECT b AS bucket_5m, n AS attempts, days::INT AS n_history, expected, z AS z_score, out AS is_outage,
       CASE WHEN out THEN (SELECT max(c.b) + INTERVAL 5 MINUTE FROM judged c WHERE NOT c.out AND c.b < j.b) END AS outage_start
FROM judged j
"""

VERSION_ROLLOUT_HEALTH = f"""
WITH {_CLEAN},
r AS (SELECT *, lower(trim(platform)) AS p, lower(trim(app_version)) AS v FROM app_releases WHERE released_at IS NOT NULL),
watch AS (SELECT a.*, (SELECT min(b.released_at) FROM r b WHERE b.p = a.p AND b.released_at > a.released_at) AS stop FROM r a),
previous AS (
  SELECT a.release_id, b.v AS pv, b.app_version AS previous_version FROM r a
  JOIN r b ON b.p = a.p AND b.v <> a.v AND b.released_at < a.released_at
  QUALIFY row_number() OVER (PARTITION BY a.release_id ORDER BY b.released_at DESC, b.release_id DESC) = 1),
pay AS (SELECT event_ts, payment_status, lower(trim(platform)) AS p, lower(trim(app_version)) AS v,
               floor(epoch(event_ts) / 3600)::BIGINT AS hour FROM clean),
seen AS (
  SELECT release_id, hour, pay.v = pv AS old, count(*) AS n, count(*) FILTER (payment_status = 'success') AS s
  FROM watch JOIN previous USING (release_id) JOIN pay ON pay.p = watch.p AND pay.v IN (watch.v, pv)
  WHERE event_ts >= released_at AND (stop IS NULL OR event_ts < stop) GROUP BY ALL),
daily AS (
  SELECT a.release_id, a.hour // 24 AS d, sum(a.n) AS n, sum(a.s) AS s, coalesce(sum(b.n), 0) AS pn, coalesce(sum(b.s), 0) AS ps
  FROM seen a LEFT JOIN seen b ON b.release_id = a.release_id AND b.hour = a.hour AND b.old WHERE NOT a.old GROUP BY ALL)
SELECT release_id, DATE '1970-01-01' + d::INT AS day, platform, app_version, previous_version, n::BIGINT AS attempts, s::BIGINT AS success,
       s / n AS success_rate, pn::BIGINT AS previous_attempts, ps::BIGINT AS previous_success, ps / nullif(pn, 0) AS previous_success_rate,
       s / n - ps / nullif(pn, 0) AS rate_change
FROM daily JOIN watch USING (release_id) JOIN previous USING (release_id)
"""

REVENUE_DROP_DRIVERS = f"""
WITH {_CLEAN}, {_INCIDENTS},
spans AS (SELECT incident, k, window_start - to_hours(24 * k::INT) AS lo, window_end - to_hours(24 * k::INT) AS hi FROM incidents, range(8) t(k)),
x AS (
  SELECT incident, k, currency, count(*) AS n, count(*) FILTER (payment_status = 'success') AS s,
         coalesce(sum(amount) FILTER (payment_status = 'success'), 0) AS r
  FROM spans JOIN clean ON event_ts >= lo AND event_ts < hi GROUP BY ALL),
d AS (SELECT incident, nullif(count(DISTINCT k) FILTER (k > 0), 0) AS days FROM x GROUP BY incident),
m AS (
  SELECT incident, currency, coalesce(sum(n) FILTER (k = 0), 0) AS n, coalesce(sum(s) FILTER (k = 0), 0) AS s,
         coalesce(sum(r) FILTER (k = 0), 0) AS r, coalesce(sum(n) FILTER (k > 0), 0) / days AS n0,
         coalesce(sum(s) FILTER (k > 0), 0) / days AS s0, coalesce(sum(r) FILTER (k > 0), 0) / days AS r0
  FROM x JOIN d USING (incident) GROUP BY incident, currency, days)
SELECT incident, currency, r AS revenue, r0 AS earlier_revenue, round(r - r0, 4) AS revenue_change,
       CASE WHEN s0 > 0 THEN round((n - n0) * r0 / n0, 4) END AS traffic_effect,
       CASE WHEN s0 > 0 THEN round((s - n * s0 / n0) * r0 / s0, 4) END AS success_effect,
       CASE WHEN s0 > 0 THEN round(r - s * r0 / s0, 4) END AS price_effect
FROM m
"""

INCIDENT_PAYMENT_RECOVERY = f"""
WITH {_CLEAN}, {_INCIDENTS},
failed AS (SELECT incident, user_id, currency, event_ts, coalesce(amount, 0) AS amount FROM incidents
           JOIN clean ON event_ts >= window_start AND event_ts < window_end AND payment_status = 'fail'),
players AS (SELECT incident, user_id, max(event_ts) AS last FROM failed GROUP BY ALL),
paid AS (SELECT DISTINCT p.incident, p.user_id FROM players p JOIN clean c ON c.user_id = p.user_id
         WHERE c.payment_status = 'success' AND c.event_ts > last AND c.event_ts <= last + INTERVAL 24 HOUR)
SELECT f.incident, currency, count(DISTINCT f.user_id) AS affected_users, count(DISTINCT p.user_id) AS recovered_users,
       sum(amount) AS failed_amount, coalesce(sum(amount) FILTER (p.user_id IS NULL), 0) AS lost_amount
FROM failed f LEFT JOIN paid p ON p.incident = f.incident AND p.user_id = f.user_id GROUP BY ALL
"""

FAILURE_MESSAGE_PATTERNS = f"""
WITH {_CLEAN}, {_INCIDENTS},
told AS (SELECT user_id, event_ts, regexp_replace(regexp_extract(error_message, '^[^\\r\\n]*'), '[0-9]+', '#', 'g') AS pattern
         FROM clean WHERE payment_status = 'fail' AND error_message IS NOT NULL),
found AS (SELECT incident, window_start, pattern, count(*) AS cnt, count(DISTINCT user_id) AS users, min(event_ts) AS first_seen
          FROM incidents JOIN told ON event_ts >= window_start AND event_ts < window_end GROUP BY ALL)
SELECT incident, pattern, cnt, users, cnt / sum(cnt) OVER (PARTITION BY incident) AS share, first_seen,
       NOT EXISTS (SELECT 1 FROM told t WHERE t.pattern = f.pattern AND t.event_ts < f.window_start) AS is_new
FROM found f
"""

CHECKOUT_RECONCILIATION = """
WITH seen AS (
  SELECT attempt_id, count(*) AS checkouts, min(opened_at) AS opened_at, bool_or(coalesce(lower(trim(outcome)) = 'delivered', false)) AS got
  FROM (SELECT DISTINCT * FROM checkouts WHERE attempt_id IS NOT NULL) GROUP BY attempt_id),
pay AS (SELECT DISTINCT attempt_id AS id, event_ts, user_id, amount, currency,
               coalesce(lower(trim(payment_status)) = 'success', false) AS paid FROM payment_attempts)
SELECT attempt_id, CASE WHEN id IS NULL THEN 'delivered_unknown_attempt' WHEN paid THEN 'paid_not_delivered' ELSE 'delivered_not_paid' END AS issue,
       checkouts, opened_at, event_ts, user_id, amount, currency
FROM seen LEFT JOIN pay ON id = attempt_id WHERE got <> coalesce(paid, false)
"""

INCIDENT_DEVICE_FAILURES = f"""
WITH {_CLEAN}, {_INCIDENTS},
device AS (SELECT DISTINCT ON (attempt_id) attempt_id, device_model FROM checkouts WHERE attempt_id IS NOT NULL
           ORDER BY attempt_id, opened_at NULLS LAST, checkout_id),
hit AS (
  SELECT DISTINCT incident, k = 0 AS now, attempt_id, coalesce(payment_status, '') <> 'success' AS failed FROM incidents, range(8) t(k), clean
  WHERE event_ts >= window_start - to_hours(24 * k::INT) AND event_ts < window_end - to_hours(24 * k::INT)),
overall AS (SELECT incident, avg(failed::INT) FILTER (NOT now) AS rate FROM hit GROUP BY incident),
counted AS (
  SELECT incident, device_model, count(*) FILTER (now) AS n, count(*) FILTER (now AND failed) AS f,
         count(*) FILTER (NOT now) AS n0, count(*) FILTER (NOT now AND failed) AS f0
  FROM hit LEFT JOIN device USING (attempt_id) GROUP BY incident, device_model)
SELECT incident, device_model, n AS attempts, f AS failures, f / n AS fail_rate, n0 AS earlier_attempts, f0 AS earlier_failures,
       coalesce(f0 / nullif(n0, 0), rate) AS earlier_fail_rate, f - n * coalesce(f0 / nullif(n0, 0), rate) AS excess_failures
FROM counted JOIN overall USING (incident) WHERE n > 0
"""

ALERT_REVIEW = f"""
WITH alerts AS ({STREAM_ANOMALY_ALERTS}), {_INCIDENTS},
met AS (SELECT incident, window_start, impact, bucket_5m, alert_ts FROM incidents
        FULL JOIN alerts ON bucket_5m >= window_start AND bucket_5m < window_end)
SELECT coalesce(window_start, bucket_5m) AS started,
       CASE WHEN incident IS NULL THEN 'false_alarm' WHEN count(alert_ts) > 0 THEN 'alerted' ELSE 'missed' END AS outcome,
       count(alert_ts) AS alerts, min(alert_ts) AS first_alert_ts,
       (epoch_us(min(alert_ts)) - epoch_us(coalesce(window_start, bucket_5m))) / 6e7 AS delay_minutes, impact
FROM met GROUP BY incident, coalesce(window_start, bucket_5m), impact
"""

REFRESH_DASHBOARD = f"""
WITH trend AS ({DASHBOARD_TREND}), scores AS ({ROLLING_ANOMALY}), {_INCIDENTS}
SELECT t.*, EXISTS (SELECT 1 FROM scores s WHERE s.bucket_5m = time_bucket AND metric = 'pay_success_rate' AND is_anomaly) AS rate_flagged,
       EXISTS (SELECT 1 FROM scores s WHERE s.bucket_5m = time_bucket AND metric = 'revenue' AND is_anomaly) AS revenue_flagged, incident
FROM trend t LEFT JOIN incidents ON time_bucket >= window_start AND time_bucket < window_end
"""

SERVE_DRILL_REQUESTS = f"""
WITH {_CLEAN}, parsed AS ({DRILL_REQUEST_WINDOWS}), cube AS ({GOLD_KPI_5M}), scores AS ({ROLLING_ANOMALY}),
w AS (SELECT request_id, window_start, window_end FROM parsed WHERE is_valid),
k AS (SELECT request_id, sum(pay_attempts) AS n, sum(pay_success) AS s, sum(revenue) AS r FROM w
      JOIN cube ON bucket_5m >= window_start AND bucket_5m < window_end GROUP BY request_id),
a AS (SELECT request_id, count(DISTINCT bucket_5m) AS flags FROM w
      JOIN scores ON bucket_5m >= window_start AND bucket_5m < window_end AND is_anomaly GROUP BY request_id),
f AS (SELECT request_id, user_id, error_code FROM w JOIN clean ON event_ts >= window_start AND event_ts < window_end AND payment_status = 'fail'),
u AS (SELECT request_id, count(DISTINCT user_id) AS users FROM f GROUP BY request_id),
c AS (SELECT request_id, error_code FROM f WHERE error_code IS NOT NULL GROUP BY request_id, error_code
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, error_code) = 1)
SELECT request_id, window_start, window_end, coalesce(n, 0)::BIGINT AS pay_attempts, coalesce(s, 0)::BIGINT AS pay_success,
       s / n AS pay_success_rate, r AS revenue, coalesce(flags, 0) AS flagged_buckets, coalesce(users, 0) AS affected_users, error_code AS top_error_code
FROM w LEFT JOIN k USING (request_id) LEFT JOIN a USING (request_id) LEFT JOIN u USING (request_id) LEFT JOIN c USING (request_id)
"""

PURCHASE_AMOUNT_SHIFT = f"""
WITH {_CLEAN}, sold AS (
  SELECT epoch_us(event_ts) // 86400000000 AS d, currency, amount FROM clean
  WHERE payment_status = 'success' AND amount IS NOT NULL AND currency IS NOT NULL),
days AS (SELECT DISTINCT d, currency FROM sold),
both_sides AS (SELECT days.d, currency, amount, sold.d = days.d AS own FROM days JOIN sold USING (currency) WHERE sold.d BETWEEN days.d - 7 AND days.d),
sizes AS (SELECT d, currency, count(*) FILTER (WHERE own) AS n, count(*) FILTER (WHERE NOT own) AS m,
                 median(amount) FILTER (WHERE own) AS now, median(amount) FILTER (WHERE NOT own) AS earlier
          FROM both_sides GROUP BY d, currency HAVING m > 0),
shares AS (SELECT d, currency, count(*) FILTER (WHERE own) OVER w / n AS a, count(*) FILTER (WHERE NOT own) OVER w / m AS b
           FROM both_sides JOIN sizes USING (d, currency) WINDOW w AS (PARTITION BY d, currency ORDER BY amount)),
shifts AS (SELECT d, currency, max(abs(a - b)) AS shift FROM shares GROUP BY d, currency)
SELECT DATE '1970-01-01' + d::INTEGER AS day, currency, n, m, now, earlier, shift, shift > greatest(0.05, 1.95 * sqrt((n + m) / (n * m)))
FROM sizes JOIN shifts USING (d, currency)
"""

PURCHASE_FUNNEL = f"""
WITH {CLEAN_EVENTS}, visits AS (
  SELECT event_id, user_id, event_ts, platform, app_version, epoch_us(event_ts) // 86400000000 AS d FROM clean_events WHERE event_name = 'store_open'),
tries AS (SELECT v.event_id, v.user_id, v.event_ts AS opened, e.event_ts AS tried FROM visits v JOIN clean_events e USING (user_id)
          WHERE e.event_name = 'purchase_attempt' AND e.event_ts BETWEEN v.event_ts AND v.event_ts + INTERVAL 24 HOUR),
buys AS (SELECT t.event_id FROM tries t JOIN clean_events e USING (user_id)
         WHERE e.event_name = 'purchase_success' AND e.event_ts BETWEEN tried AND opened + INTERVAL 24 HOUR),
counts AS (SELECT d, platform, app_version, count(DISTINCT user_id) AS visitors,
                  count(DISTINCT user_id) FILTER (WHERE event_id IN (SELECT event_id FROM tries)) AS tried,
                  count(DISTINCT user_id) FILTER (WHERE event_id IN (SELECT event_id FROM buys)) AS bought
           FROM visits GROUP BY d, platform, app_version)
SELECT DATE '1970-01-01' + d::INTEGER AS day, platform, app_version, visitors, tried, bought, tried / visitors, bought / visitors FROM counts
"""


def reference_queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "ingest_payments": INGEST_PAYMENTS,
        "ingest_game_events": INGEST_GAME_EVENTS,
        "payment_quarantine": PAYMENT_QUARANTINE,
        "hourly_event_volume": HOURLY_EVENT_VOLUME,
        "build_gold_kpi_5m": GOLD_KPI_5M,
        "build_gold_anomaly": GOLD_ANOMALY,
        "dashboard_trend": DASHBOARD_TREND,
        "anomaly_feed": ANOMALY_FEED,
        "anomaly_summary": ANOMALY_SUMMARY,
        "rate_slices": RATE_SLICES,
        "rate_slices_region": RATE_SLICES_REGION,
        "rate_slices_provider": RATE_SLICES_PROVIDER,
        "error_code_ranking": ERROR_CODE_RANKING,
        "failure_samples": FAILURE_SAMPLES,
        "rca_rate_slices_yesterday": RCA_RATE_SLICES_YESTERDAY,
        "rca_region_slices_yesterday": RCA_REGION_SLICES_YESTERDAY,
        "rca_provider_slices_yesterday": RCA_PROVIDER_SLICES_YESTERDAY,
        "rca_error_codes_yesterday": RCA_ERROR_CODES_YESTERDAY,
        "rca_anomaly_windows": RCA_ANOMALY_WINDOWS,
        "rca_fetch_evidence": RCA_FETCH_EVIDENCE,
        "rca_prompt": RCA_PROMPT,
        "incident_summary": INCIDENT_SUMMARY,
        "kpi_overall": KPI_OVERALL,
        "seasonal_baseline": SEASONAL_BASELINE,
        "rate_anomaly": RATE_ANOMALY,
        "revenue_anomaly": REVENUE_ANOMALY,
        "rolling_anomaly": ROLLING_ANOMALY,
        "rolling_median_anomaly": ROLLING_MEDIAN_ANOMALY,
        "rolling_anomaly_settled": ROLLING_ANOMALY_SETTLED,
        "anomaly_intervals": ANOMALY_INTERVALS,
        "affected_dau_share": AFFECTED_DAU_SHARE,
        "metric_drop": METRIC_DROP,
        "slice_comparison": SLICE_COMPARISON,
        "error_code_spike": ERROR_CODE_SPIKE,
        "device_slices": DEVICE_SLICES,
        "slice_trend": SLICE_TREND,
        "affected_users": AFFECTED_USERS,
        "evidence_pack": EVIDENCE_PACK,
        "root_cause_cards": ROOT_CAUSE_CARDS,
        "recommended_actions": RECOMMENDED_ACTIONS,
        "stream_kpi_5m": GOLD_KPI_5M,
        "stream_anomaly_alerts": STREAM_ANOMALY_ALERTS,
        "stream_alert_baseline": ALERT_BASELINE,
        "stream_ingest_payments": INGEST_PAYMENTS,
        "kpi_5m_settled": KPI_5M_SETTLED,
        "kpi_5m_by_currency": KPI_5M_BY_CURRENCY,
        "exact_dau_per_bucket": EXACT_DAU_PER_BUCKET,
        "incremental_gold_refresh": GOLD_KPI_5M,
        "build_gold_anomaly_rolling": ROLLING_ANOMALY,
        "incident_triage": INCIDENT_TRIAGE,
        "drill_request_windows": DRILL_REQUEST_WINDOWS,
        "drill_request_region_slices": DRILL_REQUEST_REGION_SLICES,
        "drill_request_error_codes": DRILL_REQUEST_ERROR_CODES,
        "drill_request_failure_samples": DRILL_REQUEST_FAILURE_SAMPLES,
        "incident_affected_users": INCIDENT_AFFECTED_USERS,
        "incident_device_slices": INCIDENT_DEVICE_SLICES,
        "incident_failure_samples": INCIDENT_FAILURE_SAMPLES,
        "hourly_payment_volume": HOURLY_PAYMENT_VOLUME,
        "game_event_quarantine": GAME_EVENT_QUARANTINE,
        "arrival_lag_profile": ARRIVAL_LAG_PROFILE,
        "incident_metric_series": INCIDENT_METRIC_SERIES,
        "provider_error_matrix": PROVIDER_ERROR_MATRIX,
        "refresh_dashboard": REFRESH_DASHBOARD,
        "serve_drill_requests": SERVE_DRILL_REQUESTS,
        "version_rollout_health": VERSION_ROLLOUT_HEALTH,
        "revenue_drop_drivers": REVENUE_DROP_DRIVERS,
        "payment_outages": PAYMENT_OUTAGES,
        "incident_payment_recovery": INCIDENT_PAYMENT_RECOVERY,
        "failure_message_patterns": FAILURE_MESSAGE_PATTERNS,
        "checkout_reconciliation": CHECKOUT_RECONCILIATION,
        "incident_device_failures": INCIDENT_DEVICE_FAILURES,
        "alert_review": ALERT_REVIEW,
        "purchase_amount_shift": PURCHASE_AMOUNT_SHIFT,
        "purchase_funnel": PURCHASE_FUNNEL,
    }
