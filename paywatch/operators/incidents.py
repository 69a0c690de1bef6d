"""Incidents: runs of flagged buckets, and the per-incident measures built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.numeric import count_where, safe_ratio
from paywatch.functions.time import MICROS_PER_SECOND, shift_seconds, utc_date
from paywatch.operators import drilldown
from paywatch.operators.anomaly import RATE, REVENUE
from paywatch.operators.dashboard import flagged
from paywatch.operators.scope import bounded_broadcast, broadcast_if_small, facts_in_scope, window_buckets

INCIDENT_COLUMNS = ("incident", "window_start", "window_end", "n_buckets", "impact")


def anomaly_intervals(anomalies: DataFrame, width: int = 300, max_gap: int = 1) -> DataFrame:
    """Merge flagged buckets into half-open intervals.

    A bucket is flagged when any metric flags it. Sorted flagged buckets stay
    in one interval while each starts at most ``(1 + max_gap) * width`` seconds
    after the previous one. ``impact`` adds, per bucket, the largest impact of
    its flagged rows, so a bucket flagged twice counts once. The ordering
    window runs over the flagged buckets alone, at most one row per
    five-minute bucket of the monitored span, whatever the traffic.
    """
    per_bucket = flagged(anomalies).groupBy("bucket_5m").agg(F.max("impact_estimated").alias("bucket_impact"))
    order = Window.orderBy("bucket_5m")
    step = (F.unix_micros("bucket_5m") - F.unix_micros(F.lag("bucket_5m").over(order)))
    limit = (1 + int(max_gap)) * int(width) * MICROS_PER_SECOND
    starts = per_bucket.withColumn("new", F.when(step.isNull() | (step > F.lit(limit)), 1).otherwise(0))
    numbered = starts.withColumn("interval", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = (numbered.groupBy("interval")
              .agg(F.min("bucket_5m").alias("window_start"), F.max("bucket_5m").alias("last_bucket"),
                   F.count(F.lit(1)).alias("n_buckets"), F.sum("bucket_impact").cast("double").alias("impact")))
    return merged.select(F.col("window_start").alias("incident"), "window_start",
                         shift_seconds("last_bucket", int(width)).alias("window_end"), "n_buckets", "impact")


def affected_dau_share(incidents: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct payers inside each incident over distinct payers on the UTC dates it touches.

    Payments are joined to the incidents' dates (an equi-join on date), then
    reduced per (incident, user) before counting per incident, so one very
    active account is a single row after the map-side step.
    """
    days = incidents.select(
        "incident", "window_start", "window_end",
        F.explode(F.sequence(utc_date("window_start"),
                             utc_date(F.timestamp_micros(F.unix_micros("window_end") - 1)))).alias("day"))
    stats = days.agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if stats is None or stats["lo"] is None:
        return incidents.select("incident", F.lit(0).cast("long").alias("affected"),
                                F.lit(0).cast("long").alias("dau"), F.lit(None).cast("double").alias("share")).limit(0)
    days = broadcast_if_small(days, stats["n"])
    lo = dt.datetime(stats["lo"].year, stats["lo"].month, stats["lo"].day, tzinfo=dt.timezone.utc)
    hi = (dt.datetime(stats["hi"].year, stats["hi"].month, stats["hi"].day, tzinfo=dt.timezone.utc)
          + dt.timedelta(days=1))
    rows = (payments.where((F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi)))
            .select("user_id", "event_ts", utc_date("event_ts").alias("day"))
            .join(days, "day"))
    inside = (F.col("event_ts") >= F.col("window_start")) & (F.col("event_ts") < F.col("window_end"))
    per_user = rows.groupBy("incident", "user_id").agg(F.max(inside.cast("int")).alias("inside"))
    counts = per_user.groupBy("incident").agg(count_where(F.col("inside") == 1).alias("affected"),
                                              F.count(F.lit(1)).alias("dau"))
    return (incidents.select("incident").join(counts, "incident", "left")
            .select("incident", F.coalesce("affected", F.lit(0)).cast("long").alias("affected"),
                    F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
                    safe_ratio(F.col("affected"), F.col("dau")).alias("share")))


def metric_drop(incidents: DataFrame, rolling: DataFrame, totals: DataFrame, width: int = 300) -> DataFrame:
    """Actual against baseline over each incident, for rate and revenue, with the change in percent.

    Revenue adds the qualifying buckets' actuals and baselines; the rate is
    successes over attempts, and its baseline the attempt-weighted mean of the
    bucket baselines. Qualifying buckets have a non-null actual and baseline.
    """
    buckets = bounded_broadcast(window_buckets(incidents, "incident", width).select("incident", "bucket_5m"))
    parts = (rolling.where(F.col("metric").isin(RATE, REVENUE) & F.col("actual").isNotNull()
                           & F.col("baseline").isNotNull())
             .select("bucket_5m", "metric", "actual", "baseline")
             .join(totals.select("bucket_5m", "pay_attempts", "pay_success"), "bucket_5m")
             .join(buckets, "bucket_5m"))
    is_rate = F.col("metric") == F.lit(RATE)
    agg = (parts.groupBy("incident", "metric")
           .agg(F.sum("actual").alias("sum_actual"), F.sum("baseline").alias("sum_baseline"),
                F.sum("pay_success").alias("succ"), F.sum("pay_attempts").alias("att"),
                F.sum(F.col("baseline") * F.col("pay_attempts")).alias("weighted")))
    agg = agg.select("incident", "metric",
                     F.when(is_rate, safe_ratio(F.col("succ"), F.col("att"))).otherwise(F.col("sum_actual"))
                     .alias("actual"),
                     F.when(is_rate, F.try_divide(F.col("weighted"), F.col("att").cast("double")))
                     .otherwise(F.col("sum_baseline")).alias("baseline"))
    skeleton = incidents.select("incident", F.explode(F.array(F.lit(RATE), F.lit(REVENUE))).alias("metric"))
    out = skeleton.join(agg, ["incident", "metric"], "left")
    change = F.when(F.col("baseline") != 0,
                    F.lit(100.0) * (F.col("actual") - F.col("baseline")) / F.col("baseline"))
    return out.select("incident", "metric", "actual", "baseline", change.alias("change_pct"))


def incident_metric_series(incidents: DataFrame, rolling: DataFrame, context: int = 3600,
                           width: int = 300) -> DataFrame:
    """Per incident, the trailing-score rows of every bucket from ``context`` seconds before to after it.

    Feeds the incident chart: actual beside baseline for both metrics, with
    the flag and whether the bucket lies inside the incident. Buckets without
    payments have no row.
    """
    widened = incidents.select("incident", shift_seconds("window_start", -int(context)).alias("window_start"),
                               shift_seconds("window_end", int(context)).alias("window_end"),
                               F.col("window_start").alias("incident_start"),
                               F.col("window_end").alias("incident_end"))
    buckets = window_buckets(widened, "incident", width)
    buckets = buckets.join(widened.select("incident", "incident_start", "incident_end"), "incident")
    joined = rolling.join(bounded_broadcast(buckets.select("incident", "bucket_5m", "incident_start", "incident_end")),
                          "bucket_5m")
    inside = (F.col("bucket_5m") >= F.col("incident_start")) & (F.col("bucket_5m") < F.col("incident_end"))
    return joined.select("incident", "bucket_5m", "metric", "actual", "baseline", "z_score", "is_anomaly",
                         inside.alias("in_incident"))


def incident_payments(incidents: DataFrame, payments: DataFrame, width: int = 300) -> DataFrame:
    """Payments inside each incident's window, tagged with the incident."""
    scope = window_buckets(incidents, "incident", width, align="overlap")
    return facts_in_scope(payments, scope, "event_ts", width)


def incident_affected_users(incidents: DataFrame, payments: DataFrame, width: int = 300) -> DataFrame:
    """Per incident, users with failed attempts inside it."""
    return drilldown.user_failures(incident_payments(incidents, payments, width), keys=["incident"])


def incident_device_slices(incidents: DataFrame, events: DataFrame, width: int = 300) -> DataFrame:
    """Per incident, purchase success by device model and platform from game events."""
    scope = window_buckets(incidents, "incident", width, align="overlap")
    inside = facts_in_scope(drilldown.purchase_outcomes(events), scope, "event_ts", width)
    return drilldown.device_rates(inside, keys=["incident"])


def ranked_failures(rows: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first ``n`` failed attempts per ``key`` by time then attempt id, with their rank.

    ``row_number() <= n`` plans a per-task group limit before the shuffle, so
    each task sends at most ``n`` rows per key.
    """
    order = Window.partitionBy(key).orderBy("event_ts", "attempt_id")
    ranked = drilldown.failures(rows).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(int(n))).select(
        key, F.col("rank").cast("int").alias("rank"), "attempt_id", "event_ts", "user_id", "provider",
        "payment_status", "error_code", "amount")


def incident_failure_samples(incidents: DataFrame, payments: DataFrame, n: int = 20, width: int = 300) -> DataFrame:
    """Per incident, the earliest ``n`` failed attempts inside it."""
    return ranked_failures(incident_payments(incidents, drilldown.failures(payments), width), "incident", n)
