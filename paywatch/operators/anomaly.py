"""Baselines and anomaly scores per five-minute bucket.

Two detectors:

* in-sample (:func:`anomaly_table`): each bucket against the mean of its
  time-of-day slot over all days, the bucket itself included. With n days the
  score cannot fall below -(n-1)/sqrt(n), so it needs at least 11 days of
  history to reach -3; kept for compatibility with the classic gold table.
* trailing (:func:`rolling_anomaly`): each bucket against the same slot on the
  previous ``days`` calendar days only, so later data never changes an
  earlier score; the recommended detector.

Both work on the per-bucket totals of :func:`paywatch.operators.kpi.kpi_overall`
(one row per bucket, so the window partitions hold one value per day and
stay small however much traffic a bucket carries). A bucket without payments
has no row and is never scored, so a total outage shows as missing rows rather
than as a flag.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.time import utc_date, utc_day_number, utc_hour, utc_minute
from paywatch.operators.kpi import is_success, with_bucket

RATE = "pay_success_rate"
REVENUE = "revenue"
SETTLED = "settled_revenue"

DEFAULT_FLOORS = {RATE: 0.03, REVENUE: 1e-9, SETTLED: 1e-9}


def with_slot(df: DataFrame, ts: str = "bucket_5m") -> DataFrame:
    return df.withColumn("h", utc_hour(ts)).withColumn("m", utc_minute(ts))


def seasonal_baseline(totals: DataFrame) -> DataFrame:
    """Mean and sample deviation of rate and revenue per UTC time-of-day slot, over all days.

    At most 288 rows (one per slot); a deviation over a single value is null.
    """
    return (with_slot(totals)
            .groupBy("h", "m")
            .agg(F.avg(RATE).alias("baseline_rate"), F.stddev_samp(RATE).alias("std_rate"),
                 F.avg(REVENUE).alias("baseline_revenue"), F.stddev_samp(REVENUE).alias("std_revenue")))


def metrics_long(totals: DataFrame, metrics: Sequence[str] = (RATE, REVENUE)) -> DataFrame:
    """One row per bucket and metric: ``bucket_5m, pay_attempts, metric, actual``."""
    cols = totals.select("bucket_5m", "pay_attempts", *[F.col(m).cast("double").alias(m) for m in metrics])
    return cols.unpivot(["bucket_5m", "pay_attempts"], list(metrics), "metric", "actual")


def _impact(baseline: F.Column, unit_value: float, rate_metrics: Sequence[str]) -> F.Column:
    rate_like = F.col("metric").isin(*rate_metrics) if rate_metrics else F.lit(False)
    drop = baseline - F.col("actual")
    return F.when(rate_like, drop * F.col("pay_attempts") * F.lit(float(unit_value))).otherwise(drop)


def anomaly_table(totals: DataFrame, metrics: Sequence[str] = (RATE, REVENUE), threshold: float = 3.0,
                  unit_value: float = 50.0, std_floor: float = 1e-9) -> DataFrame:
    """In-sample scores, one row per bucket and metric (the gold_anomaly layout).

    ``baseline`` is the slot mean over all days, ``std`` the sample deviation
    (0 for a slot with one value), ``z = (actual - baseline) / max(std, std_floor)``
    and a row is flagged when ``z < -threshold``. Impact is
    ``(baseline - actual) * pay_attempts * unit_value`` for the rate and
    ``baseline - actual`` for revenue. A null actual gives null score, flag and impact.
    """
    slot = Window.partitionBy("metric", "h", "m")
    scored = (with_slot(metrics_long(totals, metrics))
              .withColumn("baseline", F.avg("actual").over(slot))
              .withColumn("std", F.coalesce(F.stddev_samp("actual").over(slot), F.lit(0.0)))
              .withColumn("z_score", (F.col("actual") - F.col("baseline"))
                          / F.greatest(F.col("std"), F.lit(float(std_floor))))
              .withColumn("is_anomaly", F.col("z_score") < F.lit(-float(threshold)))
              .withColumn("impact_estimated",
                          F.when(F.col("actual").isNotNull(), _impact(F.col("baseline"), unit_value, [RATE]))))
    return scored.select("bucket_5m", "metric", "actual", "baseline", "std", "z_score", "is_anomaly",
                         "impact_estimated")


def rate_anomaly(totals: DataFrame, threshold: float = 3.0, unit_value: float = 50.0) -> DataFrame:
    """In-sample score of the success rate alone."""
    return anomaly_table(totals, [RATE], threshold, unit_value)


def revenue_anomaly(totals: DataFrame, threshold: float = 3.0) -> DataFrame:
    """In-sample score of revenue alone (attempted amounts, currencies as stored)."""
    return anomaly_table(totals, [REVENUE], threshold)


def rolling_scores(long: DataFrame, days: int = 7, min_history: int = 5, threshold: float = 3.0,
                   floors: Mapping[str, float] | None = None, unit_value: float = 50.0,
                   center: str = "mean", rate_metrics: Sequence[str] = (RATE,)) -> DataFrame:
    """Trailing-window scores for a long table ``bucket_5m, pay_attempts, metric, actual``.

    History is the metric's non-null values at the same UTC clock time on
    calendar days d-days .. d-1 (a range frame over day numbers, so a missing
    day shortens the history instead of reaching further back). Fewer than
    ``min_history`` values give null baseline, std, score and impact and no flag.
    ``center`` is ``'mean'`` or ``'median'``; the spread is always the sample
    deviation around the mean. ``floors`` bounds the deviation per metric.
    """
    floors = {**DEFAULT_FLOORS, **(floors or {})}
    floor_col = F.lit(1e-9)
    for metric, value in floors.items():
        floor_col = F.when(F.col("metric") == F.lit(metric), F.lit(float(value))).otherwise(floor_col)
    history = (Window.partitionBy("metric", "h", "m").orderBy("day")
               .rangeBetween(-int(days), -1))
    if center == "mean":
        center_expr = F.avg("actual").over(history)
    elif center == "median":
        center_expr = F.percentile("actual", 0.5).over(history)
    else:
        raise ValueError(f"center must be 'mean' or 'median', not {center!r}")
    enough = F.col("n_history") >= F.lit(int(min_history))
    scorable = enough & F.col("actual").isNotNull()
    scored = (with_slot(long)
              .withColumn("day", utc_day_number("bucket_5m"))
              .withColumn("n_history", F.count("actual").over(history).cast("int"))
              .withColumn("baseline", F.when(enough, center_expr))
              .withColumn("std", F.when(enough, F.stddev_samp("actual").over(history)))
              .withColumn("z_score", F.when(scorable, (F.col("actual") - F.col("baseline"))
                                            / F.greatest(F.col("std"), floor_col)))
              .withColumn("is_anomaly", F.coalesce(F.col("z_score") < F.lit(-float(threshold)), F.lit(False)))
              .withColumn("impact_estimated",
                          F.when(scorable, _impact(F.col("baseline"), unit_value, rate_metrics))))
    return scored.select("bucket_5m", "metric", "actual", "baseline", "std", "z_score", "is_anomaly",
                         "impact_estimated", "n_history")


def rolling_anomaly(totals: DataFrame, days: int = 7, min_history: int = 5, threshold: float = 3.0,
                    floors: Mapping[str, float] | None = None, unit_value: float = 50.0,
                    metrics: Sequence[str] = (RATE, REVENUE)) -> DataFrame:
    """Trailing seven-day scores of rate and revenue against the slot mean."""
    return rolling_scores(metrics_long(totals, metrics), days, min_history, threshold, floors, unit_value, "mean")


def rolling_median_anomaly(totals: DataFrame, days: int = 7, min_history: int = 5, threshold: float = 3.0,
                           floors: Mapping[str, float] | None = None, unit_value: float = 50.0,
                           metrics: Sequence[str] = (RATE, REVENUE)) -> DataFrame:
    """As :func:`rolling_anomaly`, centred on the history median (robust to a past incident)."""
    return rolling_scores(metrics_long(totals, metrics), days, min_history, threshold, floors, unit_value,
                          "median")


def settled_revenue_totals(payments: DataFrame, width: int = 300) -> DataFrame:
    """Per bucket: amounts of successful attempts (0 when none) and the attempt count."""
    return (with_bucket(payments, width=width)
            .groupBy("bucket_5m")
            .agg(F.coalesce(F.sum(F.when(is_success(), F.col("amount"))), F.lit(0.0)).cast("double")
                 .alias(SETTLED),
                 F.count(F.lit(1)).alias("pay_attempts")))


def rolling_settled_anomaly(payments: DataFrame, days: int = 7, min_history: int = 5,
                            threshold: float = 3.0, floor: float = 1e-9) -> DataFrame:
    """Trailing scores of settled revenue, which failures do lower (attempted revenue cannot)."""
    long = metrics_long(settled_revenue_totals(payments), [SETTLED])
    return rolling_scores(long, days, min_history, threshold, {SETTLED: floor}, 50.0, "mean", rate_metrics=())


def alert_baseline(totals: DataFrame, days: int = 7) -> DataFrame:
    """Per UTC date and slot, the trailing ``days``-day success-rate baseline for streaming alerts.

    Each bucket's rate is sent to the ``days`` following dates of its slot
    (a fixed fan-out of ``days`` rows per bucket instead of a range join), then
    averaged. Only dates that have payments of their own are kept.
    """
    rates = with_slot(totals).select("h", "m", utc_date("bucket_5m").alias("src_day"), RATE)
    fanned = rates.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(int(days)))))
    fanned = fanned.withColumn("day", F.date_add("src_day", F.col("k")))
    base = (fanned.groupBy("day", "h", "m")
            .agg(F.count(RATE).cast("int").alias("n_history"), F.avg(RATE).alias("baseline"),
                 F.stddev_samp(RATE).alias("std")))
    present = totals.select(utc_date("bucket_5m").alias("day")).distinct()
    return base.join(present, "day", "left_semi").select("day", "h", "m", "n_history", "baseline", "std")
