"""Slow changes of a provider's failure rate, found by cumulative sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.functions.time import in_window, shift_seconds, to_utc, truncate_hour, ts_lit
from paywatch.operators.scope import bounded_broadcast, window_buckets


def provider_drift(kpi: DataFrame, incidents: DataFrame, since, until, history_days: int = 7, allowance: float = 0.005,
                   limit: float = 50.0) -> DataFrame:
    """Return one row for each provider and hour from ``since`` to ``until``, with how far its failures have drifted.

    Every hour adds the failures above the provider's normal rate and
    ``allowance`` to the score, which never falls below zero. A drop too small
    for any single hour so adds up until the score passes ``limit``, while
    chance does not. ``drift_start`` dates the drift: the first hour since the score last stood at zero.

    The normal rate is that of the ``history_days`` before ``since``; providers
    without payments then have no row. Buckets inside incidents count for
    neither, as those have their own alerts. Hours without payments leave the score a little
    lower or as it is. The hours of one provider, bounded by the range, are folded in order.
    """
    start, end = to_utc(since), to_utc(until)
    quiet = bounded_broadcast(window_buckets(incidents, "incident").select("bucket_5m").distinct())
    history = shift_seconds(ts_lit(since), -86_400 * history_days)
    cells = kpi.where(F.col("provider").isNotNull() & in_window("bucket_5m", history, ts_lit(until))).join(quiet, "bucket_5m", "left_anti")
    hours = cells.groupBy("provider", truncate_hour("bucket_5m").alias("hour")).agg(
        F.sum("pay_attempts").alias("attempts"), F.sum(F.col("pay_attempts") - F.col("pay_success")).alias("failures"))

    before = F.col("hour") < ts_lit(since)
    providers = hours.groupBy("provider").agg(
        (F.sum(F.when(before, F.col("failures"))) / F.sum(F.when(before, F.col("attempts")))).alias("normal_rate"),
        F.map_from_entries(F.collect_list(F.when(~before, F.struct("hour", F.struct("attempts", "failures"))))).alias("seen"))
    count = int((end - start).total_seconds() // 3600)

    def add(state: Column, i: Column) -> Column:
        hour = shift_seconds(ts_lit(since), i * 3600)
        seen = F.try_element_at("seen", hour)
        attempts, failures = (F.coalesce(seen[name], F.lit(0)).cast("long") for name in ("attempts", "failures"))
        score = F.greatest(state["score"] + failures - attempts * (F.col("normal_rate") + allowance), F.lit(0.0))
        began = F.when(score > 0, F.coalesce(state["began"], hour))
        row = F.struct(hour.alias("hour"), attempts.alias("attempts"), failures.alias("failures"), score.alias("drift_score"), began.alias("began"))
        return F.struct(score.alias("score"), began.alias("began"), F.array_append(state["rows"], row).alias("rows"))

    rows = "array<struct<hour:timestamp,attempts:bigint,failures:bigint,drift_score:double,began:timestamp>>"
    empty = F.struct(F.lit(0.0).alias("score"), F.lit(None).cast("timestamp").alias("began"), F.lit([]).cast(rows).alias("rows"))
    folded = providers.where("normal_rate is not null").select(
        "provider", "normal_rate", F.inline(F.aggregate(F.sequence(F.lit(0), F.lit(count - 1)), empty, add, lambda state: state["rows"])))
    drifting = F.col("drift_score") > limit
    return folded.select("provider", "hour", "attempts", "failures", "normal_rate", "drift_score", drifting.alias("is_drifting"),
                         F.when(drifting, F.col("began")).alias("drift_start"))
