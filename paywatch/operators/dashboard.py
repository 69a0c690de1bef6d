"""Dashboard views over the anomaly table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.operators.scope import window_buckets

FEED_COLUMNS = ("metric", "actual", "baseline", "z_score", "impact_estimated")


def flagged(anomalies: DataFrame) -> DataFrame:
    """Rows whose flag is true; false and null flags are left out."""
    return anomalies.where(F.col("is_anomaly") == F.lit(True))


def anomaly_feed(anomalies: DataFrame, time_name: str = "anomaly_start") -> DataFrame:
    """Flagged rows in time order, bucket renamed to ``time_name``."""
    return (flagged(anomalies)
            .select(F.col("bucket_5m").alias(time_name), *FEED_COLUMNS)
            .orderBy(time_name, "metric"))


def anomaly_summary(anomalies: DataFrame, totals: DataFrame) -> DataFrame:
    """One row over all flagged buckets: first and last bucket start, summed loss, summed payers.

    Loss adds every flagged row, so a bucket flagged for two metrics adds
    both impacts; payers are the per-cell counts summed over each flagged
    bucket once. All incidents merge into one span; no flag gives a row of nulls.
    """
    per_bucket = flagged(anomalies).groupBy("bucket_5m").agg(F.sum("impact_estimated").alias("loss"))
    joined = per_bucket.join(totals.select("bucket_5m", "dau_5m"), "bucket_5m", "left")
    return joined.agg(F.min("bucket_5m").alias("window_start"), F.max("bucket_5m").alias("window_end"),
                      F.sum("loss").cast("double").alias("estimated_loss"),
                      F.sum("dau_5m").cast("long").alias("affected_dau"))


def incident_summary(anomalies: DataFrame) -> DataFrame:
    """The report's one-row summary: first and last flagged bucket and summed impact."""
    return flagged(anomalies).agg(F.min("bucket_5m").alias("window_start"),
                                  F.max("bucket_5m").alias("window_end"),
                                  F.sum("impact_estimated").cast("double").alias("estimated_impact"))


def marked_trend(trend: DataFrame, anomalies: DataFrame, incidents: DataFrame) -> DataFrame:
    """The KPI trend with each bucket's flags and the incident it lies in, flagged itself or not."""
    flags = flagged(anomalies).groupBy(F.col("bucket_5m").alias("time_bucket")).agg(
        F.max(F.col("metric") == "pay_success_rate").alias("rate"), F.max(F.col("metric") == "revenue").alias("revenue_low"))
    inside = window_buckets(incidents, "incident").select(F.col("bucket_5m").alias("time_bucket"), "incident")
    return (trend.join(flags, "time_bucket", "left").join(inside, "time_bucket", "left")
            .select(*trend.columns, F.coalesce("rate", F.lit(False)).alias("rate_flagged"),
                    F.coalesce("revenue_low", F.lit(False)).alias("revenue_flagged"), "incident"))
