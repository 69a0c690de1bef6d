"""Distinct payers of any period, from small summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions.time import time_bucket, utc_date

#: Binary logarithm of a summary's registers; 4,096 keep the standard error near 1.6 %.
REGISTERS = 12


def payer_summaries(loadable: DataFrame, width: int = 300) -> DataFrame:
    """Return ``(day, bucket_5m, region, payers)``: a sketch of the distinct payers of each bucket and region.

    Copies of a payment change no sketch, so they need not be removed first.
    A sketch is a few bytes for a few payers and never more than some kilobytes, and
    it forms map-side, so a very active account costs nothing extra.
    """
    return (loadable.groupBy(time_bucket("event_ts", width).alias("bucket_5m"), "region")
            .agg(F.hll_sketch_agg("user_id", REGISTERS).alias("payers"))
            .select(utc_date("bucket_5m").alias("day"), "bucket_5m", "region", "payers"))


def active_payers(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Return ``(day, region, payers_1d, payers_7d)``: distinct payers of each day and of the ``days`` up to it.

    Sketches are merged, so a player who pays on several days counts once. A
    region has a row only on days with payments; null is a region of its own.
    """
    daily = summaries.groupBy("day", "region").agg(F.hll_union_agg("payers").alias("payers"))
    # Each day's sketch counts for itself and for the days after it.
    reach = daily.select("region", "payers", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"), "day")
    return (reach.groupBy(F.date_add("day", F.col("later")).alias("day"), "region")
            .agg(F.max(F.when(F.col("later") == 0, F.hll_sketch_estimate("payers"))).alias("payers_1d"),
                 F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers_7d"))
            .where("payers_1d is not null"))
