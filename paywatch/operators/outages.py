"""Outages: five-minute buckets in which payments stop or nearly stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, align_up, in_window, time_bucket


def payment_outages(payments: DataFrame, since, until, days: int = 7, min_history: int = 5, threshold: float = 3.0,
                    width: int = 300) -> DataFrame:
    """Score the number of payments of every bucket that starts in ``[since, until)``, empty ones included.

    A bucket is compared with the same UTC clock time on the ``days`` days
    before it, as far as they lie in the range; a day without payments counts
    as 0. The spread is at least the square root of the expected number, so
    that quiet hours raise no alarm. With fewer than ``min_history`` earlier
    buckets there is no score and no flag.

    Traffic is reduced to one row per bucket before any window, so the windows
    hold at most one row for each five minutes of the range.
    """
    first, end = align_up(since, width), align_up(until, width)
    step = width * MICROS_PER_SECOND
    grid = payments.sparkSession.range(int(first.timestamp()) // width, int(end.timestamp()) // width).select(
        F.timestamp_micros(F.col("id") * F.lit(step)).alias("bucket_5m"))
    counts = (payments.where(in_window("event_ts", first, end))
              .groupBy(time_bucket("event_ts", width).alias("bucket_5m")).agg(F.count(F.lit(1)).alias("n")))
    micros = F.unix_micros("bucket_5m")
    history = Window.partitionBy(F.pmod(micros, F.lit(MICROS_PER_DAY))).orderBy("bucket_5m").rowsBetween(-days, -1)
    enough = F.col("n_history") >= min_history
    spread = F.greatest(F.stddev_samp("attempts").over(history), F.sqrt("expected"), F.lit(1e-9))
    scored = (grid.join(counts, "bucket_5m", "left")
              .select("bucket_5m", F.coalesce("n", F.lit(0)).cast("long").alias("attempts"))
              .withColumn("n_history", F.count("attempts").over(history).cast("int"))
              .withColumn("expected", F.when(enough, F.avg("attempts").over(history)))
              .withColumn("z_score", F.when(enough, (F.col("attempts") - F.col("expected")) / spread))
              .withColumn("is_outage", F.coalesce(F.col("z_score") < -threshold, F.lit(False))))
    # The last bucket that is no outage ends just before the run that holds this one.
    so_far = Window.orderBy("bucket_5m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calm = F.max(F.when(~F.col("is_outage"), micros)).over(so_far)
    start = F.coalesce(F.timestamp_micros(calm + F.lit(step)), F.min("bucket_5m").over(so_far))
    return scored.withColumn("outage_start", F.when(F.col("is_outage"), start))
