"""From opening the store to a completed purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.time import shift_seconds, time_bucket, utc_date

VISIT, TRY, BUY = "store_open", "purchase_attempt", "purchase_success"


def purchase_funnel(events: DataFrame, hours: int = 24) -> DataFrame:
    """Count players who open the store, then try to buy, then buy, per day, platform and version of the visit.

    ``events`` are clean game events. A player counts as having tried when any
    visit of the row is followed by an attempt within ``hours``, and as having
    bought when a purchase follows that attempt within ``hours`` of the same
    visit. Events at the same moment count as following each other. Later
    steps count whatever platform, version or date they carry.

    A visit only looks ``hours`` ahead. So players' events are ordered within
    spans of that length, and the later steps of the next span are added to
    each: no task has to hold the whole history of a very active account.
    """
    length = hours * 3600
    steps = events.where(F.col("event_name").isin(VISIT, TRY, BUY)).withColumn("span", time_bucket("event_ts", length))
    later = steps.where(F.col("event_name") != VISIT).withColumn("span", shift_seconds("span", -length))
    steps = steps.unionByName(later)

    ahead = (Window.partitionBy("user_id", "span").orderBy(F.unix_micros("event_ts"))
             .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    when = lambda name, value: F.when(F.col("event_name") == name, value)
    steps = steps.withColumn("bought_at", F.min(when(BUY, F.col("event_ts"))).over(ahead))
    # The next attempt leaves the most time for a purchase, so no other attempt needs a look.
    steps = steps.withColumn("next", F.min(when(TRY, F.struct("event_ts", "bought_at"))).over(ahead))
    in_time = lambda moment: F.coalesce(moment <= shift_seconds("event_ts", length), F.lit(False))
    visits = steps.where(F.col("event_name") == VISIT).select(
        utc_date("event_ts").alias("day"), "platform", "app_version", "user_id",
        in_time(F.col("next.event_ts")).alias("tried"), in_time(F.col("next.bought_at")).alias("bought"))

    row = ["day", "platform", "app_version"]
    players = visits.groupBy(*row, "user_id").agg(F.max("tried").alias("tried"), F.max("bought").alias("bought"))
    counts = players.groupBy(*row).agg(F.count("*").alias("visitors"), F.count_if("tried").alias("tried"), F.count_if("bought").alias("bought"))
    return counts.withColumns({"try_rate": F.col("tried") / F.col("visitors"), "buy_rate": F.col("bought") / F.col("visitors")})
