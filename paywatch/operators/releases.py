"""Releases of the game client and how payments fare on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.numeric import count_where, safe_ratio
from paywatch.functions.time import truncate_hour, utc_date
from paywatch.operators.kpi import is_success
from paywatch.operators.scope import bounded_broadcast


def _same_spelling(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def release_watches(releases: DataFrame) -> DataFrame:
    """The time in which each release is watched, and the version it is compared with.

    A watch lasts from the release to the platform's next later one. The
    previous version is that of the latest earlier release of another version;
    the first version of a platform has none and is left out.
    """
    known = releases.where(F.col("released_at").isNotNull()).select(
        "release_id", "platform", "app_version", "released_at",
        _same_spelling("platform").alias("on"), _same_spelling("app_version").alias("version"))
    later = Window.partitionBy("on").orderBy(F.unix_micros("released_at")).rangeBetween(1, Window.unboundedFollowing)
    known = known.withColumn("watched_until", F.min("released_at").over(later))
    earlier = known.select(F.col("on").alias("e_on"), F.col("version").alias("e_version"), F.struct(
        "released_at", "release_id", "app_version", "version").alias("earlier"))
    match = ((F.col("on") == F.col("e_on")) & (F.col("version") != F.col("e_version"))
             & (F.col("earlier.released_at") < F.col("released_at")))
    return (known.join(earlier, match)
            .groupBy("release_id", "platform", "app_version", "released_at", "watched_until", "on", "version")
            .agg(F.max("earlier").alias("earlier"))
            .select("release_id", "platform", "app_version", "released_at", "watched_until", "on", "version",
                    F.col("earlier.app_version").alias("previous_version"), F.col("earlier.version").alias("previous")))


def version_rollout_health(payments: DataFrame, releases: DataFrame) -> DataFrame:
    """Daily payment success of each release beside the previous version in the same hours.

    Hours without a payment on the new version are left out on both sides, so
    a rollout that starts in the evening is compared with that evening alone.
    The release calendar is joined by platform and version; the payments are
    counted per release and hour before anything else.
    """
    watches = release_watches(releases)
    sides = F.explode(F.array(F.struct(F.col("version").alias("v"), F.lit(True).alias("new")),
                              F.struct(F.col("previous").alias("v"), F.lit(False).alias("new"))))
    sides = bounded_broadcast(watches.select("release_id", "released_at", "watched_until", "on", sides.alias("side")).select(
        "release_id", "released_at", "watched_until", "on", F.col("side.v").alias("version"), F.col("side.new").alias("new")))
    watched = (F.col("event_ts") >= F.col("released_at")) & (
        F.col("watched_until").isNull() | (F.col("event_ts") < F.col("watched_until")))
    rows = payments.select("event_ts", is_success().alias("paid"), _same_spelling("platform").alias("on"),
                           _same_spelling("app_version").alias("version")).join(sides, ["on", "version"]).where(watched)
    new = F.col("new")
    hours = rows.groupBy("release_id", truncate_hour("event_ts").alias("hour")).agg(
        count_where(new).alias("attempts"), count_where(new & F.col("paid")).alias("success"),
        count_where(~new).alias("previous_attempts"), count_where(~new & F.col("paid")).alias("previous_success"))
    counts = ("attempts", "success", "previous_attempts", "previous_success")
    daily = hours.where("attempts > 0").groupBy("release_id", utc_date("hour").alias("day")).agg(
        *[F.sum(c).alias(c) for c in counts])
    return (daily.join(watches.select("release_id", "platform", "app_version", "previous_version"), "release_id")
            .withColumn("success_rate", safe_ratio(F.col("success"), F.col("attempts")))
            .withColumn("previous_success_rate", safe_ratio(F.col("previous_success"), F.col("previous_attempts")))
            .select("release_id", "day", "platform", "app_version", "previous_version", "attempts", "success", "success_rate",
                    "previous_attempts", "previous_success", "previous_success_rate",
                    (F.col("success_rate") - F.col("previous_success_rate")).alias("rate_change")))
