"""What an incident did: why revenue moved, who paid later, what the gateway said, and whether alerts saw it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.numeric import count_where
from paywatch.functions.time import MICROS_PER_SECOND, shift_seconds, time_bucket, truncate_hour
from paywatch.operators.drilldown import FAIL
from paywatch.operators.kpi import is_success
from paywatch.operators.scope import bounded_broadcast, facts_in_scope, window_buckets
from paywatch.session import materialize


def shifted_buckets(incidents: DataFrame, days: int = 7, width: int = 300) -> DataFrame:
    """``incident, days_before, bucket_5m``: each incident's buckets, and the same ones 1 to ``days`` days earlier."""
    return (window_buckets(incidents, "incident", width)
            .withColumn("days_before", F.explode(F.sequence(F.lit(0), F.lit(days))))
            .select("incident", "days_before", shift_seconds("bucket_5m", F.col("days_before") * -86_400).alias("bucket_5m")))


def revenue_drop_drivers(buckets: DataFrame, payments: DataFrame, width: int = 300) -> DataFrame:
    """Split each incident's change in revenue into traffic, success rate and purchase size, per currency.

    ``buckets`` comes from :func:`shifted_buckets`. Revenue counts successful
    payments. The usual values are means over the earlier days that had any
    payment at that time. The three effects add up to the change; without an
    earlier success there is nothing to split.
    """
    cells = payments.groupBy(time_bucket("event_ts", width).alias("bucket_5m"), "currency").agg(
        F.count(F.lit(1)).alias("n"), count_where(is_success()).alias("s"),
        F.coalesce(F.sum(F.when(is_success(), F.col("amount"))), F.lit(0.0)).alias("r"))
    by_day = cells.join(bounded_broadcast(buckets), "bucket_5m").groupBy("incident", "days_before", "currency").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("r").alias("r"))
    earlier_days = F.size(F.collect_set(F.when(F.col("days_before") > 0, F.col("days_before"))).over(Window.partitionBy("incident")))
    now = F.col("days_before") == 0
    sums = by_day.withColumn("days", earlier_days).groupBy("incident", "currency", "days").agg(
        *[F.coalesce(F.sum(F.when(now, F.col(c))), F.lit(0)).cast("double").alias(c) for c in "nsr"],
        *[F.coalesce(F.sum(F.when(~now, F.col(c))), F.lit(0)).cast("double").alias(f"{c}_before") for c in "nsr"])
    means = sums.withColumns({f"{c}0": F.when(F.col("days") > 0, F.col(f"{c}_before") / F.col("days")) for c in "nsr"})
    n, s, r, n0, s0, r0 = (F.col(c) for c in ("n", "s", "r", "n0", "s0", "r0"))
    effects = {"revenue_change": r - r0,
               "traffic_effect": F.when(s0 > 0, (n - n0) * r0 / n0),
               "success_effect": F.when(s0 > 0, (s - n * s0 / n0) * r0 / s0),
               "price_effect": F.when(s0 > 0, r - s * r0 / s0)}
    return means.select("incident", "currency", r.alias("revenue"), r0.alias("earlier_revenue"),
                        *[F.round(value, 4).alias(name) for name, value in effects.items()])


def _failures(incidents: DataFrame, payments: DataFrame) -> DataFrame:
    return facts_in_scope(payments.where(F.col("payment_status") == FAIL), window_buckets(incidents, "incident"))


def incident_payment_recovery(incidents: DataFrame, payments: DataFrame, all_payments: DataFrame, hours: int = 24) -> DataFrame:
    """Players whose payments failed in an incident, and those who paid within ``hours`` hours (1 or more) of their last failure.

    ``payments`` holds the clean payments of the incidents' buckets;
    ``all_payments`` may hold copies, as it only tells whether a player paid.
    Of each player's successes in an hour only the first and last are kept:
    the time after a failure is never shorter than an hour, so it holds one of
    them whenever it holds any. That bounds the rows of a very active account.
    """
    failed = materialize(_failures(incidents, payments).groupBy("incident", "user_id", "currency").agg(
        F.max("event_ts").alias("last"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")), "failed")
    players = failed.groupBy("incident", "user_id").agg(F.max("last").alias("last"))
    span = failed.agg(F.min(F.unix_micros("last")), F.max(F.unix_micros("last"))).first()
    lo, hi = span[0] or 0, (span[1] or 0) + hours * 3600 * MICROS_PER_SECOND
    in_span = (F.col("event_ts") >= F.timestamp_micros(F.lit(lo))) & (F.col("event_ts") <= F.timestamp_micros(F.lit(hi)))
    paid = all_payments.where(in_span & is_success()).groupBy("user_id", truncate_hour("event_ts").alias("hour")).agg(
        F.min("event_ts").alias("first_paid"), F.max("event_ts").alias("last_paid"))

    def soon_after(paid_at: str) -> Column:
        return (F.col(paid_at) > F.col("last")) & (F.col(paid_at) <= shift_seconds("last", hours * 3600))

    recovered = players.join(paid, "user_id").where(soon_after("first_paid") | soon_after("last_paid")).select(
        "incident", "user_id", F.lit(True).alias("paid")).distinct()
    return failed.join(recovered, ["incident", "user_id"], "left").groupBy("incident", "currency").agg(
        F.count(F.lit(1)).alias("affected_users"), F.count("paid").alias("recovered_users"),
        F.sum("amount").alias("failed_amount"),
        F.sum(F.when(F.col("paid").isNull(), F.col("amount")).otherwise(0.0)).alias("lost_amount"))


def message_pattern(message: Column) -> Column:
    """The first line of a message with every number replaced by ``#``."""
    return F.regexp_replace(F.regexp_extract(message, r"^[^\r\n]*", 0), "[0-9]+", "#")


def failure_message_patterns(incidents: DataFrame, payments: DataFrame, all_payments: DataFrame) -> DataFrame:
    """Patterns of the gateway's messages in each incident, with those that no earlier failure had marked as new.

    ``payments`` holds the clean payments of the incidents' buckets;
    ``all_payments`` may hold copies, as it only dates each pattern.
    """
    told = F.col("error_message").isNotNull()
    pattern = message_pattern(F.col("error_message")).alias("pattern")
    per_user = _failures(incidents, payments.where(told)).groupBy("incident", "window_start", pattern, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_seen"))
    patterns = per_user.groupBy("incident", "window_start", "pattern").agg(
        F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("users"), F.min("first_seen").alias("first_seen"))
    ever = all_payments.where(told & (F.col("payment_status") == FAIL)).groupBy(pattern).agg(F.min("event_ts").alias("first_ever"))
    return patterns.join(ever, "pattern").select(
        "incident", "pattern", "cnt", "users", (F.col("cnt") / F.sum("cnt").over(Window.partitionBy("incident"))).alias("share"),
        "first_seen", (F.col("first_ever") >= F.col("window_start")).alias("is_new"))


def alert_review(incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every incident with the alerts raised in it, and every alert that belongs to no incident."""
    placed = alerts.select("bucket_5m", "alert_ts").join(window_buckets(incidents, "incident").select("incident", "bucket_5m"),
                                                         "bucket_5m", "left")
    lone = F.col("incident").isNull()
    found = placed.where(~lone).groupBy("incident").agg(F.count(F.lit(1)).alias("alerts"), F.min("alert_ts").alias("first_alert_ts"))
    reviewed = incidents.join(found, "incident", "left").select(
        F.col("window_start").alias("started"), F.when(F.col("alerts") > 0, "alerted").otherwise("missed").alias("outcome"),
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"), "first_alert_ts", "impact")
    false_alarms = placed.where(lone).select(
        F.col("bucket_5m").alias("started"), F.lit("false_alarm").alias("outcome"), F.lit(1).cast("long").alias("alerts"),
        F.col("alert_ts").alias("first_alert_ts"), F.lit(None).cast("double").alias("impact"))
    delay = (F.unix_micros("first_alert_ts") - F.unix_micros("started")) / F.lit(60.0 * MICROS_PER_SECOND)
    return reviewed.unionByName(false_alarms).select("started", "outcome", "alerts", "first_alert_ts", delay.alias("delay_minutes"), "impact")
