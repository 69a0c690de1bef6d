"""Checkouts reported by the game client, set against the gateway's payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.numeric import count_where, safe_ratio
from paywatch.functions.text import reads
from paywatch.functions.time import time_bucket
from paywatch.operators.kpi import is_success
from paywatch.operators.scope import CURRENT, bounded_broadcast


def checkout_reconciliation(checkouts: DataFrame, payments: DataFrame) -> DataFrame:
    """Attempts that were paid but not delivered, or delivered but not paid.

    Both inputs may hold identical copies. An attempt with several checkouts
    counts as delivered when one of them is. Attempts without a checkout were
    made on the web and are no issue.
    """
    seen = (checkouts.where(F.col("attempt_id").isNotNull())
            .select("checkout_id", "attempt_id", "opened_at", "outcome").distinct()
            .groupBy("attempt_id").agg(F.count(F.lit(1)).alias("checkouts"), F.min("opened_at").alias("opened_at"),
                                       F.max(reads("outcome", "delivered")).alias("delivered")))
    stored = payments.select("attempt_id", "event_ts", "user_id", "amount", "currency",
                             reads("payment_status", "success").alias("paid")).distinct()
    delivered, paid = F.col("delivered"), F.col("paid")
    issue = (F.when(paid & ~delivered, "paid_not_delivered")
             .when(~paid & delivered, "delivered_not_paid")
             .when(paid.isNull() & delivered, "delivered_unknown_attempt"))
    return (seen.join(stored, "attempt_id", "left").withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("attempt_id", "issue", "checkouts", "opened_at", "event_ts", "user_id", "amount", "currency"))


def attempt_devices(checkouts: DataFrame) -> DataFrame:
    """The device of each attempt: that of its earliest checkout, a checkout without time coming last."""
    first = F.min(F.struct(F.col("opened_at").isNull(), "opened_at", "checkout_id", "device_model"))
    return (checkouts.where(F.col("attempt_id").isNotNull()).groupBy("attempt_id").agg(first.alias("first"))
            .select("attempt_id", F.col("first.device_model").alias("device_model")))


def incident_device_failures(scope: DataFrame, payments: DataFrame, checkouts: DataFrame, width: int = 300) -> DataFrame:
    """Failure rate of each device model during an incident against the same clock times before.

    ``scope(incident, bucket_5m, phase)`` lists the buckets of both times. A
    device without earlier attempts is held against the earlier rate of all.
    Payments are counted per bucket and device before they meet the scope.
    """
    cells = (payments.join(attempt_devices(checkouts), "attempt_id", "left")
             .groupBy(time_bucket("event_ts", width).alias("bucket_5m"), "device_model")
             .agg(F.count(F.lit(1)).alias("n"), count_where(~F.coalesce(is_success(), F.lit(False))).alias("failed")))
    now = F.col("phase") == CURRENT
    sums = {"attempts": F.when(now, F.col("n")), "failures": F.when(now, F.col("failed")),
            "earlier_attempts": F.when(~now, F.col("n")), "earlier_failures": F.when(~now, F.col("failed"))}
    devices = cells.join(bounded_broadcast(scope), "bucket_5m").groupBy("incident", "device_model").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in sums.items()])
    everyone = Window.partitionBy("incident")
    overall = safe_ratio(F.sum("earlier_failures").over(everyone), F.sum("earlier_attempts").over(everyone))
    own = safe_ratio(F.col("earlier_failures"), F.col("earlier_attempts"))
    return (devices.withColumn("earlier_fail_rate", F.coalesce(own, overall)).where("attempts > 0")
            .select("incident", "device_model", "attempts", "failures",
                    safe_ratio(F.col("failures"), F.col("attempts")).alias("fail_rate"),
                    "earlier_attempts", "earlier_failures", "earlier_fail_rate",
                    (F.col("failures") - F.col("attempts") * F.col("earlier_fail_rate")).alias("excess_failures")))
