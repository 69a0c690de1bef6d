"""Drill-down of a time window: slices by dimension, error codes, samples, users, devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions.numeric import count_where, ratio_half_up
from paywatch.functions.time import in_window

PLATFORM_VERSION = ("platform", "app_version")
REGION_PLATFORM_VERSION = ("region", "platform", "app_version")
PROVIDER_PLATFORM_VERSION = ("provider", "platform", "app_version")

SAMPLE_COLUMNS = ("event_ts", "user_id", "provider", "payment_status", "error_code", "amount")
FAIL = "fail"
PURCHASE_SUCCESS = "purchase_success"
PURCHASE_FAIL = "purchase_fail"


def slice_rates(kpi: DataFrame, dims: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Success rate per slice of cube rows, summing the parts (never averaging rates).

    ``keys`` are extra grouping columns, such as an incident or request id.
    """
    return (kpi.groupBy(*keys, *dims)
            .agg(F.sum("pay_attempts").cast("long").alias("attempts"),
                 F.sum("pay_success").cast("long").alias("success"))
            .withColumn("pay_success_rate", ratio_half_up(F.col("success"), F.col("attempts"))))


def rate_slices(kpi: DataFrame, dims: Sequence[str], start, end) -> DataFrame:
    """Slices of cube rows with ``start <= bucket_5m < end``, worst success rate first.

    Judged on the bucket start, so an unaligned bound keeps or drops whole buckets.
    """
    return slice_rates(kpi.where(in_window("bucket_5m", start, end)), dims).orderBy("pay_success_rate", *dims)


def error_code_counts(payments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attempts per stored error code; the null group is labelled ``SUCCESS`` after grouping.

    Grouping first keeps a stored literal ``SUCCESS`` code apart from the null
    group, so both can appear.
    """
    return (payments.groupBy(*keys, "error_code").agg(F.count(F.lit(1)).alias("cnt"))
            .select(*keys, F.coalesce(F.col("error_code"), F.lit("SUCCESS")).alias("error_code"), "cnt"))


def error_code_ranking(payments: DataFrame, start, end) -> DataFrame:
    """Error codes of attempts with ``start <= event_ts < end``, largest count first."""
    return (error_code_counts(payments.where(in_window("event_ts", start, end)))
            .orderBy(F.col("cnt").desc(), "error_code"))


def failures(payments: DataFrame) -> DataFrame:
    """Attempts whose status is exactly ``fail``."""
    return payments.where(F.col("payment_status") == F.lit(FAIL))


def failure_samples(payments: DataFrame, start, end, n: int = 20) -> DataFrame:
    """The earliest ``n`` failed attempts in the window, ties broken by attempt id.

    Plans as a top-k (each task keeps its own first ``n``), so no sort of the
    whole window runs in one task.
    """
    picked = (failures(payments.where(in_window("event_ts", start, end)))
              .orderBy("event_ts", "attempt_id").limit(int(n)))
    return picked.select(*SAMPLE_COLUMNS)


def user_failures(payments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per user: failed attempts, failed amount (null when all amounts are null), first failure."""
    return (failures(payments).groupBy(*keys, "user_id")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.sum("amount").cast("double").alias("failed_amount"),
                 F.min("event_ts").alias("first_failure")))


def affected_users(payments: DataFrame, start, end) -> DataFrame:
    """Users with at least one failed attempt in ``[start, end)``."""
    return user_failures(payments.where(in_window("event_ts", start, end)))


def purchase_outcomes(events: DataFrame) -> DataFrame:
    """Game events named exactly ``purchase_success`` or ``purchase_fail``; other spellings are ignored."""
    return events.where(F.col("event_name").isin(PURCHASE_SUCCESS, PURCHASE_FAIL))


def device_rates(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Purchase success per device model and platform from game-event outcomes."""
    return (purchase_outcomes(events).groupBy(*keys, "device_model", "platform")
            .agg(count_where(F.col("event_name") == F.lit(PURCHASE_SUCCESS)).alias("successes"),
                 count_where(F.col("event_name") == F.lit(PURCHASE_FAIL)).alias("failures"))
            .withColumn("rate", ratio_half_up(F.col("successes"), F.col("successes") + F.col("failures"))))


def device_slices(events: DataFrame, start, end) -> DataFrame:
    """Device models by purchase success in ``[start, end)``, worst first."""
    return (device_rates(events.where(in_window("event_ts", start, end)))
            .orderBy("rate", "device_model", "platform"))
