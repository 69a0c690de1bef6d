"""Saved drill-down requests: parse their typed bounds and run drill-downs for all of them at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions.numeric import safe_ratio
from paywatch.operators import drilldown
from paywatch.operators.dashboard import flagged
from paywatch.operators.incidents import ranked_failures
from paywatch.operators.scope import bounded_broadcast, facts_in_scope, present_buckets

# Accepted bound text: date, a space or 'T', hours and minutes, optional seconds.
BOUND_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"


def parse_bound(text: F.Column) -> F.Column:
    """A typed UTC timestamp for an accepted bound text, else null.

    The text is trimmed; the date and time must exist on the calendar (no
    February 30, hour 24 or second 60).
    """
    t = F.trim(text)
    ok = t.rlike(BOUND_PATTERN)

    def part(i: int) -> F.Column:
        return F.regexp_extract(t, BOUND_PATTERN, i).cast("int")

    seconds = F.when(F.regexp_extract(t, BOUND_PATTERN, 7) == F.lit(""), F.lit(0)).otherwise(part(7))
    stamp = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), seconds.cast("decimal(8,6)"),
                                 F.lit("UTC"))
    return F.when(ok & text.isNotNull() & (seconds < 60), stamp)


def drill_request_windows(requests: DataFrame) -> DataFrame:
    """Parsed bounds, a validity flag and the reason a request is rejected."""
    parsed = requests.select("request_id", parse_bound(F.col("window_start")).alias("window_start"),
                             parse_bound(F.col("window_end")).alias("window_end"))
    reason = (F.when(F.col("window_start").isNull(), F.lit("unparsable_start"))
              .when(F.col("window_end").isNull(), F.lit("unparsable_end"))
              .when(F.col("window_start") >= F.col("window_end"), F.lit("empty_or_reversed")))
    return parsed.select("request_id", "window_start", "window_end", reason.isNull().alias("is_valid"),
                         reason.alias("reason"))


def valid_windows(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("is_valid")).select("request_id", "window_start", "window_end")


def request_region_slices(windows: DataFrame, kpi: DataFrame, width: int = 300) -> DataFrame:
    """Region, platform and version slices of the cube for every valid request.

    Cube rows are kept when their bucket starts inside the request window.
    """
    buckets = bounded_broadcast(present_buckets(valid_windows(windows), "request_id", kpi, "bucket_5m", width)
                                .select("request_id", "bucket_5m"))
    return drilldown.slice_rates(kpi.join(buckets, "bucket_5m"), drilldown.REGION_PLATFORM_VERSION,
                                 keys=["request_id"])


def _request_payments(windows: DataFrame, payments: DataFrame, width: int) -> DataFrame:
    scope = present_buckets(valid_windows(windows), "request_id", payments, "event_ts", width, align="overlap")
    return facts_in_scope(payments, scope, "event_ts", width)


def request_error_codes(windows: DataFrame, payments: DataFrame, width: int = 300) -> DataFrame:
    """Error-code counts on raw event time for every valid request."""
    inside = _request_payments(windows, payments.select("event_ts", "error_code"), width)
    return drilldown.error_code_counts(inside, keys=["request_id"])


def request_failure_samples(windows: DataFrame, payments: DataFrame, n: int = 20, width: int = 300) -> DataFrame:
    """The earliest ``n`` failed attempts of every valid request, ranked."""
    return ranked_failures(_request_payments(windows, drilldown.failures(payments), width), "request_id", n)


def request_overview(windows: DataFrame, kpi: DataFrame, anomalies: DataFrame, payments: DataFrame, width: int = 300) -> DataFrame:
    """One row for each valid request: its totals, flagged buckets, players with failures and most frequent error code.

    A request with nothing inside its window has zeros, and nulls for revenue, rate and error code.
    """
    valid = valid_windows(windows)
    marks = flagged(anomalies).select("bucket_5m", F.lit(1).alias("marked")).distinct()
    totals = kpi.groupBy("bucket_5m").agg(*[F.sum(c).alias(c) for c in ("pay_attempts", "pay_success", "revenue")])
    buckets = present_buckets(valid, "request_id", kpi, "bucket_5m", width).select("request_id", "bucket_5m")
    sums = totals.join(marks, "bucket_5m", "left").join(bounded_broadcast(buckets), "bucket_5m").groupBy("request_id").agg(
        F.sum("pay_attempts").alias("attempts"), F.sum("pay_success").alias("success"), F.sum("revenue").alias("revenue"),
        F.count("marked").alias("flagged_buckets"))
    failed = _request_payments(windows, drilldown.failures(payments), width)
    users = failed.groupBy("request_id", "user_id").agg(F.lit(1)).groupBy("request_id").agg(F.count("user_id").alias("users"))
    codes = failed.where(F.col("error_code").isNotNull()).groupBy("request_id", "error_code").agg((-F.count(F.lit(1))).alias("n"))
    top = codes.groupBy("request_id").agg(F.min(F.struct("n", "error_code"))["error_code"].alias("top_error_code"))

    def number(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).cast("long")

    return valid.join(sums, "request_id", "left").join(users, "request_id", "left").join(top, "request_id", "left").select(
        "request_id", "window_start", "window_end", number("attempts").alias("pay_attempts"), number("success").alias("pay_success"),
        safe_ratio(F.col("success"), F.col("attempts")).alias("pay_success_rate"), "revenue",
        number("flagged_buckets").alias("flagged_buckets"), number("users").alias("affected_users"), "top_error_code")
