"""Five-minute KPI cube and the series derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.functions.numeric import count_where, ratio_half_up, safe_ratio
from paywatch.functions.time import in_window, time_bucket, truncate_hour, utc_date
from paywatch.schemas import KPI_DIMENSIONS

SUCCESS = "success"

# Payment columns the cube reads.
CUBE_COLUMNS = ("event_ts", "user_id", "amount", "payment_status", *KPI_DIMENSIONS)


def is_success() -> F.Column:
    """Success means the stored status is exactly ``success``; null is not a success."""
    return F.col("payment_status") == F.lit(SUCCESS)


def with_bucket(df: DataFrame, ts: str = "event_ts", width: int = 300, name: str = "bucket_5m") -> DataFrame:
    return df.withColumn(name, time_bucket(ts, width))


def kpi_5m(payments: DataFrame, dims: Sequence[str] = KPI_DIMENSIONS, width: int = 300,
           revenue: str = "attempted") -> DataFrame:
    """Roll clean payments into one row per bucket and dimension values.

    ``revenue='attempted'`` sums every amount, failures included (null when all
    amounts are null); ``'settled'`` sums amounts of successful attempts only
    (0 when there are none). Null dimension values form their own groups and
    values compare exactly. ``dau_5m`` is the exact number of distinct users in
    the cell. The distinct count plans as two aggregations whose map-side
    partial step collapses one very active user to a row per task, so a
    hot account does not skew the shuffle.
    """
    dims = list(dims)
    if revenue == "attempted":
        revenue_expr = F.sum("amount")
    elif revenue == "settled":
        revenue_expr = F.coalesce(F.sum(F.when(is_success(), F.col("amount"))), F.lit(0.0))
    else:
        raise ValueError(f"revenue must be 'attempted' or 'settled', not {revenue!r}")
    cube = (with_bucket(payments, width=width)
            .groupBy("bucket_5m", *dims)
            .agg(revenue_expr.cast("double").alias("revenue"),
                 F.count(F.lit(1)).alias("pay_attempts"),
                 count_where(is_success()).alias("pay_success"),
                 F.count_distinct("user_id").alias("dau_5m")))
    return cube.select("bucket_5m", *dims, "revenue", "pay_attempts", "pay_success",
                       ratio_half_up(F.col("pay_success"), F.col("pay_attempts")).alias("pay_success_rate"),
                       "dau_5m")


def kpi_overall(kpi: DataFrame) -> DataFrame:
    """Total the cube per bucket; the rate is recomputed from the sums and not rounded.

    ``dau_5m`` is the sum of the cells' counts, so a payer seen in several
    cells of one bucket counts once per cell.
    """
    return (kpi.groupBy("bucket_5m")
            .agg(F.sum("revenue").alias("revenue"),
                 F.sum("pay_attempts").cast("long").alias("pay_attempts"),
                 F.sum("pay_success").cast("long").alias("pay_success"),
                 F.sum("dau_5m").cast("long").alias("dau_5m"))
            .withColumn("pay_success_rate", safe_ratio(F.col("pay_success"), F.col("pay_attempts"))))


def kpi_trend(kpi: DataFrame) -> DataFrame:
    """Per-bucket series for a chart: revenue, success rate in percent, counts; in time order."""
    totals = kpi_overall(kpi)
    return (totals.select(F.col("bucket_5m").alias("time_bucket"), "revenue",
                          (F.lit(100.0) * safe_ratio(F.col("pay_success"), F.col("pay_attempts")))
                          .alias("pay_success_rate_pct"),
                          "pay_attempts", "pay_success", "dau_5m")
            .orderBy("time_bucket"))


def slice_trend(kpi: DataFrame, slice_values: dict, start, end) -> DataFrame:
    """:func:`kpi_trend` for the cells whose dimensions equal ``slice_values`` exactly.

    A null never matches; buckets are kept when ``start <= bucket_5m < end``.
    """
    cond = in_window("bucket_5m", start, end)
    for col, value in slice_values.items():
        cond = cond & (F.col(col) == F.lit(value))
    return kpi_trend(kpi.where(cond))


def hourly_event_volume(events: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Events per UTC hour, hours without events absent, in time order."""
    return (events.groupBy(truncate_hour(ts).alias("h"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("h"))


def exact_dau_per_bucket(loadable: DataFrame, dims: Sequence[str] = KPI_DIMENSIONS, width: int = 300) -> DataFrame:
    """True distinct users per bucket beside the cube's per-cell sum.

    Works on rows with time and user, copies included: copies never change a
    distinct count. Distinct (bucket, cell, user) triples are counted per
    (bucket, user), then per bucket: ``dau_exact`` counts users and
    ``dau_cell_sum`` counts the triples.
    """
    dims = list(dims)
    triples = with_bucket(loadable, width=width).select("bucket_5m", "user_id", *dims).distinct()
    per_user = triples.groupBy("bucket_5m", "user_id").agg(F.count(F.lit(1)).alias("cells"))
    return per_user.groupBy("bucket_5m").agg(F.count(F.lit(1)).alias("dau_exact"),
                                             F.sum("cells").cast("long").alias("dau_cell_sum"))


def approx_dau_5m(loadable: DataFrame, width: int = 300, rsd: float = 0.01) -> DataFrame:
    """Distinct users per bucket by HyperLogLog++ (relative standard deviation ``rsd``).

    Sketches merge map-side, so each bucket costs a fixed few kilobytes in
    the shuffle whatever its traffic; small buckets are counted nearly exactly.
    """
    return (with_bucket(loadable, width=width)
            .groupBy("bucket_5m")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("dau_approx")))


def hourly_payment_volume(payments: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Clean payments per UTC hour with successes and failures: the payment side of the load check."""
    return (payments.groupBy(truncate_hour(ts).alias("h"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 count_where(is_success()).alias("successes"),
                 count_where(F.col("payment_status") == F.lit("fail")).alias("failures"))
            .orderBy("h"))


# Arrival-delay bands, in order: upper bound of received_ts - event_ts in seconds, and label.
LAG_BANDS = ((0, "clock_ahead"), (300, "on_time"), (3600, "late_5m_1h"), (216000, "late_1h_60h"))
LAST_LAG_BAND = "later"


def arrival_lag_profile(payments: DataFrame) -> DataFrame:
    """Rows per UTC event date and arrival-delay band.

    Shows how far back late rows reach, which sizes the refresh lookback and
    streaming watermarks. Bands: clock ahead of arrival, under 5 minutes,
    5 minutes to 1 hour, 1 to 60 hours, and later.
    """
    lag = (F.unix_micros("received_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    band = F.lit(LAST_LAG_BAND)
    for bound, label in reversed(LAG_BANDS):
        band = F.when(lag < F.lit(float(bound)), F.lit(label)).otherwise(band)
    return (payments.groupBy(utc_date("event_ts").alias("event_date"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(lag).alias("max_lag_seconds")))
