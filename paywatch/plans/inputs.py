"""Lazy inputs shared by the jobs: typed landing reads, clean rows, the cube and its totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.functions.time import align_up, in_window, time_bucket
from paywatch.operators import kpi as kpi_ops
from paywatch.operators.scope import broadcast_if_small, scope_stats
from paywatch.session import use_utc
from paywatch.sources import landing


# Columns each kind of job reads from the payments (the key is always added).
CUBE_COLUMNS = kpi_ops.CUBE_COLUMNS
DRILL_COLUMNS = ("event_ts", "user_id", "provider", "payment_status", "error_code", "amount")
EVENT_COLUMNS = ("event_ts", "event_name", "device_model", "platform")


class Inputs:
    """The landing tables under ``data_dir`` and the DataFrames derived from them.

    Everything is lazy; each property builds a plan, and Spark reads only the
    columns and row groups a query needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return landing.read_landing(self.spark, self.data_dir, name)

    @property
    def raw_payments(self) -> DataFrame:
        return self.raw("payment_attempts")

    @property
    def raw_game_events(self) -> DataFrame:
        return self.raw("game_events")

    @property
    def payments(self) -> DataFrame:
        """Clean payments with every column: time and user present, one row per attempt_id."""
        return landing.clean_payments(self.raw_payments)

    def payments_with(self, *columns: str) -> DataFrame:
        """Clean payments cut to ``attempt_id`` and ``columns`` (cheaper to deduplicate, see ``clean_rows``)."""
        return landing.clean_payments(self.raw_payments, columns)

    def payments_between(self, start, end) -> DataFrame:
        """Clean payments with ``start <= event_ts < end``.

        Copies of an attempt are identical, so filtering before the
        deduplication gives the same rows; this order lets the time range
        reach the Parquet scan and deduplicates only the rows in range.
        """
        return landing.clean_payments(self.raw_payments.where(in_window("event_ts", start, end)), DRILL_COLUMNS)

    def payments_in_buckets(self, buckets: DataFrame, width: int = 300, columns=DRILL_COLUMNS) -> DataFrame:
        """Clean payments whose five-minute bucket is one of ``buckets`` (a ``bucket_5m`` column).

        The bucket set (a few per incident or request, and the same buckets
        on earlier days) is broadcast after a size check; the semi-join runs
        map-side, and only the matching rows are deduplicated.
        """
        return landing.clean_payments(_in_buckets(self.raw_payments, buckets, width), columns)

    def kpi_between(self, start, end, width: int = 300) -> DataFrame:
        """Cube rows of the buckets that start in ``[start, end)``, built from those rows only."""
        rows = self.raw_payments.where(in_window("event_ts", align_up(start, width), align_up(end, width)))
        return kpi_ops.kpi_5m(landing.clean_payments(rows, CUBE_COLUMNS), width=width)

    def game_events_between(self, start, end) -> DataFrame:
        return landing.clean_game_events(self.raw_game_events.where(in_window("event_ts", start, end)), EVENT_COLUMNS)

    def game_events_in_buckets(self, buckets: DataFrame, width: int = 300) -> DataFrame:
        return landing.clean_game_events(_in_buckets(self.raw_game_events, buckets, width), EVENT_COLUMNS)

    @property
    def loadable_payments(self) -> DataFrame:
        """Payments with time and user, copies kept (enough for distinct-user counts)."""
        return landing.loadable_rows(self.raw_payments)

    @property
    def game_events(self) -> DataFrame:
        return landing.clean_game_events(self.raw_game_events)

    @property
    def action_rules(self) -> DataFrame:
        return self.raw("action_rules")

    @property
    def drill_requests(self) -> DataFrame:
        return self.raw("drill_requests")

    def events_with(self, *columns: str) -> DataFrame:
        return landing.clean_game_events(self.raw_game_events, columns)

    @property
    def kpi(self) -> DataFrame:
        return kpi_ops.kpi_5m(self.payments_with(*CUBE_COLUMNS))

    @property
    def totals(self) -> DataFrame:
        return kpi_ops.kpi_overall(self.kpi)


def _in_buckets(raw: DataFrame, buckets: DataFrame, width: int) -> DataFrame:
    wanted = buckets.select("bucket_5m").distinct()
    rows, lo, hi = scope_stats(wanted, width)
    if lo is None:
        return raw.where(F.lit(False))
    narrowed = raw.where((F.col("event_ts") >= lo) & (F.col("event_ts") < hi))
    keyed = narrowed.withColumn("_bucket", time_bucket("event_ts", width))
    return (keyed.join(broadcast_if_small(wanted.withColumnRenamed("bucket_5m", "_bucket"), rows), "_bucket",
                       "left_semi")
            .drop("_bucket"))
