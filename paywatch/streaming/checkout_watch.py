"""Live watch over purchases whose payment or delivery is missing.

Payments and checkouts are read as one stream and followed by attempt id. Each
micro-batch stores the halves that are known of its purchases, and takes up those
of earlier batches whose limit has passed since, so a purchase is reported
although no further row of it arrives. A batch replayed after a failure reads
only what earlier batches stored and writes its own partitions again.

The arrival clock is the latest ``received_ts`` of any payment. Rows may be late by
any time within the retention period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.functions.text import reads
from paywatch.functions.time import ts_lit
from paywatch.schemas import CHECKOUTS, PAYMENT_ATTEMPTS
from paywatch.session import use_utc
from paywatch.sources.store import TableStore
from paywatch.streaming.payments import landing_stream, run_stream, stream_location, write_batch

#: Stands for a half that has not come, in microseconds; later than any time.
NEVER = 1 << 62

#: Times in the stored tables are microseconds.
NEWS = "attempt_id long, issue string, reported long, resolved long"


def purchase_halves(payments: DataFrame, checkouts: DataFrame, since) -> DataFrame:
    """Bring both streams to ``(attempt_id, clock, paid, delivered, opened)``; only payments move the clock."""
    never, none = F.lit(NEVER), F.lit(None).cast("timestamp")
    paid = payments.select("attempt_id", F.col("received_ts").alias("clock"),
                           F.when(reads("payment_status", "success"), F.unix_micros("received_ts")).otherwise(never).alias("paid"),
                           never.alias("delivered"), F.lit(False).alias("opened"))
    opened = checkouts.where(F.col("attempt_id").isNotNull() & (F.col("opened_at") >= ts_lit(since))).select(
        "attempt_id", none.alias("clock"), never.alias("paid"),
        F.when(reads("outcome", "delivered"), F.unix_micros("opened_at")).otherwise(never).alias("delivered"), F.lit(True).alias("opened"))
    return paid.unionByName(opened)


def _issue(paid: str, delivered: str, opened: str, limit: int, clock: int | None) -> Column:
    """What is to be reported of a purchase when the arrival clock stands at ``clock``; null if nothing is."""
    first, other = F.least(paid, delivered), F.greatest(paid, delivered)
    due = first + limit
    missing = F.col(opened) & (first < NEVER) & (other > due) & (due <= F.lit(clock))
    return F.when(missing, F.struct(F.when(F.col(paid) < F.col(delivered), "not_delivered").otherwise("not_paid").alias("issue"),
                                    due.alias("reported"), other.alias("resolved")))


def _progress(store: TableStore, batch_id: int, keep: int) -> tuple[int | None, int]:
    """The arrival clock before this batch, and the last batch that is older than the retention period (-1: none)."""
    progress = store.open("watch_progress", "batch_id") if batch_id else None
    if progress is None:
        return None, -1
    earlier = progress.where(F.col("batch_id") < F.lit(int(batch_id)))
    clock = earlier.agg(F.max("clock").alias("clock")).first()["clock"]
    if clock is None:
        return None, -1
    forgotten = earlier.where(F.col("clock") < F.lit(clock - keep)).agg(F.max("batch_id").alias("last")).first()["last"]
    return clock, -1 if forgotten is None else forgotten


def watch_batch(store: TableStore, halves: DataFrame, batch_id: int, limit: int, keep: int) -> None:
    """Bring the purchases of one batch up to date and write what is new; ``limit`` and ``keep`` are in microseconds.

    News are a purchase that is reported, its other half that comes after all,
    and, without an issue, a row read late that shows that nothing was missing.
    """
    previous, forgotten = _progress(store, batch_id, keep)
    latest = halves.agg(F.max(F.unix_micros("clock")).alias("clock")).first()["clock"]
    clock = max((c for c in (previous, latest) if c is not None), default=None)
    write_batch(store, store.spark.createDataFrame([(clock,)], "clock long"), "watch_progress", batch_id, [])

    columns = ["attempt_id", "paid", "delivered", "opened"]
    rows = halves.select(*columns, F.lit(False).alias("stored"))
    purchases = store.open("purchases", "batch_id") if batch_id else None
    if purchases is not None:
        purchases = purchases.where((F.col("batch_id") > F.lit(int(forgotten))) & (F.col("batch_id") < F.lit(int(batch_id))))
        due = F.least("paid", "delivered") + limit
        passed = purchases.where(F.col("opened") & (due > F.lit(previous or 0)) & (due <= F.lit(clock)))
        wanted = halves.select("attempt_id").unionByName(passed.select("attempt_id"))
        rows = rows.unionByName(purchases.join(wanted, "attempt_id", "left_semi").select(*columns, F.lit(True).alias("stored")))
    before = lambda name: F.when(F.col("stored"), F.col(name))
    merged = rows.groupBy("attempt_id").agg(
        F.min("paid").alias("paid"), F.min("delivered").alias("delivered"), F.max("opened").alias("opened"),
        F.min(before("paid")).alias("paid_before"), F.min(before("delivered")).alias("delivered_before"),
        F.max(before("opened")).alias("opened_before"))
    write_batch(store, merged, "purchases", batch_id, [])

    told = _issue("paid_before", "delivered_before", "opened_before", limit, previous)
    known = store.table("purchases").where(F.col("batch_id") == F.lit(int(batch_id)))
    news = known.select("attempt_id", _issue("paid", "delivered", "opened", limit, clock).alias("now"), told.alias("told"))
    write_batch(store, news.where(~F.col("now").eqNullSafe(F.col("told"))).select("attempt_id", "now.*"), "checkout_issues", batch_id, [])


def checkout_watch(spark: SparkSession, payments: str, checkouts: str, store: TableStore, since, limit_seconds: int = 7200,
                   keep_days: int = 30, max_files_per_trigger: int | None = None, wait: bool = True):
    """Write every purchase with a missing half to the store's table ``checkout_issues``.

    ``payments`` and ``checkouts`` are the landing folders. A purchase is
    forgotten when ``keep_days`` pass without a row of it.
    """
    use_utc(spark)
    halves = purchase_halves(landing_stream(spark, payments, PAYMENT_ATTEMPTS, max_files_per_trigger),
                             landing_stream(spark, checkouts, CHECKOUTS, max_files_per_trigger), since)
    limit, keep = limit_seconds * 1_000_000, keep_days * 86_400_000_000
    query = run_stream(halves, lambda batch, batch_id: watch_batch(store, batch, batch_id, limit, keep),
                       stream_location(spark, "checkout_watch", f"{payments}|{checkouts}", store), trigger_once=wait)
    if wait:
        query.awaitTermination()
    return query


def read_checkout_issues(store: TableStore) -> DataFrame:
    """Each reported purchase once, as it stands after the latest batch."""
    if not store.exists("checkout_issues"):
        return store.spark.createDataFrame([], "attempt_id long, issue string, reported_at timestamp, resolved_at timestamp")
    news = store.read("checkout_issues", f"{NEWS}, batch_id long")
    last = news.groupBy("attempt_id").agg(F.max_by(F.struct("issue", "reported", "resolved"), "batch_id").alias("last"))
    return last.where("last.issue is not null").select(
        "attempt_id", "last.issue", F.timestamp_micros("last.reported").alias("reported_at"),
        F.when(F.col("last.resolved") < NEVER, F.timestamp_micros("last.resolved")).alias("resolved_at"))
