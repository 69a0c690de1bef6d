"""Structured Streaming over the payment landing folder.

The landing folder receives Parquet files, mostly in arrival (``received_ts``)
order, but a file can be late by any time. Copies of one attempt are identical,
``received_ts`` included, so every job remembers the attempt ids it has seen by
arrival date, and drops from each micro-batch those seen in earlier ones. No row
is dropped for being late.

Each micro-batch is handed to ``foreachBatch`` and written with dynamic
partition overwrite into partitions that carry the batch id. A batch replayed
after a failure ignores its own earlier output and rewrites exactly the
partitions it wrote before, so every row lands once.

* :func:`ingest_stream` appends clean rows to silver_payments and rejects to
  payment_quarantine.
* :func:`kpi_stream` folds each batch into the cube through per (cell, payer)
  partial sums, so a row arriving days late still lands in its bucket and
  distinct payers stay exact, while a batch reads only the dates it touches.
* :func:`alert_stream` scores each bucket once, when the arrival clock passes
  ``bucket + close_after``, from per-batch partial counts of the rows that
  arrived before that moment.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywatch.functions.numeric import ratio_half_up
from paywatch.functions.time import shift_seconds, time_bucket, utc_date, utc_hour, utc_minute
from paywatch.operators import kpi as kpi_ops
from paywatch.operators.kpi import is_success
from paywatch.operators.scope import bounded_broadcast
from paywatch.schemas import GOLD_KPI_5M, PAYMENT_ATTEMPTS, ddl
from paywatch.session import checkpoint_dir, materialize, use_utc
from paywatch.sources import landing
from paywatch.sources.store import TableStore

MICROS_PER_DAY = 86_400_000_000


def stream_location(spark: SparkSession, name: str, source: str, store: TableStore) -> str:
    """Checkpoint folder of one streaming job, unique per source, sink and sink generation.

    The generation is an id stored beside the sink tables when they are first
    created. If the sink is removed, a new generation starts a fresh
    checkpoint, so the stream replays the landing folder instead of resuming
    offsets whose output no longer exists.
    """
    digest = hashlib.sha1(f"{source}|{store.root}".encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/paywatch/{name}-{digest}-{sink_generation(store)}"


def sink_generation(store: TableStore) -> str:
    if store.exists("_generation"):
        row = store.read("_generation").first()
        if row is not None:
            return row["generation"]
    generation = uuid.uuid4().hex[:12]
    store.spark.createDataFrame([(generation,)], "generation string").coalesce(1).write.mode(
        "overwrite").parquet(store.path("_generation"))
    return generation


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the payments' landing folder (or file) as a stream."""
    return landing_stream(spark, source, PAYMENT_ATTEMPTS, max_files_per_trigger)


def landing_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or file) as a stream under its declared schema.

    The schema of the files present is checked first, so a folder whose
    columns or types differ fails instead of being coerced.
    """
    landing.check_schema(spark.read.parquet(source), schema, source)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder = source
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def new_attempts(store: TableStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Return the batch's attempts that no earlier batch held, each once, and remember their ids.

    Copies arrive under one ``received_ts``, so only ids of the arrival dates in
    the batch are read back.
    """
    rows = batch.dropDuplicates(["attempt_id"]).withColumn("arrival_date", utc_date("received_ts"))
    seen = store.open("seen_attempts", ["arrival_date", "batch_id"])
    if seen is not None:
        days = batch.agg(F.min(utc_date("received_ts")), F.max(utc_date("received_ts"))).first()
        earlier = seen.where(F.col("arrival_date").between(*days) & (F.col("batch_id") < F.lit(int(batch_id))))
        rows = rows.join(earlier.select("attempt_id"), "attempt_id", "left_anti")
    fresh = materialize(rows, "stream_batch")
    write_batch(store, fresh.select("attempt_id", "arrival_date"), "seen_attempts", batch_id, ["arrival_date"])
    return fresh.select(*PAYMENT_ATTEMPTS.fieldNames())


def write_batch(store: TableStore, df: DataFrame, name: str, batch_id: int, partition_by: list[str],
                 sort_by: str | None = None) -> None:
    """Overwrite this batch's partitions of a sink table, then publish the table in the catalog."""
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        # Sorted files let later reads skip row groups by their min/max statistics.
        out = out.sortWithinPartitions(sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(store.path(name)))
    if partition_by:
        written = [{**r.asDict(), "batch_id": int(batch_id)} for r in df.select(*partition_by).distinct().collect()]
    else:
        written = [{"batch_id": int(batch_id)}]
    store.publish(name, [*partition_by, "batch_id"], out.schema, written)


def ingest_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Write the new attempts of one batch to silver_payments and payment_quarantine."""
    fresh = new_attempts(store, batch, batch_id)
    clean = fresh.where(landing.loadable()).withColumn("event_date", utc_date("event_ts"))
    write_batch(store, clean, "silver_payments", batch_id, ["event_date"])
    write_batch(store, landing.quarantine_rows(fresh, "attempt_id"), "payment_quarantine", batch_id, [])


def read_silver(store: TableStore) -> DataFrame:
    schema = f"{ddl(PAYMENT_ATTEMPTS)}, event_date date, batch_id long"
    return store.read("silver_payments", schema).select(*PAYMENT_ATTEMPTS.fieldNames(), "event_date")


def run_stream(stream: DataFrame, handler, location: str, trigger_once: bool = True):
    """Start a stream that hands each micro-batch to ``handler``, once over what is there or every minute."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", location)
    query = query.trigger(availableNow=True) if trigger_once else query.trigger(processingTime="1 minute")
    return query.start()


def ingest_stream(spark: SparkSession, source: str, store: TableStore, max_files_per_trigger: int | None = None,
                  wait: bool = True):
    """Continuously load clean, deduplicated payments into silver_payments (and rejects into the quarantine)."""
    use_utc(spark)
    stream = payment_stream(spark, source, max_files_per_trigger)
    query = run_stream(stream, lambda df, bid: ingest_batch(store, df, bid),
                 stream_location(spark, "ingest", source, store), trigger_once=wait)
    if wait:
        query.awaitTermination()
    return query


PAIR_KEYS = ("bucket_5m", *kpi_ops.KPI_DIMENSIONS, "user_id")
CELL_KEYS = ("bucket_5m", *kpi_ops.KPI_DIMENSIONS)


def batch_pairs(clean: DataFrame, width: int = 300) -> DataFrame:
    """Per (cell, payer) partial sums of one batch: attempts, successes, amount sum and non-null amount count."""
    return (kpi_ops.with_bucket(clean, width=width)
            .groupBy(*PAIR_KEYS)
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum(F.when(is_success(), 1).otherwise(0)).cast("long").alias("successes"),
                 F.sum("amount").alias("amount_sum"),
                 F.count("amount").alias("amount_n"))
            .withColumn("bucket_date", utc_date("bucket_5m")))


def cells_from_pairs(pairs: DataFrame) -> DataFrame:
    """Cube rows from (cell, payer) partial sums; a payer counts once per cell."""
    per_pair = pairs.groupBy(*PAIR_KEYS).agg(F.sum("attempts").alias("attempts"),
                                             F.sum("successes").alias("successes"),
                                             F.sum("amount_sum").alias("amount_sum"),
                                             F.sum("amount_n").alias("amount_n"))
    cells = per_pair.groupBy(*CELL_KEYS).agg(
        F.when(F.sum("amount_n") > 0, F.sum("amount_sum")).cast("double").alias("revenue"),
        F.sum("attempts").cast("long").alias("pay_attempts"),
        F.sum("successes").cast("long").alias("pay_success"),
        F.count(F.lit(1)).alias("dau_5m"))
    return cells.select(*CELL_KEYS, "revenue", "pay_attempts", "pay_success",
                        ratio_half_up(F.col("pay_success"), F.col("pay_attempts")).alias("pay_success_rate"),
                        "dau_5m")


def merge_cube_batch(store: TableStore, clean: DataFrame, batch_id: int, width: int = 300) -> None:
    """Fold one batch into gold_kpi_5m, rebuilding the UTC dates it touches.

    The batch's (cell, payer) partial sums are written to cube_pairs under its
    batch id. The touched dates of the gold table are then made anew from the
    pairs of all batches up to this one, distinct payers included, and never
    from what the gold table holds: a job stopped while it rewrites a date
    makes that date whole again when the batch is replayed.
    """
    pairs = batch_pairs(clean, width)
    write_batch(store, pairs, "cube_pairs", batch_id, ["bucket_date"], sort_by="bucket_5m")
    stored = store.table("cube_pairs").where(F.col("batch_id") <= F.lit(int(batch_id)))
    dates = [r["bucket_date"] for r in stored.where(F.col("batch_id") == F.lit(int(batch_id))).select("bucket_date").distinct().collect()]
    if not dates:
        return
    cells = cells_from_pairs(stored.where(F.col("bucket_date").isin(*dates))).withColumn("bucket_date", utc_date("bucket_5m"))
    (cells.hint("rebalance", "bucket_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket_date").parquet(store.path("gold_kpi_5m")))
    store.publish("gold_kpi_5m", "bucket_date", cells.schema, new_partitions=[{"bucket_date": d} for d in dates])


def kpi_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Fold the new clean attempts of one batch into the cube."""
    merge_cube_batch(store, new_attempts(store, batch, batch_id).where(landing.loadable()), batch_id)


def kpi_stream(spark: SparkSession, source: str, store: TableStore, max_files_per_trigger: int | None = None,
               wait: bool = True):
    """Maintain gold_kpi_5m from the payment stream; late rows update their own date."""
    use_utc(spark)
    stream = payment_stream(spark, source, max_files_per_trigger)
    query = run_stream(stream, lambda df, bid: kpi_batch(store, df, bid),
                 stream_location(spark, "kpi", source, store), trigger_once=wait)
    if wait:
        query.awaitTermination()
    return query


def read_cube(store: TableStore) -> DataFrame:
    if not store.exists("gold_kpi_5m"):
        return store.spark.createDataFrame([], GOLD_KPI_5M)
    return store.read("gold_kpi_5m", f"{ddl(GOLD_KPI_5M)}, bucket_date date").select(*GOLD_KPI_5M.fieldNames())


ALERT_COLUMNS = ("bucket_5m", "metric", "actual", "baseline", "std", "z_score", "impact_estimated", "alert_ts")


def alert_batch(store: TableStore, baseline: DataFrame, batch: DataFrame, batch_id: int,
                close_after: int = 900, width: int = 300, min_history: int = 5, floor: float = 0.03,
                threshold: float = 3.0, unit_value: float = 50.0) -> None:
    """Partial counts of rows that arrived before their bucket closed, then alerts for newly closed buckets."""
    _alert_batch(store, baseline, new_attempts(store, batch, batch_id), batch_id, close_after, width, min_history, floor,
                 threshold, unit_value)


def _alert_batch(store: TableStore, baseline: DataFrame, batch: DataFrame, batch_id: int, close_after: int,
                 width: int, min_history: int, floor: float, threshold: float, unit_value: float) -> None:
    spark = batch.sparkSession
    rows = (batch.where(landing.loadable())
            .withColumn("bucket_5m", time_bucket("event_ts", width))
            .withColumn("close_ts", shift_seconds("bucket_5m", int(close_after))))
    partial = (rows.where(F.col("received_ts") < F.col("close_ts"))
               .groupBy("bucket_5m", "close_ts")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.sum(F.when(is_success(), 1).otherwise(0)).cast("long").alias("successes"))
               .withColumn("bucket_date", utc_date("bucket_5m")))
    write_batch(store, partial, "alert_partials", batch_id, ["bucket_date"])

    # The arrival clock is a number here: a time without zone would take on the zone of the machine that plans the query.
    clock = batch.agg(F.max(F.unix_micros("received_ts")).alias("p")).first()["p"]
    previous = _previous_clock(store, batch_id)
    now = max([c for c in (clock, previous) if c is not None], default=None)
    progress = spark.createDataFrame([(now,)], "clock long")
    write_batch(store, progress, "alert_progress", batch_id, [])
    if now is None:
        return
    closing = F.unix_micros("close_ts") <= F.lit(now)
    partials = store.table("alert_partials").where(F.col("batch_id") <= F.lit(int(batch_id)))
    if previous is not None:
        closing = closing & (F.unix_micros("close_ts") > F.lit(previous))
        # Only buckets closing in (previous, now] can be scored: prune to their dates.
        first_day = dt.date(1970, 1, 1) + dt.timedelta(days=(previous - close_after * 1_000_000) // MICROS_PER_DAY)
        partials = partials.where(F.col("bucket_date") >= F.lit(first_day))
    closed = (partials.where(closing).groupBy("bucket_5m", "close_ts")
              .agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes")))
    scored = (closed.withColumn("day", utc_date("bucket_5m")).withColumn("h", utc_hour("bucket_5m"))
              .withColumn("m", utc_minute("bucket_5m"))
              .join(bounded_broadcast(baseline), ["day", "h", "m"], "left")
              .withColumn("actual", F.col("successes") / F.col("attempts"))
              .where(F.coalesce(F.col("n_history"), F.lit(0)) >= F.lit(int(min_history)))
              .withColumn("z_score", (F.col("actual") - F.col("baseline"))
                          / F.greatest(F.col("std"), F.lit(float(floor))))
              .where(F.col("z_score") < F.lit(-float(threshold))))
    alerts = scored.select("bucket_5m", F.lit("pay_success_rate").alias("metric"), "actual", "baseline", "std",
                           "z_score",
                           ((F.col("baseline") - F.col("actual")) * F.col("attempts") * F.lit(float(unit_value)))
                           .alias("impact_estimated"),
                           F.col("close_ts").alias("alert_ts"))
    write_batch(store, alerts, "alerts", batch_id, [])


def _previous_clock(store: TableStore, batch_id: int):
    """Arrival clock after the previous batch (micro-batch ids are consecutive)."""
    progress = store.open("alert_progress", "batch_id") if batch_id else None
    if progress is None:
        return None
    row = progress.where(F.col("batch_id") == F.lit(int(batch_id) - 1)).agg(F.max("clock").alias("p")).first()
    if row is None or row["p"] is None:
        row = progress.where(F.col("batch_id") < F.lit(int(batch_id))).agg(F.max("clock").alias("p")).first()
    return row["p"] if row else None


def alert_stream(spark: SparkSession, source: str, store: TableStore, baseline: DataFrame,
                 max_files_per_trigger: int | None = None, wait: bool = True, close_after: int = 900):
    """Alert on success-rate drops ``close_after`` seconds after each bucket starts.

    ``baseline`` is the batch-prepared table of
    :func:`paywatch.operators.anomaly.alert_baseline` (one row per date and
    slot, a few hundred rows a day), broadcast to every batch.
    """
    use_utc(spark)
    stream = payment_stream(spark, source, max_files_per_trigger)
    query = run_stream(stream, lambda df, bid: alert_batch(store, baseline, df, bid, close_after=close_after),
                 stream_location(spark, "alerts", source, store), trigger_once=wait)
    if wait:
        query.awaitTermination()
    return query


def read_alerts(store: TableStore) -> DataFrame:
    schema = ("bucket_5m timestamp, metric string, actual double, baseline double, std double, "
              "z_score double, impact_estimated double, alert_ts timestamp")
    if not store.exists("alerts"):
        return store.spark.createDataFrame([], schema)
    return store.read("alerts", f"{schema}, batch_id long").select(*ALERT_COLUMNS)
