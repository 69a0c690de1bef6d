"""Streams over an arrival-ordered landing folder equal the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff
from helpers import at, payments
from paywatch.functions.time import shift_seconds, time_bucket, utc_date
from paywatch.operators import anomaly
from paywatch.operators.anomaly import with_slot
from paywatch.plans.inputs import Inputs
from paywatch.schemas import PAYMENT_ATTEMPTS
from paywatch.sources import landing
from paywatch.sources.store import TableStore
from paywatch.streaming import payments as stream_ops


def _arrival_parts(spark, source: str, parts: int):
    """The table cut into ``parts`` frames by arrival time, as a landing folder receives it."""
    raw = spark.read.parquet(source)
    times = sorted(r[0] for r in raw.select("received_ts").collect())
    cuts = [None, *[times[len(times) * i // parts] for i in range(1, parts)], None]
    frames = []
    for lo, hi in zip(cuts, cuts[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_ts") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("received_ts") < F.lit(hi))
        frames.append(raw.where(cond))
    return frames


def _deliver(frames, landing_dir: str, start: int, stop: int) -> None:
    """Append arrival parts ``start..stop-1`` to the landing folder, one write (one file) each."""
    for frame in frames[start:stop]:
        frame.orderBy("received_ts").coalesce(1).write.mode("append").parquet(landing_dir)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def frames(spark, data_root):
    return _arrival_parts(spark, str(data_root / "sf0.01" / "payment_attempts.parquet"), 4)


def test_ingest_and_kpi_streams_survive_a_restart(spark, inputs, frames, scratch_dir):
    landing_dir = f"{scratch_dir}/landing"
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_kpi")
    _deliver(frames, landing_dir, 0, 2)
    stream_ops.kpi_stream(spark, landing_dir, store, max_files_per_trigger=1)
    _deliver(frames, landing_dir, 2, 4)
    stream_ops.kpi_stream(spark, landing_dir, store, max_files_per_trigger=1)
    stream_ops.kpi_stream(spark, landing_dir, store, max_files_per_trigger=1)
    assert diff(stream_ops.read_cube(store).collect(), inputs.kpi.collect()) == []

    store = TableStore(spark, root=f"{scratch_dir}/loaded", database="pw_stream_ingest")
    stream_ops.ingest_stream(spark, landing_dir, store, max_files_per_trigger=3)
    stream_ops.ingest_stream(spark, landing_dir, store, max_files_per_trigger=3)
    silver = stream_ops.read_silver(store).select(*PAYMENT_ATTEMPTS.fieldNames())
    assert diff(silver.collect(), inputs.payments.collect()) == []
    quarantine = store.read("payment_quarantine").select("attempt_id", "reason", "event_ts", "user_id", "received_ts")
    assert diff(quarantine.collect(), landing.quarantine_rows(inputs.raw_payments, "attempt_id").collect()) == []


def test_copies_in_different_batches_count_once(spark, scratch_dir):
    first = payments(spark, [{"attempt_id": 7, "event_ts": at(10, 1), "received_ts": at(10, 2)},
                             {"attempt_id": 8, "event_ts": at(10, 1), "received_ts": at(10, 3)}])
    second = payments(spark, [{"attempt_id": 8, "event_ts": at(10, 1), "received_ts": at(10, 3)},
                              {"attempt_id": 9, "event_ts": at(10, 2), "received_ts": at(10, 4)}])
    source = f"{scratch_dir}/landing"
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_dups")
    first.coalesce(1).write.mode("append").parquet(source)
    stream_ops.kpi_stream(spark, source, store)
    second.coalesce(1).write.mode("append").parquet(source)
    stream_ops.kpi_stream(spark, source, store)
    cube = stream_ops.read_cube(store).collect()
    assert [(r["pay_attempts"], r["dau_5m"]) for r in cube] == [(3, 1)]


def test_files_out_of_order_and_a_copy_days_later(spark, scratch_dir):
    source = f"{scratch_dir}/landing"
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_order")
    for attempt, hour in ((1, 10), (2, 15), (3, 12), (1, 10)):
        payments(spark, [{"attempt_id": attempt, "event_ts": at(hour, 1), "received_ts": at(hour, 2)}]).coalesce(1).write.mode(
            "append").parquet(source)
        stream_ops.ingest_stream(spark, source, store)
    assert sorted(r["attempt_id"] for r in stream_ops.read_silver(store).collect()) == [1, 2, 3]


def test_replay_after_a_lost_partition_gives_the_whole_date(spark, scratch_dir):
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_replay")
    first = payments(spark, [{"attempt_id": 1, "event_ts": at(10, 1), "received_ts": at(10, 2)}])
    second = payments(spark, [{"attempt_id": 2, "event_ts": at(11, 1), "received_ts": at(11, 2)}])
    stream_ops.kpi_batch(store, first, 0)
    stream_ops.kpi_batch(store, second, 1)
    # As if the job had stopped between removing the date's old files and writing the new ones.
    stream_ops.read_cube(store).where("false").write.mode("overwrite").parquet(store.path("gold_kpi_5m"))
    stream_ops.kpi_batch(store, second, 1)
    assert sorted(r["bucket_5m"].hour for r in stream_ops.read_cube(store).collect()) == [10, 11]


def test_streams_without_clean_rows_return_empty_tables(spark, scratch_dir):
    source = f"{scratch_dir}/landing"
    payments(spark, [{"attempt_id": 1, "event_ts": None, "received_ts": at(10, 2)}]).write.parquet(source)
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_none")
    stream_ops.ingest_stream(spark, source, store)
    assert stream_ops.read_silver(store).count() == 0


def test_late_row_updates_its_own_bucket(spark, scratch_dir):
    source = f"{scratch_dir}/landing"
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_late")
    payments(spark, [{"attempt_id": 1, "event_ts": at(10, 1), "received_ts": at(10, 2)}]).write.parquet(source)
    stream_ops.kpi_stream(spark, source, store)
    late = at(10, 3) + dt.timedelta(hours=30)
    payments(spark, [{"attempt_id": 2, "event_ts": at(10, 2), "received_ts": late, "user_id": "u2"}]).write.mode(
        "append").parquet(source)
    stream_ops.kpi_stream(spark, source, store)
    assert [(r["pay_attempts"], r["dau_5m"]) for r in stream_ops.read_cube(store).collect()] == [(2, 2)]


def test_alert_stream_matches_batch_and_emits_once(spark, inputs, frames, scratch_dir):
    landing_dir = f"{scratch_dir}/landing"
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_alerts")
    baseline = store.overwrite(anomaly.alert_baseline(inputs.totals), "alert_baseline")
    _deliver(frames, landing_dir, 0, 3)
    stream_ops.alert_stream(spark, landing_dir, store, baseline, max_files_per_trigger=1)
    _deliver(frames, landing_dir, 3, 4)
    stream_ops.alert_stream(spark, landing_dir, store, baseline, max_files_per_trigger=1)
    stream_ops.alert_stream(spark, landing_dir, store, baseline, max_files_per_trigger=1)
    alerts = stream_ops.read_alerts(store).collect()
    assert alerts and len({r["bucket_5m"] for r in alerts}) == len(alerts)
    assert all(r["alert_ts"] - r["bucket_5m"] == dt.timedelta(minutes=15) for r in alerts)

    last_arrival = inputs.raw_payments.agg(F.max("received_ts")).first()[0]
    clean = inputs.payments.withColumn("bucket_5m", time_bucket("event_ts"))
    close = shift_seconds("bucket_5m", 900)
    on_time = (clean.where((F.col("received_ts") < close) & (close <= F.lit(last_arrival)))
               .groupBy("bucket_5m").agg(F.count(F.lit(1)).alias("a"),
                                         F.sum((F.col("payment_status") == "success").cast("int")).alias("s")))
    expected = (with_slot(on_time).withColumn("day", utc_date("bucket_5m"))
                .join(baseline, ["day", "h", "m"]).where(F.col("n_history") >= 5)
                .withColumn("z", (F.col("s") / F.col("a") - F.col("baseline")) / F.greatest("std", F.lit(0.03)))
                .where(F.col("z") < -3))
    assert sorted(r["bucket_5m"] for r in alerts) == sorted(r["bucket_5m"] for r in expected.collect())


def test_stream_sinks_are_catalog_tables(spark, scratch_dir):
    source = f"{scratch_dir}/landing"
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_catalog")
    payments(spark, [{"attempt_id": 1, "event_ts": at(10, 1), "received_ts": at(10, 2)}]).write.parquet(source)
    stream_ops.kpi_stream(spark, source, store)
    late = at(10, 3) + dt.timedelta(days=2)
    payments(spark, [{"attempt_id": 2, "event_ts": at(10, 2) + dt.timedelta(days=1), "received_ts": late}]).write.mode(
        "append").parquet(source)
    stream_ops.kpi_stream(spark, source, store)
    assert spark.table("pw_stream_catalog.gold_kpi_5m").count() == 2
    assert spark.table("pw_stream_catalog.cube_pairs").count() == 2


def test_resume_after_the_catalog_is_lost(spark, inputs, frames, scratch_dir):
    landing_dir = f"{scratch_dir}/landing"
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stream_forget")
    _deliver(frames, landing_dir, 0, 2)
    stream_ops.kpi_stream(spark, landing_dir, store, max_files_per_trigger=1)
    # A new session with an empty catalog sees only the files: drop the (external) table entries.
    for row in spark.sql("SHOW TABLES IN pw_stream_forget").collect():
        spark.sql(f"DROP TABLE pw_stream_forget.{row['tableName']}")
    _deliver(frames, landing_dir, 2, 4)
    stream_ops.kpi_stream(spark, landing_dir, store, max_files_per_trigger=1)
    assert diff(stream_ops.read_cube(store).collect(), inputs.kpi.collect()) == []


def test_two_stream_jobs_on_one_landing_folder_do_not_collide(spark, inputs, frames, scratch_dir):
    from paywatch.plans import streams

    data_dir = f"{scratch_dir}/land"
    landing_table = f"{data_dir}/payment_attempts.parquet"
    _deliver(frames, landing_table, 0, 2)
    streams.stream_ingest_payments(spark, data_dir)
    _deliver(frames, landing_table, 2, 4)
    cube = streams.stream_kpi_5m(spark, data_dir)
    silver = streams.stream_ingest_payments(spark, data_dir)
    assert diff(silver.collect(), inputs.payments.collect()) == []
    assert diff(cube.collect(), inputs.kpi.collect()) == []
