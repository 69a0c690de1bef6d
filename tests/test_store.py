"""The table store: namespace, typed tables, listing, overwrite and date-wise overwrite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paywatch.schemas import GOLD_ANOMALY, GOLD_KPI_5M
from paywatch.sources.store import TableStore

UTC = dt.timezone.utc


def test_create_and_list_tables(spark, scratch_dir):
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_catalog")
    names = {r["tableName"] for r in store.create_tables().collect()}
    assert {"silver_payments", "silver_game_events", "gold_kpi_5m", "gold_anomaly"} <= names
    assert store.read("gold_kpi_5m").schema == GOLD_KPI_5M
    assert store.read("gold_anomaly").schema == GOLD_ANOMALY
    again = {r["tableName"] for r in store.create_tables().collect()}
    assert again == names
    assert "pw_catalog" in {r[0] for r in store.create_schema().collect()}


def test_overwrite_is_repeatable_and_partition_overwrite_keeps_other_dates(spark, scratch_dir):
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_dates")
    rows = [(dt.date(2026, 2, d), d, float(d)) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, "day date, k int, v double")
    first = sorted(store.overwrite(df, "t", "day").collect())
    assert sorted(store.overwrite(df, "t", "day").collect()) == first
    patch = spark.createDataFrame([(dt.date(2026, 2, 2), 2, 20.0)], "day date, k int, v double")
    after = {r["day"]: r["v"] for r in store.overwrite_partitions(patch, "t", "day").collect()}
    assert after == {dt.date(2026, 2, 1): 1.0, dt.date(2026, 2, 2): 20.0, dt.date(2026, 2, 3): 3.0}
    assert spark.table("pw_dates.t").where(F.col("day") == F.lit(dt.date(2026, 2, 2))).first()["v"] == 20.0


def test_same_namespace_at_two_roots_reads_its_own_data(spark, scratch_dir):
    first = TableStore(spark, root=f"{scratch_dir}/a", database="pw_shared")
    second = TableStore(spark, root=f"{scratch_dir}/b", database="pw_shared")
    first.overwrite(spark.createDataFrame([(1,)], "k int"), "t", None)
    first.publish("t")
    second.overwrite(spark.createDataFrame([(2,), (3,)], "k int"), "t", None)
    second.publish("t")
    assert sorted(r["k"] for r in second.open("t").collect()) == [2, 3]
    assert sorted(r["k"] for r in first.open("t").collect()) == [1]


def test_two_writers_of_one_table_and_tables_without_rows(spark, scratch_dir):
    one = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_versions")
    other = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_versions")
    days = spark.createDataFrame([(dt.date(2026, 2, 1), 1)], "day date, k int")
    first = one.overwrite(days, "t", "day")
    second = other.overwrite(days.where("false"), "t", "day")
    assert (first.count(), second.count()) == (1, 0)
    assert sorted(second.columns) == ["day", "k"]
    assert TableStore(spark, root=f"{scratch_dir}/tables", database="pw_versions").read("t").count() == 0
