"""Laws over the real tables: sums, bounds, stability under repartitioning and later data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff
from paywatch.functions.time import utc_date
from paywatch.operators import anomaly, kpi
from paywatch.plans.inputs import Inputs
from paywatch.schemas import PAYMENT_ATTEMPTS
from paywatch.sources import landing


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


def test_cube_sums_equal_clean_totals(inputs):
    clean = inputs.payments.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")).first()
    cube = inputs.kpi.agg(F.sum("pay_attempts").alias("n"), F.sum("revenue").alias("amt"),
                          F.max(F.col("pay_success") - F.col("pay_attempts")).alias("excess")).first()
    assert cube["n"] == clean["n"]
    assert abs(cube["amt"] - clean["amt"]) < 1e-6 * abs(clean["amt"])
    assert cube["excess"] <= 0


def test_ingest_laws(inputs):
    raw = inputs.raw_payments
    clean_ids = {r[0] for r in landing.clean_payments(raw).select("attempt_id").collect()}
    bad_ids = {r[0] for r in landing.quarantine_rows(raw, "attempt_id").select("attempt_id").collect()}
    all_ids = {r[0] for r in raw.select("attempt_id").distinct().collect()}
    assert not clean_ids & bad_ids
    assert clean_ids | bad_ids == all_ids


def test_schema_is_enforced(spark, scratch_dir):
    wrong = spark.createDataFrame([(1, "x")], "attempt_id int, event_ts string")
    wrong.write.parquet(f"{scratch_dir}/payment_attempts.parquet")
    with pytest.raises(landing.SchemaMismatch):
        landing.read_landing(spark, scratch_dir, "payment_attempts")


def test_repartitioning_changes_nothing(inputs):
    base = kpi.kpi_5m(inputs.payments).collect()
    again = kpi.kpi_5m(inputs.raw_payments.repartition(13, "user_id").transform(landing.clean_payments)).collect()
    assert diff(again, base) == []


def test_in_sample_bound_holds(inputs):
    days = inputs.totals.select(utc_date("bucket_5m").alias("d")).distinct().count()
    bound = (days - 1) / days ** 0.5
    low = anomaly.anomaly_table(inputs.totals).agg(F.min("z_score")).first()[0]
    assert low >= -bound - 1e-9


def test_later_days_never_change_earlier_trailing_scores(inputs):
    cut = dt.datetime(2026, 2, 12, tzinfo=dt.timezone.utc)
    full = anomaly.rolling_anomaly(inputs.totals).where(F.col("bucket_5m") < F.lit(cut)).collect()
    early = anomaly.rolling_anomaly(inputs.totals.where(F.col("bucket_5m") < F.lit(cut))).collect()
    assert diff(full, early) == []


def test_settled_revenue_never_exceeds_attempted(inputs):
    attempted = kpi.kpi_5m(inputs.payments)
    settled = kpi.kpi_5m(inputs.payments, revenue="settled").withColumnRenamed("revenue", "settled")
    keys = ["bucket_5m", "platform", "app_version", "region", "provider"]
    both = attempted.alias("a").join(settled.alias("s"),
                                     [F.col(f"a.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])
    bad = both.where((F.col("a.revenue") < F.col("s.settled") - 1e-9) & (F.col("a.revenue").isNotNull()))
    assert bad.count() == 0


def test_currency_cube_adds_up(inputs):
    keys = ["bucket_5m", "platform", "app_version", "region", "provider"]
    by_ccy = kpi.kpi_5m(inputs.payments, dims=(*keys[1:], "currency")).groupBy(*keys).agg(
        F.sum("pay_attempts").alias("pay_attempts"))
    base = kpi.kpi_5m(inputs.payments).select(*keys, "pay_attempts")
    assert diff(by_ccy.collect(), base.collect()) == []


def test_exact_dau_never_exceeds_cell_sum(inputs):
    assert kpi.exact_dau_per_bucket(inputs.loadable_payments).where(
        F.col("dau_exact") > F.col("dau_cell_sum")).count() == 0


def test_approx_dau_within_stated_error(inputs):
    exact = kpi.exact_dau_per_bucket(inputs.loadable_payments).select("bucket_5m", "dau_exact")
    approx = kpi.approx_dau_5m(inputs.loadable_payments)
    rows = exact.join(approx, "bucket_5m", "full").collect()
    assert all(r["dau_exact"] is not None and r["dau_approx"] is not None for r in rows)
    err = [abs(r["dau_approx"] - r["dau_exact"]) for r in rows]
    tight = sum(e <= max(1, 0.05 * r["dau_exact"]) for e, r in zip(err, rows))
    assert tight >= 0.95 * len(rows)
    assert all(e <= max(2, 0.15 * r["dau_exact"]) for e, r in zip(err, rows))


def test_hourly_volume_adds_up(inputs):
    total = kpi.hourly_event_volume(inputs.game_events).agg(F.sum("cnt")).first()[0]
    assert total == inputs.game_events.count()


def test_landing_schema_matches_declared(inputs):
    assert [f.name for f in inputs.raw_payments.schema.fields] == PAYMENT_ATTEMPTS.fieldNames()


@pytest.mark.parametrize("start,end", [("2026-02-11 13:02", "2026-02-11 13:58"), ("2026-02-11T12:59:59", "2026-02-11 14:00:01"),
                                       ("2026-02-11 13:05:00", "2026-02-11 13:05:00")])
def test_window_views_built_from_the_range_equal_the_full_cube(spark, data_root, inputs, start, end):
    from paywatch.operators import drilldown
    from paywatch.plans import views

    data = str(data_root / "sf0.01")
    narrowed = views.rate_slices_region(spark, data, start, end).collect()
    full = drilldown.rate_slices(inputs.kpi, drilldown.REGION_PLATFORM_VERSION, start, end).collect()
    assert diff(narrowed, full) == []
    trend = views.slice_trend(spark, data, {"platform": "iOS", "app_version": "1.3.0", "region": "SG"}, start, end)
    full_trend = kpi.slice_trend(inputs.kpi, {"platform": "iOS", "app_version": "1.3.0", "region": "SG"}, start, end)
    assert diff(trend.collect(), full_trend.collect()) == []
