"""Hand-worked cases: bucket edges, nulls, double-counted payers, bounds and intervals."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import UTC, at, payments, totals
from paywatch.functions.numeric import ratio_half_up
from paywatch.operators import anomaly, dashboard, drilldown, incidents, kpi


@pytest.fixture()
def h1(spark):
    return payments(spark, [
        {"event_ts": at(10, 0), "user_id": "u1", "amount": 10.0, "provider": "prov_a", "payment_status": "success"},
        {"event_ts": at(10, 2), "user_id": "u1", "amount": 5.0, "provider": "prov_b", "payment_status": "success"},
        {"event_ts": at(10, 3), "user_id": "u2", "amount": None, "provider": "prov_a", "payment_status": None},
        {"event_ts": at(10, 4, 59), "user_id": "u1", "amount": 20.0, "provider": "prov_a",
         "payment_status": "fail", "error_code": "TOKEN_EXPIRED"},
        {"event_ts": at(10, 5), "user_id": "u2", "amount": 40.0, "provider": "prov_a", "payment_status": "fail"},
    ])


def test_cube_edges_nulls_and_payers(h1):
    rows = {(r["bucket_5m"], r["provider"]): r for r in kpi.kpi_5m(h1).collect()}
    a = rows[(at(10, 0).replace(tzinfo=None), "prov_a")]
    assert (a["revenue"], a["pay_attempts"], a["pay_success"], a["pay_success_rate"], a["dau_5m"]) == (30.0, 3, 1, 0.3333, 2)
    b = rows[(at(10, 0).replace(tzinfo=None), "prov_b")]
    assert (b["revenue"], b["pay_attempts"], b["pay_success"], b["pay_success_rate"], b["dau_5m"]) == (5.0, 1, 1, 1.0, 1)
    c = rows[(at(10, 5).replace(tzinfo=None), "prov_a")]
    assert (c["revenue"], c["pay_attempts"], c["pay_success"], c["pay_success_rate"], c["dau_5m"]) == (40.0, 1, 0, 0.0, 1)
    assert len(rows) == 3


def test_totals_sum_cells_and_settled_revenue(h1):
    first = kpi.kpi_overall(kpi.kpi_5m(h1)).orderBy("bucket_5m").first()
    assert (first["revenue"], first["pay_success_rate"], first["dau_5m"]) == (35.0, 0.5, 3)
    settled = kpi.kpi_overall(kpi.kpi_5m(h1, revenue="settled")).orderBy("bucket_5m").first()
    assert settled["revenue"] == 15.0


def test_error_codes_and_samples(h1):
    codes = {r["error_code"]: r["cnt"] for r in drilldown.error_code_ranking(h1, at(10, 0), at(10, 10)).collect()}
    assert codes == {"SUCCESS": 4, "TOKEN_EXPIRED": 1}
    samples = drilldown.failure_samples(h1, at(10, 0), at(10, 10)).collect()
    assert [r["event_ts"] for r in samples] == [at(10, 4, 59).replace(tzinfo=None), at(10, 5).replace(tzinfo=None)]


def test_unaligned_window_drops_buckets_but_not_raw_rows(h1):
    cube = kpi.kpi_5m(h1)
    assert drilldown.rate_slices(cube, drilldown.PLATFORM_VERSION, at(10, 2), at(10, 5)).count() == 0
    codes = drilldown.error_code_ranking(h1, at(10, 2), at(10, 5)).collect()
    assert sum(r["cnt"] for r in codes) == 3


def test_literal_success_code_is_its_own_group(spark):
    df = payments(spark, [{"event_ts": at(10, 0), "error_code": None},
                          {"event_ts": at(10, 1), "error_code": "SUCCESS"},
                          {"event_ts": at(10, 2), "error_code": "SUCCESS"}])
    rows = sorted((r["error_code"], r["cnt"]) for r in drilldown.error_code_ranking(df, at(10, 0), at(11, 0)).collect())
    assert rows == [("SUCCESS", 1), ("SUCCESS", 2)]


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (1, 32)], "s long, a long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("s"), F.col("a"))).collect()]
    assert got == [0.0713, 0.3333, 0.6667, 0.0313]


def _in_sample_case(spark, n: int):
    slot = dt.datetime(2026, 2, 1, 10, 0, tzinfo=UTC)
    rows = [(slot + dt.timedelta(days=i), 100, 98, 5000.0) for i in range(n - 1)]
    rows.append((slot + dt.timedelta(days=n - 1), 100, 80, 4000.0))
    return totals(spark, rows)


@pytest.mark.parametrize("n,z,flag", [(1, 0.0, False), (3, -1.1547, False), (10, -2.8460, False), (11, -3.0151, True)])
def test_in_sample_bound(spark, n, z, flag):
    scores = anomaly.anomaly_table(_in_sample_case(spark, n)).orderBy(F.col("bucket_5m").desc()).collect()
    last = [r for r in scores if r["bucket_5m"] == scores[0]["bucket_5m"]]
    assert len(last) == 2
    for r in last:
        assert round(r["z_score"], 4) == z
        assert r["is_anomaly"] is flag


def test_in_sample_impacts_and_summaries(spark):
    t = _in_sample_case(spark, 11)
    scores = anomaly.anomaly_table(t)
    flagged = {r["metric"]: r["impact_estimated"] for r in dashboard.flagged(scores).collect()}
    assert round(flagged["pay_success_rate"], 2) == 818.18
    assert round(flagged["revenue"], 2) == 909.09
    summary = dashboard.anomaly_summary(scores, t).first()
    assert round(summary["estimated_loss"], 2) == 1727.27
    merged = incidents.anomaly_intervals(scores, max_gap=0).first()
    assert round(merged["impact"], 2) == 909.09


def test_no_flag_gives_empty_feed_and_null_summary(spark):
    t = _in_sample_case(spark, 3)
    scores = anomaly.anomaly_table(t)
    assert dashboard.anomaly_feed(scores).count() == 0
    row = dashboard.anomaly_summary(scores, t).first()
    assert all(row[c] is None for c in row.asDict())


def _trailing_case(spark, last_day: int):
    rates = [0.97, 0.98, 0.99, 0.97, 0.98, 0.99, 0.98]
    slot = dt.datetime(2026, 2, 1, 10, 0, tzinfo=UTC)
    rows = [(slot + dt.timedelta(days=i), 1000, int(round(r * 1000)), 100.0) for i, r in enumerate(rates)]
    rows.append((slot + dt.timedelta(days=last_day - 1), 1000, 800, 100.0))
    return totals(spark, rows), slot + dt.timedelta(days=last_day - 1)


@pytest.mark.parametrize("center", ["mean", "median"])
@pytest.mark.parametrize("floor,z", [(1e-9, -22.05), (0.03, -6.0)])
def test_trailing_baseline(spark, center, floor, z):
    t, last = _trailing_case(spark, 8)
    fn = anomaly.rolling_anomaly if center == "mean" else anomaly.rolling_median_anomaly
    rows = {(r["bucket_5m"], r["metric"]): r for r in fn(t, floors={"pay_success_rate": floor}).collect()}
    day8 = rows[(last.replace(tzinfo=None), "pay_success_rate")]
    assert math.isclose(day8["baseline"], 0.98, abs_tol=1e-12)
    assert round(day8["std"], 6) == 0.008165
    assert round(day8["z_score"], 2) == z
    assert day8["n_history"] == 7 and day8["is_anomaly"]
    early = [r for (b, m), r in rows.items() if m == "pay_success_rate" and r["n_history"] < 5]
    assert len(early) == 5 and all(r["z_score"] is None and r["is_anomaly"] is False for r in early)


def test_trailing_history_is_a_calendar_range(spark):
    t, last = _trailing_case(spark, 11)
    rows = {(r["bucket_5m"], r["metric"]): r for r in anomaly.rolling_anomaly(t).collect()}
    day11 = rows[(last.replace(tzinfo=None), "pay_success_rate")]
    assert day11["n_history"] == 4 and day11["z_score"] is None and day11["is_anomaly"] is False


def _flags(spark, starts):
    data = [(at(h, m), "pay_success_rate", 0.5, 1.0, 0.1, -5.0, True, 10.0) for h, m in starts]
    return spark.createDataFrame(data, "bucket_5m timestamp, metric string, actual double, baseline double, std double, "
                                       "z_score double, is_anomaly boolean, impact_estimated double")


def test_intervals_merge_with_gap(spark):
    flags = _flags(spark, [(10, 5), (10, 10), (10, 20)])
    tight = sorted((r["window_start"], r["window_end"], r["n_buckets"])
                   for r in incidents.anomaly_intervals(flags, max_gap=0).collect())
    assert tight == [(at(10, 5).replace(tzinfo=None), at(10, 15).replace(tzinfo=None), 2),
                     (at(10, 20).replace(tzinfo=None), at(10, 25).replace(tzinfo=None), 1)]
    loose = incidents.anomaly_intervals(flags, max_gap=1).collect()
    assert [(r["window_start"], r["window_end"], r["n_buckets"]) for r in loose] == [
        (at(10, 5).replace(tzinfo=None), at(10, 25).replace(tzinfo=None), 3)]
    summary = dashboard.incident_summary(flags).first()
    assert (summary["window_start"], summary["window_end"]) == (at(10, 5).replace(tzinfo=None), at(10, 20).replace(tzinfo=None))


def test_failure_samples_ignore_partitioning(spark):
    rows = [{"event_ts": at(10, 0), "payment_status": "fail", "attempt_id": 1000 - i, "user_id": f"u{i}"}
            for i in range(25)]
    df = payments(spark, rows)
    base = [r["user_id"] for r in drilldown.failure_samples(df, at(10, 0), at(11, 0)).collect()]
    for n in (1, 3, 7):
        again = [r["user_id"] for r in drilldown.failure_samples(df.repartition(n), at(10, 0), at(11, 0)).collect()]
        assert again == base
    assert len(base) == 20 and base[0] == "u24"


def test_hot_account_and_copies_against_brute_force(spark):
    # Made-up traffic: one account holds a third of all attempts, and one attempt is delivered many times.
    import random

    rng = random.Random(7)
    rows = []
    for i in range(600):
        hot = i % 3 == 0
        rows.append({"attempt_id": i, "event_ts": at(10, rng.randrange(0, 15), rng.randrange(0, 60)),
                     "user_id": "reseller" if hot else f"u{rng.randrange(40)}",
                     "amount": None if i % 17 == 0 else rng.choice([0.99, 1.99, 4.99]),
                     "payment_status": rng.choice(["success", "success", "fail", "SUCCESS", None]),
                     "platform": rng.choice(["iOS", "Android", None]), "provider": rng.choice(["p1", "p2"])})
    rows += [dict(rows[5]) for _ in range(200)]
    df = payments(spark, rows).repartition(5)
    from paywatch.sources.landing import clean_payments
    got = {(r["bucket_5m"], r["platform"], r["provider"]): r
           for r in kpi.kpi_5m(clean_payments(df, kpi.CUBE_COLUMNS)).collect()}
    unique = {r["attempt_id"]: r for r in rows}.values()
    expect = {}
    for r in unique:
        ts = r["event_ts"].replace(tzinfo=None)
        key = (ts.replace(minute=ts.minute - ts.minute % 5, second=0), r["platform"], r["provider"])
        cell = expect.setdefault(key, {"n": 0, "s": 0, "amounts": [], "users": set()})
        cell["n"] += 1
        cell["s"] += r["payment_status"] == "success"
        if r["amount"] is not None:
            cell["amounts"].append(r["amount"])
        cell["users"].add(r["user_id"])
    assert set(got) == set(expect)
    for key, cell in expect.items():
        row = got[key]
        assert (row["pay_attempts"], row["pay_success"], row["dau_5m"]) == (cell["n"], cell["s"], len(cell["users"]))
        assert (row["revenue"] is None) == (not cell["amounts"])
        if cell["amounts"]:
            assert math.isclose(row["revenue"], sum(cell["amounts"]), rel_tol=1e-9)
