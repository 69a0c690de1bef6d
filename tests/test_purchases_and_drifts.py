"""Purchases followed over time, slow drifts and the search for causes, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import time
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import DAY, at, payments
from paywatch.operators import drift, payers, retries, search
from paywatch.plans import incidents as incident_jobs
from paywatch.plans import streams, tables, views
from paywatch.schemas import CHECKOUTS, PAYMENT_ATTEMPTS
from paywatch.sources.store import TableStore
from paywatch.streaming import checkout_watch

UTC = dt.timezone.utc
FOLDERS = ("sf0.01", "odd")
DIMENSIONS = ("platform", "app_version", "region", "provider")
SINCE = dt.datetime(2026, 2, 2, tzinfo=UTC)


def utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, dt.datetime) and value.tzinfo is None else value


def read(folder, table: str, columns: str, where: str = "true") -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    rows = con.sql(f"SELECT DISTINCT {columns} FROM read_parquet('{folder}/{table}.parquet') WHERE {where}").fetchall()
    return [tuple(utc(v) for v in row) for row in rows]


def result(df) -> list[tuple]:
    """Rows with all times in UTC, whatever the zone of this machine."""
    times = [f.name for f in df.schema if f.dataType.simpleString() == "timestamp"]
    rows = df.withColumns({name: F.unix_micros(name) for name in times}).collect()
    moment = lambda v: None if v is None else dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=v)
    return [tuple(moment(v) if name in times else v for name, v in r.asDict().items()) for r in rows]


CLEAN = "event_ts IS NOT NULL AND user_id IS NOT NULL"


def plain_chains(rows: list[tuple], gap: int = 900) -> set[tuple]:
    """``rows``: (user, time, attempt, status, provider, error code)."""
    out, by_user = set(), defaultdict(list)
    for row in rows:
        by_user[row[0]].append(row)
    for user, own in by_user.items():
        own.sort(key=lambda r: (r[1], r[2]))
        i = 0
        while i < len(own):
            if own[i][3] != "fail":
                i += 1
                continue
            chain = [own[i]]
            i += 1
            while chain[-1][3] != "success" and i < len(own) and own[i][1] - chain[-1][1] <= dt.timedelta(seconds=gap):
                chain.append(own[i])
                i += 1
            paid = chain[-1][3] == "success"
            out.add((chain[0][2], user, chain[0][1], chain[-1][1], len(chain), len({r[4] for r in chain} - {None}), chain[0][5],
                     "recovered" if paid else "given_up", chain[-1][4] if paid else None))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_retry_chains_of_all_payments(spark, data_root, folder):
    rows = read(data_root / folder, "payment_attempts", "user_id, event_ts, attempt_id, payment_status, provider, error_code", CLEAN)
    found = result(views.payment_retry_chains(spark, str(data_root / folder)))
    assert len(found) == len(set(found)) and set(found) == plain_chains(rows)


def test_retry_chains_across_hours(spark):
    steps = [(0, 50, "pending"), (0, 58, "fail"), (1, 2, None), (1, 10, "success"), (1, 11, "pending"), (1, 59, "fail"), (2, 1, "pending"),
             (2, 14, "fail"), (2, 30, "success"), (3, 59, "fail"), (4, 14, "fail"), (4, 29, "pending"), (5, 0, "fail")]
    rows = [{"event_ts": at(h, m), "payment_status": s, "provider": f"p{i % 3}"} for i, (h, m, s) in enumerate(steps)]
    found = retries.retry_chains(payments(spark, rows))
    expected = plain_chains([("u1", at(h, m), i + 1, s, f"p{i % 3}", None) for i, (h, m, s) in enumerate(steps)])
    assert set(result(found)) == expected and len(expected) == 4
    assert retries.retry_chains(payments(spark, rows).where("false")).count() == 0


def plain_issues(paid_rows: list[tuple], checkouts: list[tuple], since: dt.datetime, limit: int = 7200) -> set[tuple]:
    """``paid_rows``: (attempt, received, status); ``checkouts``: (attempt, opened, outcome)."""
    same = lambda value, wanted: (value or "").strip().lower() == wanted
    paid = {a: received for a, received, status in paid_rows if same(status, "success")}
    clock = max(received for _, received, _ in paid_rows)
    opened = defaultdict(list)
    for attempt, moment, outcome in checkouts:
        if attempt is not None and moment is not None and moment >= since:
            opened[attempt].append((moment, outcome))
    out = set()
    for attempt, own in opened.items():
        halves = {"not_delivered": paid.get(attempt), "not_paid": min((m for m, o in own if same(o, "delivered")), default=None)}
        there = sorted((m, issue) for issue, m in halves.items() if m)
        if there:
            due, other = there[0][0] + dt.timedelta(seconds=limit), there[1][0] if len(there) > 1 else None
            if due <= clock and (other is None or other > due):
                out.add((attempt, there[0][1], due, other))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_checkout_watch_equals_the_batch_result(spark, data_root, folder, scratch_dir):
    path = data_root / folder
    expected = plain_issues(read(path, "payment_attempts", "attempt_id, received_ts, payment_status"),
                            read(path, "checkouts", "attempt_id, opened_at, outcome"), SINCE)
    store = TableStore(spark, root=f"{scratch_dir}/tables", database=f"pw_watch_{folder}".replace(".", "_"))
    found = result(streams.stream_checkout_watch(spark, str(path), store))
    assert len(found) == len(expected) and set(found) == expected


def test_checkout_watch_reports_once_without_further_rows(spark, scratch_dir):
    """Files come one by one and the stream is started anew each time."""
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_watch_steps")
    paid_rows, checkouts = [], []

    def arrive(new_paid: list[tuple], new_checkouts: list[tuple]) -> set[tuple]:
        paid_rows.extend(new_paid)
        checkouts.extend(new_checkouts)
        payments(spark, [{"attempt_id": a, "received_ts": r, "event_ts": r, "payment_status": s} for a, r, s in new_paid]).coalesce(1).write.mode(
            "append").parquet(f"{scratch_dir}/payments")
        spark.createDataFrame([(100 + len(checkouts) + i, a, m, "ip15", o) for i, (a, m, o) in enumerate(new_checkouts)], CHECKOUTS).coalesce(
            1).write.mode("append").parquet(f"{scratch_dir}/checkouts")
        checkout_watch.checkout_watch(spark, f"{scratch_dir}/payments", f"{scratch_dir}/checkouts", store, DAY)
        found = result(checkout_watch.read_checkout_issues(store))
        assert len(found) == len(set(found)) and set(found) == plain_issues(paid_rows, checkouts, DAY)
        return {(a, issue, other) for a, issue, _, other in found}

    # Paid but not delivered, delivered in time, closed without a charge, bought on the web.
    assert arrive([(1, at(8, 0), "success"), (2, at(8, 1), " SUCCESS"), (3, at(8, 2), "fail"), (4, at(8, 3), "success")],
                  [(1, at(8, 0), "failed"), (2, at(8, 5), "Delivered"), (None, at(8, 6), "cancelled"), (5, at(8, 7), "delivered")]) == set()
    # Only an unrelated payment moves the clock past both limits.
    assert arrive([(9, at(10, 30), "fail")], []) == {(1, "not_delivered", None), (5, "not_paid", None)}
    # The item comes after all; a payment that was read late shows that another purchase was in order.
    assert arrive([(5, at(8, 30), "success")], [(1, at(11, 0), "delivered")]) == {(1, "not_delivered", at(11, 0))}
    # Copies change nothing, and a checkout may come long after its payment.
    assert arrive([(1, at(8, 0), "success")], [(4, at(8, 3), "failed")]) == {(1, "not_delivered", at(11, 0)), (4, "not_delivered", None)}
    told = store.read("checkout_issues", f"{checkout_watch.NEWS}, batch_id long").groupBy("attempt_id", "issue", "resolved").count()
    assert told.where("count > 1").count() == 0


def test_checkout_watch_reports_no_microsecond_early(spark, scratch_dir):
    """Two purchases are due in the same millisecond; the clock has reached one of them."""
    store, clock = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_watch_exact"), at(10, 0) + dt.timedelta(microseconds=500)
    times = [(1, clock - dt.timedelta(hours=2), "success"), (2, clock - dt.timedelta(hours=2, microseconds=-1), "success"), (3, clock, "fail")]
    payments(spark, [{"attempt_id": a, "received_ts": r, "event_ts": r, "payment_status": s} for a, r, s in times]).write.parquet(f"{scratch_dir}/payments")
    spark.createDataFrame([(a, a, at(8, 0), "ip15", "failed") for a in (1, 2)], CHECKOUTS).write.parquet(f"{scratch_dir}/checkouts")
    checkout_watch.checkout_watch(spark, f"{scratch_dir}/payments", f"{scratch_dir}/checkouts", store, DAY)
    assert result(checkout_watch.read_checkout_issues(store)) == [(1, "not_delivered", clock, None)]


def test_checkout_watch_follows_many_purchases(spark, scratch_dir):
    store, n = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_watch_many"), 150_000
    arrival = F.timestamp_seconds(F.lit(int(at(8, 0).timestamp())) + F.col("id") % 20_000)
    made = {"attempt_id": F.col("id"), "received_ts": arrival, "event_ts": arrival, "payment_status": F.lit("success")}
    spark.range(n).select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PAYMENT_ATTEMPTS)).write.parquet(f"{scratch_dir}/payments")
    made = {"checkout_id": F.col("id"), "attempt_id": F.col("id"), "opened_at": arrival, "outcome": F.when(F.col("id") % 3 > 0, "delivered").otherwise("failed")}
    spark.range(n).select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CHECKOUTS)).write.parquet(f"{scratch_dir}/checkouts")
    began = time.monotonic()
    checkout_watch.checkout_watch(spark, f"{scratch_dir}/payments", f"{scratch_dir}/checkouts", store, DAY)
    found = checkout_watch.read_checkout_issues(store)
    assert found.count() == sum(i % 3 == 0 and i % 20_000 + 7200 <= 19_999 for i in range(n))
    assert time.monotonic() - began < 60


def plain_search(cells: dict[tuple, list[int]], ranks: int = 3) -> list[tuple]:
    """``cells``: by dimension values attempts, failures, earlier attempts and earlier failures."""
    total = [sum(c[i] for c in cells.values()) for i in range(4)]
    usual, left, out = (total[3] + 1) / (total[2] + 2), dict(cells), []
    for rank in range(1, ranks + 1):
        sums = defaultdict(lambda: [0, 0, 0, 0])
        for cell, counts in left.items():
            for size in range(5):
                for fixed in combinations(range(4), size):
                    slice_ = tuple((i, cell[i]) for i in fixed)
                    sums[slice_] = [a + b for a, b in zip(sums[slice_], counts)]
        scored = []
        for slice_, (n, failed, earlier, earlier_failed) in sums.items():
            expected = n * (earlier_failed + 100 * usual) / (earlier + 100)
            if failed > expected:
                name = ", ".join(f"{DIMENSIONS[i]}={'NULL' if v is None else v}" for i, v in slice_) or "all"
                scored.append((-(failed - expected) / math.sqrt(expected), len(slice_), name, slice_, n, failed, expected))
        if not scored:
            break
        score, _, name, slice_, n, failed, expected = min(scored)
        out.append((rank, name, n, failed, expected, failed - expected, -score))
        left = {cell: c for cell, c in left.items() if any(cell[i] != v for i, v in slice_)}
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_cause_search_over_all_incidents(spark, data_root, folder):
    p = incident_jobs.IncidentPipeline(spark, str(data_root / folder))
    cells: dict = defaultdict(dict)
    for row in search.incident_cells(p.incidents, p.kpi).collect():
        cells[row["incident"]][tuple(row[1:5])] = list(row[5:])
    expected = {(incident, r[0]): r[1:] for incident, own in cells.items() for r in plain_search(own)}
    found = {(r[0], r[1]): tuple(r)[2:] for r in search.root_cause_search(p.incidents, p.kpi).collect()}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert row[:3] == expected[key][:3] and row[3:] == pytest.approx(expected[key][3:])


def test_a_fault_in_three_dimensions_ranks_first(spark):
    day = lambda back: DAY - dt.timedelta(days=back)
    rows = []
    for back in range(8):
        for platform in ("iOS", "Android"):
            for region in ("SG", "US", None):
                for provider in ("a", "b"):
                    broken = back == 0 and (platform, region, provider) == ("iOS", None, "b")
                    rows += [(at(10, 0, day=day(back)), platform, "1", region, provider, 1.0, 100, 40 if broken else 95, 0.9, 50)]
    cube = spark.createDataFrame(rows, "bucket_5m timestamp, platform string, app_version string, region string, provider string, "
                                       "revenue double, pay_attempts long, pay_success long, pay_success_rate double, dau_5m long")
    window = spark.createDataFrame([(at(10, 0), at(10, 0), at(10, 5))], "incident timestamp, window_start timestamp, window_end timestamp")
    (first,) = search.root_cause_search(window, cube).collect()  # nothing else has more failures than before
    assert (first["rank"], first["slice"], first["attempts"], first["failures"]) == (1, "platform=iOS, region=NULL, provider=b", 100, 60)
    assert search.root_cause_search(window.where("false"), cube).count() == 0


def test_a_slow_drift_is_dated(spark):
    """The failure rate rises from 5 to 6 percent, which no single hour shows."""
    since, rows = DAY, []
    for hour in range(-7 * 24, 100):
        for provider, failing in (("slow", 60 if hour >= 20 else 50), ("calm", 50)):
            rows.append((DAY + dt.timedelta(hours=hour), provider, 1000, 1000 - failing))
    cube = spark.createDataFrame(rows, "bucket_5m timestamp, provider string, pay_attempts long, pay_success long")
    none = spark.createDataFrame([], "incident timestamp, window_start timestamp, window_end timestamp")
    found = {(r[0], r[1]): r for r in result(drift.provider_drift(cube, none, since, since + dt.timedelta(hours=100), limit=50.0))}
    assert len(found) == 200
    assert not any(r[6] for (provider, _), r in found.items() if provider == "calm")
    began = DAY + dt.timedelta(hours=20)
    first = min(hour for (provider, hour), r in found.items() if provider == "slow" and r[6])
    assert first == began + dt.timedelta(hours=10)  # 5 failures an hour above what is allowed pass 50 in the eleventh
    assert found["slow", first][7] == began and found["slow", began][7] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_drift_scores_of_all_providers(spark, data_root, folder):
    path = data_root / folder
    windows = [(r[1], r[2]) for r in result(incident_jobs.anomaly_intervals(spark, str(path)).select("incident", "window_start", "window_end"))]
    since, until = dt.datetime(2026, 2, 9, tzinfo=UTC), dt.datetime(2026, 2, 16, tzinfo=UTC)
    counts: dict = defaultdict(lambda: [0, 0])
    for provider, _, moment, status in read(path, "payment_attempts", "provider, attempt_id, event_ts, payment_status", f"{CLEAN} AND provider IS NOT NULL"):
        if since - dt.timedelta(days=7) <= moment < until and not any(a <= moment < b for a, b in windows):
            hour = moment.replace(minute=0, second=0, microsecond=0) if moment >= since else None
            counts[provider, hour][0] += 1
            counts[provider, hour][1] += status != "success"
    expected = {}
    for provider in {p for p, hour in counts if hour is None}:
        usual, score, began = counts[provider, None][1] / counts[provider, None][0], 0.0, None
        for i in range(168):
            hour = since + dt.timedelta(hours=i)
            n, failed = counts.get((provider, hour), (0, 0))
            score = max(0.0, score + failed - n * (usual + 0.005))
            began = (began or hour) if score > 0 else None
            expected[provider, hour] = n, failed, usual, score, score > 50, began if score > 50 else None
    found = {(r[0], r[1]): r[2:] for r in result(incident_jobs.provider_drift(spark, str(path)))}
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert row[:2] + row[4:] == expected[key][:2] + expected[key][4:] and row[2:4] == pytest.approx(expected[key][2:4], abs=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payers_of_days_and_weeks_from_stored_summaries(spark, data_root, folder, scratch_dir):
    path = data_root / folder
    users: dict = defaultdict(set)
    for day, region, user in read(path, "payment_attempts", "CAST(event_ts AS DATE), region, user_id", CLEAN):
        users[day, region].add(user)
    store = TableStore(spark, root=f"{scratch_dir}/tables", database=f"pw_payers_{folder}".replace(".", "_"))
    found = {(r[0], r[1]): (r[2], r[3]) for r in result(tables.weekly_active_payers(spark, str(path), store))}
    assert found.keys() == users.keys()
    close = []
    for (day, region), estimates in found.items():
        week = set().union(*(users.get((day - dt.timedelta(days=i), region), set()) for i in range(7)))
        for estimate, true in zip(estimates, (len(users[day, region]), len(week))):
            assert abs(estimate - true) <= max(2, 0.15 * true)
            close.append(abs(estimate - true) <= max(1, 0.05 * true))
    assert sum(close) >= 0.95 * len(close)
    stored = store.table("payer_summaries")
    assert stored.groupBy("bucket_5m", "region").count().where("count > 1").count() == 0
    assert payers.active_payers(stored.where("false")).count() == 0


def test_schema_of_the_watch(spark, scratch_dir):
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_watch_none")
    assert checkout_watch.read_checkout_issues(store).columns == ["attempt_id", "issue", "reported_at", "resolved_at"]
    assert PAYMENT_ATTEMPTS["received_ts"].dataType == CHECKOUTS["opened_at"].dataType
