"""The incremental refresh rewrites only the dates that received new rows."""

from __future__ import annotations

import datetime as dt
import os

from compare import diff
from paywatch.plans import tables
from paywatch.plans.inputs import Inputs
from paywatch.sources.store import TableStore

UTC = dt.timezone.utc


def _files_by_date(path: str) -> dict[str, set[str]]:
    local = path.replace("file:", "")
    out = {}
    for entry in os.listdir(local):
        if entry.startswith("bucket_date="):
            out[entry] = {f for f in os.listdir(os.path.join(local, entry)) if f.endswith(".parquet")}
    return out


def test_refresh_touches_only_affected_dates(spark, data_root, scratch_dir):
    data = str(data_root / "sf0.01")
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_incremental")
    cutoff = dt.datetime(2026, 2, 15, tzinfo=UTC)
    refreshed = tables.incremental_gold_refresh(spark, data, cutoff=cutoff, store=store)
    assert diff(refreshed.collect(), Inputs(spark, data).kpi.collect()) == []

    before = _files_by_date(store.path("gold_kpi_5m"))
    raw = Inputs(spark, data).raw_payments
    late_cutoff = dt.datetime(2026, 2, 17, 12, tzinfo=UTC)
    fresh_days = {f"bucket_date={r[0]}" for r in raw.where(raw.received_ts >= late_cutoff)
                  .where(raw.event_ts.isNotNull() & raw.user_id.isNotNull())
                  .selectExpr("to_date(event_ts)").distinct().collect()}
    again = tables.refresh_kpi_dates(store, raw, late_cutoff)
    after = _files_by_date(store.path("gold_kpi_5m"))
    assert fresh_days and set(before) == set(after)
    for day, files in before.items():
        if day in fresh_days:
            assert after[day] != files
        else:
            assert after[day] == files
    assert diff(again.drop("bucket_date").collect(), Inputs(spark, data).kpi.collect()) == []


def test_incident_jobs_can_start_from_the_stored_cube(spark, data_root, scratch_dir):
    from paywatch.plans.incidents import IncidentPipeline

    data = str(data_root / "sf0.01")
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_stored_cube")
    cube = tables.build_gold_kpi_5m(spark, data, store=store)
    stored = IncidentPipeline(spark, data, cube=cube)
    rebuilt = IncidentPipeline(spark, data)
    assert diff(stored.cards.collect(), rebuilt.cards.collect()) == []
    assert diff(stored.incidents.collect(), rebuilt.incidents.collect()) == []
