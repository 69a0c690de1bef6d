"""Jobs over landing tables that hold no incident, no valid request and no failure."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import UTC, game_events, payments
from paywatch.plans import incidents, requests, tables, views
from paywatch.schemas import ACTION_RULES, DRILL_REQUESTS
from paywatch.sources.store import TableStore


@pytest.fixture(scope="module")
def quiet_landing(spark, tmp_path_factory):
    """Ten days of steady, always-successful traffic, and saved requests that are all invalid (made up for the test)."""
    root = str(tmp_path_factory.mktemp("quiet"))
    start = dt.datetime(2026, 2, 1, tzinfo=UTC)
    rows = [{"attempt_id": i, "event_ts": start + dt.timedelta(minutes=5 * i), "user_id": f"u{i % 7}"}
            for i in range(10 * 288)]
    payments(spark, rows).write.parquet(f"{root}/payment_attempts.parquet")
    game_events(spark, [{"event_id": 1, "event_ts": start, "event_name": "login"}]).write.parquet(
        f"{root}/game_events.parquet")
    spark.createDataFrame([(1, "error_code", None, "Watch the code", None, 1)], ACTION_RULES).write.parquet(
        f"{root}/action_rules.parquet")
    spark.createDataFrame([(1, "soon", "later", start), (2, "2026-02-03 10:00", "2026-02-03 09:00", start)],
                          DRILL_REQUESTS).write.parquet(f"{root}/drill_requests.parquet")
    return root


@pytest.mark.parametrize("job", [
    incidents.anomaly_intervals, incidents.affected_dau_share, incidents.metric_drop, incidents.slice_comparison,
    incidents.error_code_spike, incidents.root_cause_cards, incidents.recommended_actions, incidents.evidence_pack,
    incidents.rca_prompt, incidents.incident_report, incidents.incident_affected_users,
    incidents.incident_device_slices, incidents.incident_failure_samples, incidents.incident_metric_series,
    requests.drill_request_region_slices, requests.drill_request_error_codes, requests.drill_request_failure_samples,
    views.anomaly_feed, views.failure_samples, views.affected_users])
def test_empty_results(spark, quiet_landing, job):
    assert job(spark, quiet_landing).count() == 0


def test_quiet_summaries_and_triage(spark, quiet_landing, scratch_dir):
    row = views.anomaly_summary(spark, quiet_landing).first()
    assert all(v is None for v in row)
    store = TableStore(spark, root=f"{scratch_dir}/tables", database="pw_quiet")
    assert tables.incident_triage(spark, quiet_landing, store=store).count() == 0
    evidence = dict(incidents.rca_fetch_evidence(spark, quiet_landing).collect())
    assert evidence["anomaly_windows"] == "None"
    assert requests.drill_request_windows(spark, quiet_landing).where("is_valid").count() == 0
