"""Physical plans stay on the JVM, push filters and columns to the scan, and never nest-loop facts."""

from __future__ import annotations

import pytest

from paywatch.plans import incidents, requests, views

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
LOOP_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [views.dashboard_trend, views.rolling_anomaly, views.rate_slices_region,
                                 views.error_code_ranking, views.failure_samples, views.approx_dau_5m,
                                 incidents.error_code_spike, incidents.slice_comparison,
                                 incidents.affected_dau_share, incidents.evidence_pack,
                                 requests.drill_request_error_codes, requests.drill_request_failure_samples])
def test_no_python_and_no_nested_loops(spark, data_root, job):
    text = plan_text(job(spark, str(data_root / "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in LOOP_NODES), text


def test_window_filter_reaches_the_scan(spark, data_root):
    text = plan_text(views.error_code_ranking(spark, str(data_root / "sf0.001")))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(event_ts" in pushed and "LessThan(event_ts" in pushed
    assert "error_message" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_cube_reads_only_needed_columns(spark, data_root):
    text = plan_text(views.kpi_overall(spark, str(data_root / "sf0.001")))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    for unused in ("error_message", "currency", "error_code"):
        assert unused not in schema


def test_failure_samples_use_top_k(spark, data_root):
    text = plan_text(views.failure_samples(spark, str(data_root / "sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_ranked_samples_limit_per_group_before_shuffle(spark, data_root):
    text = plan_text(requests.drill_request_failure_samples(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in text


def test_window_cube_reads_only_its_range(spark, data_root):
    text = plan_text(views.rate_slices_region(spark, str(data_root / "sf0.001")))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(event_ts" in pushed and "LessThan(event_ts" in pushed


def test_incident_payments_are_narrowed_before_deduplication(spark, data_root):
    text = plan_text(incidents.error_code_spike(spark, str(data_root / "sf0.001")))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
