"""Every job with reference SQL returns the same rows as DuckDB over the same files."""

from __future__ import annotations

import duckdb
import pytest

from compare import diff
from paywatch.plans import incidents, requests, streams, tables, views
from paywatch.plans.reference_sql import reference_queries
from paywatch.sources.store import TableStore

JOBS = {
    "ingest_payments": tables.ingest_payments,
    "ingest_game_events": tables.ingest_game_events,
    "payment_quarantine": tables.payment_quarantine,
    "hourly_event_volume": views.hourly_event_volume,
    "build_gold_kpi_5m": tables.build_gold_kpi_5m,
    "build_gold_anomaly": tables.build_gold_anomaly,
    "dashboard_trend": views.dashboard_trend,
    "anomaly_feed": views.anomaly_feed,
    "anomaly_summary": views.anomaly_summary,
    "rate_slices": views.rate_slices,
    "rate_slices_region": views.rate_slices_region,
    "rate_slices_provider": views.rate_slices_provider,
    "error_code_ranking": views.error_code_ranking,
    "failure_samples": views.failure_samples,
    "rca_rate_slices_yesterday": views.rca_rate_slices_yesterday,
    "rca_region_slices_yesterday": views.rca_region_slices_yesterday,
    "rca_provider_slices_yesterday": views.rca_provider_slices_yesterday,
    "rca_error_codes_yesterday": views.rca_error_codes_yesterday,
    "rca_anomaly_windows": views.rca_anomaly_windows,
    "rca_fetch_evidence": incidents.rca_fetch_evidence,
    "rca_prompt": incidents.rca_prompt,
    "incident_summary": views.incident_summary,
    "kpi_overall": views.kpi_overall,
    "seasonal_baseline": views.seasonal_baseline,
    "rate_anomaly": views.rate_anomaly,
    "revenue_anomaly": views.revenue_anomaly,
    "rolling_anomaly": views.rolling_anomaly,
    "rolling_median_anomaly": views.rolling_median_anomaly,
    "rolling_anomaly_settled": views.rolling_anomaly_settled,
    "anomaly_intervals": incidents.anomaly_intervals,
    "affected_dau_share": incidents.affected_dau_share,
    "metric_drop": incidents.metric_drop,
    "slice_comparison": incidents.slice_comparison,
    "error_code_spike": incidents.error_code_spike,
    "device_slices": views.device_slices,
    "slice_trend": views.slice_trend,
    "affected_users": views.affected_users,
    "evidence_pack": incidents.evidence_pack,
    "root_cause_cards": incidents.root_cause_cards,
    "recommended_actions": incidents.recommended_actions,
    "stream_kpi_5m": streams.stream_kpi_5m,
    "stream_anomaly_alerts": streams.stream_anomaly_alerts,
    "stream_alert_baseline": tables.stream_alert_baseline,
    "stream_ingest_payments": streams.stream_ingest_payments,
    "kpi_5m_settled": views.kpi_5m_settled,
    "kpi_5m_by_currency": views.kpi_5m_by_currency,
    "exact_dau_per_bucket": views.exact_dau_per_bucket,
    "incremental_gold_refresh": tables.incremental_gold_refresh,
    "build_gold_anomaly_rolling": tables.build_gold_anomaly_rolling,
    "incident_triage": tables.incident_triage,
    "drill_request_windows": requests.drill_request_windows,
    "drill_request_region_slices": requests.drill_request_region_slices,
    "drill_request_error_codes": requests.drill_request_error_codes,
    "drill_request_failure_samples": requests.drill_request_failure_samples,
    "incident_affected_users": incidents.incident_affected_users,
    "incident_device_slices": incidents.incident_device_slices,
    "incident_failure_samples": incidents.incident_failure_samples,
    "hourly_payment_volume": views.hourly_payment_volume,
    "game_event_quarantine": tables.game_event_quarantine,
    "arrival_lag_profile": views.arrival_lag_profile,
    "incident_metric_series": incidents.incident_metric_series,
    "provider_error_matrix": incidents.provider_error_matrix,
    "refresh_dashboard": tables.refresh_dashboard,
    "serve_drill_requests": requests.serve_drill_requests,
    "version_rollout_health": views.version_rollout_health,
    "revenue_drop_drivers": incidents.revenue_drop_drivers,
    "payment_outages": views.payment_outages,
    "incident_payment_recovery": incidents.incident_payment_recovery,
    "failure_message_patterns": incidents.failure_message_patterns,
    "checkout_reconciliation": views.checkout_reconciliation,
    "incident_device_failures": incidents.incident_device_failures,
    "alert_review": streams.alert_review,
    "purchase_amount_shift": views.purchase_amount_shift,
    "purchase_funnel": views.purchase_funnel,
}

LANDING = ("payment_attempts", "game_events", "action_rules", "drill_requests", "checkouts", "app_releases")
# Values rounded to four decimals: sums taken in another order can fall on either side of a half.
ROUNDED = {"revenue_drop_drivers": 1.01e-4}
FOLDERS = ("sf0.01", "odd")


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_reference_has_a_job():
    assert set(reference_queries()) == set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, folder, scratch_dir):
    path = data_root / folder
    if not path.exists():
        pytest.skip(f"{path} not present")
    job = JOBS[name]
    kwargs = {}
    if "store" in job.__code__.co_varnames:
        kwargs["store"] = TableStore(spark, root=f"{scratch_dir}/tables", database=f"pw_{folder}_{name}"[:60].replace(".", "_"))
    got = job(spark, str(path), **kwargs).collect()
    expected = duck(path).sql(reference_queries()[name]).fetchall()
    assert diff(got, expected, abs_tol=ROUNDED.get(name, 1e-9)) == []
