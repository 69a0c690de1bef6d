"""Incident jobs: detection, impact, causes, evidence, prompts and reports.

The cube is computed once per job and written to the shared checkpoint
folder (it is small next to the raw payments, and several stages reuse it);
the incidents and their bucket scope are written too, so the size checks that
decide broadcasts count a materialized frame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paywatch.operators import anomaly, causes, checkouts, drift, evidence, impact, incidents, search
from paywatch.operators.scope import comparison_scope, window_buckets
from paywatch.operators import kpi as kpi_ops
from paywatch.plans import defaults
from paywatch.plans.inputs import Inputs
from paywatch.session import materialize


class IncidentPipeline:
    """Trailing detector -> incidents -> causes -> actions over one landing folder."""

    def __init__(self, spark: SparkSession, data_dir: str, max_gap: int = 1, days: int = 7, top_n: int = 5,
                 cube: DataFrame | None = None):
        """``cube`` is a stored gold_kpi_5m to start from; by default the cube is built from the landing data."""
        self.inputs = Inputs(spark, data_dir)
        self._cube = cube
        self.spark = spark
        self.max_gap = max_gap
        self.days = days
        self.top_n = top_n

    @cached_property
    def kpi(self) -> DataFrame:
        if self._cube is not None:
            return self._cube
        return materialize(self.inputs.kpi, "kpi")

    @cached_property
    def totals(self) -> DataFrame:
        return kpi_ops.kpi_overall(self.kpi)

    @cached_property
    def rolling(self) -> DataFrame:
        return anomaly.rolling_anomaly(self.totals)

    @cached_property
    def incidents(self) -> DataFrame:
        return materialize(incidents.anomaly_intervals(self.rolling, max_gap=self.max_gap), "incidents")

    @cached_property
    def scope_buckets(self) -> DataFrame:
        """Every bucket an incident covers or compares against (B and C), materialized once."""
        return materialize(comparison_scope(self.incidents, "incident", self.days).select("bucket_5m").distinct(),
                           "scope")

    @property
    def payments(self) -> DataFrame:
        """Clean payments of the scope's buckets only; the rest of the table is never deduplicated."""
        return self.inputs.payments_in_buckets(self.scope_buckets)

    @cached_property
    def slices(self) -> DataFrame:
        return causes.slice_comparison(self.incidents, self.kpi, self.days)

    @cached_property
    def spikes(self) -> DataFrame:
        return causes.error_code_spike(self.incidents, self.payments, self.days)

    @cached_property
    def cards(self) -> DataFrame:
        return causes.root_cause_cards(self.slices, self.spikes)

    @cached_property
    def actions(self) -> DataFrame:
        return causes.recommended_actions(self.cards, self.inputs.action_rules)

    @cached_property
    def share(self) -> DataFrame:
        return incidents.affected_dau_share(self.incidents, self.inputs.loadable_payments)

    @cached_property
    def evidence(self) -> DataFrame:
        return evidence.evidence_pack(self.incidents, self.rolling, self.kpi, self.payments, self.top_n)


def anomaly_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return IncidentPipeline(spark, data_dir).incidents


def affected_dau_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return IncidentPipeline(spark, data_dir).share


def metric_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    p = IncidentPipeline(spark, data_dir)
    return incidents.metric_drop(p.incidents, p.rolling, p.totals)


def slice_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return IncidentPipeline(spark, data_dir).slices


def error_code_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return IncidentPipeline(spark, data_dir).spikes


def provider_error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-code spikes within each payment provider, per incident."""
    p = IncidentPipeline(spark, data_dir)
    return causes.error_code_spike(p.incidents, p.payments, p.days, by=("provider",))


def root_cause_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return IncidentPipeline(spark, data_dir).cards


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return IncidentPipeline(spark, data_dir).actions


def evidence_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    return IncidentPipeline(spark, data_dir).evidence


def rca_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    p = IncidentPipeline(spark, data_dir)
    return evidence.rca_prompt(p.incidents, p.evidence)


def incident_report(spark: SparkSession, data_dir: str, report_ts=defaults.REPORT_TS) -> DataFrame:
    p = IncidentPipeline(spark, data_dir)
    return evidence.incident_report(p.incidents, p.share, p.cards, p.actions, report_ts)


def incident_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and revenue series with trailing baselines around each incident, for the incident chart."""
    p = IncidentPipeline(spark, data_dir)
    return incidents.incident_metric_series(p.incidents, p.rolling)


def incident_affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    p = IncidentPipeline(spark, data_dir)
    return incidents.incident_affected_users(p.incidents, p.payments)


def incident_device_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    p = IncidentPipeline(spark, data_dir)
    return incidents.incident_device_slices(p.incidents, p.inputs.game_events_in_buckets(p.scope_buckets))


def incident_failure_samples(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    p = IncidentPipeline(spark, data_dir)
    return incidents.incident_failure_samples(p.incidents, p.payments, n)


def rca_fetch_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five evidence sections of the in-sample gold anomaly table."""
    inputs = Inputs(spark, data_dir)
    return evidence.fetch_evidence(anomaly.anomaly_table(inputs.totals))


def revenue_drop_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, success rate and purchase size as the parts of each incident's change in revenue."""
    p = IncidentPipeline(spark, data_dir)
    buckets = materialize(impact.shifted_buckets(p.incidents, p.days), "shifted")
    payments = p.inputs.payments_in_buckets(buckets, columns=("event_ts", "currency", "payment_status", "amount"))
    return impact.revenue_drop_drivers(buckets, payments)


def _incident_payments(p: IncidentPipeline, *columns: str) -> DataFrame:
    return p.inputs.payments_in_buckets(window_buckets(p.incidents, "incident"), columns=("event_ts", "user_id", "payment_status", *columns))


def incident_payment_recovery(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Players with failed payments in each incident, and how many of them paid afterwards."""
    p = IncidentPipeline(spark, data_dir)
    return impact.incident_payment_recovery(p.incidents, _incident_payments(p, "currency", "amount"), p.inputs.loadable_payments, hours)


def failure_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns of the gateway's messages in each incident, with the new ones marked."""
    p = IncidentPipeline(spark, data_dir)
    return impact.failure_message_patterns(p.incidents, _incident_payments(p, "error_message"), p.inputs.loadable_payments)


def incident_device_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate of each device model during an incident against earlier days."""
    p = IncidentPipeline(spark, data_dir)
    scope = materialize(comparison_scope(p.incidents, "incident", p.days), "scope")
    payments = p.inputs.payments_in_buckets(scope, columns=("event_ts", "payment_status"))
    return checkouts.incident_device_failures(scope, payments, p.inputs.raw("checkouts"))


def root_cause_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slices of any dimensions that best explain each incident's extra failures."""
    p = IncidentPipeline(spark, data_dir)
    return search.root_cause_search(p.incidents, p.kpi, p.days)


def provider_drift(spark: SparkSession, data_dir: str, since=defaults.DRIFT_SINCE, until=defaults.MONITOR_UNTIL) -> DataFrame:
    """Providers whose failure rate creeps up outside of incidents, hour by hour, with the start of each drift."""
    p = IncidentPipeline(spark, data_dir)
    return drift.provider_drift(p.kpi, p.incidents, since, until)
