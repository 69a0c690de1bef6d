"""Streaming jobs over the payment landing table, with their sinks in a per-source namespace."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paywatch.operators import anomaly, impact
from paywatch.plans import defaults
from paywatch.plans.incidents import IncidentPipeline
from paywatch.plans.inputs import Inputs
from paywatch.schemas import PAYMENT_ATTEMPTS
from paywatch.sources.store import TableStore
from paywatch.streaming import checkout_watch
from paywatch.streaming import payments as stream_ops


def stream_store(spark: SparkSession, source: str, job: str, root: str | None = None) -> TableStore:
    """The namespace one streaming job over ``source`` writes to.

    One per job and source: each job numbers its micro-batches from zero and
    keys its output partitions by batch id, so two jobs must never share a
    sink table. A restart of the same job resumes the same namespace.
    """
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return TableStore(spark, root=root, database=f"paywatch_{job}_{digest}")


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/payment_attempts.parquet"


def stream_ingest_payments(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the ingest stream until the landing data is consumed; returns silver_payments."""
    source = _source(data_dir)
    store = store or stream_store(spark, source, "ingest")
    stream_ops.ingest_stream(spark, source, store)
    return stream_ops.read_silver(store).select(*PAYMENT_ATTEMPTS.fieldNames())


def stream_kpi_5m(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the KPI stream until the landing data is consumed; returns the maintained cube."""
    source = _source(data_dir)
    store = store or stream_store(spark, source, "kpi")
    stream_ops.kpi_stream(spark, source, store)
    return stream_ops.read_cube(store)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Prepare the trailing baseline in batch, run the alert stream, return the alert table."""
    source = _source(data_dir)
    store = store or stream_store(spark, source, "alerts")
    baseline = store.overwrite(anomaly.alert_baseline(Inputs(spark, data_dir).totals), "alert_baseline")
    stream_ops.alert_stream(spark, source, store, baseline)
    return stream_ops.read_alerts(store)


def alert_review(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Set the alerts of the stream against the incidents found afterwards."""
    alerts = stream_anomaly_alerts(spark, data_dir, store)
    return impact.alert_review(IncidentPipeline(spark, data_dir).incidents, alerts)


def stream_checkout_watch(spark: SparkSession, data_dir: str, store: TableStore | None = None, since=defaults.MONITOR_SINCE) -> DataFrame:
    """Watch payments and checkouts until the landing data is consumed; returns the purchases with a missing half."""
    source = _source(data_dir)
    store = store or stream_store(spark, source, "checkout_watch")
    checkout_watch.checkout_watch(spark, source, f"{data_dir.rstrip('/')}/checkouts.parquet", store, since)
    return checkout_watch.read_checkout_issues(store)
