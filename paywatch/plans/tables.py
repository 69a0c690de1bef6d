"""Jobs that load and rebuild the monitoring tables.

Silver and gold tables are stored one folder per UTC date, so readers and
refreshes prune to the dates they need, and a rebuild from the same input
gives the same table. Every job returns the table as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.functions.time import time_bucket, utc_date
from paywatch.operators import anomaly, causes, dashboard, incidents, payers
from paywatch.operators import kpi as kpi_ops
from paywatch.plans import defaults
from paywatch.plans.incidents import IncidentPipeline
from paywatch.plans.inputs import CUBE_COLUMNS, Inputs
from paywatch.schemas import GAME_EVENTS, GOLD_ANOMALY, GOLD_KPI_5M, PAYMENT_ATTEMPTS
from paywatch.sources import landing
from paywatch.sources.store import TableStore

QUARANTINE_COLUMNS = ("attempt_id", "reason", "event_ts", "user_id", "received_ts")
ROLLING_COLUMNS = (*GOLD_ANOMALY.fieldNames(), "n_history")


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark)


def ingest_payments(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace silver_payments with the clean payments and payment_quarantine with the rejects."""
    store = _store(spark, store)
    raw = Inputs(spark, data_dir).raw_payments
    clean = landing.clean_payments(raw).withColumn("event_date", utc_date("event_ts"))
    store.overwrite(landing.quarantine_rows(raw, "attempt_id"), "payment_quarantine")
    silver = store.overwrite(clean, "silver_payments", partition_by="event_date")
    return silver.select(*PAYMENT_ATTEMPTS.fieldNames())


def payment_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace payment_quarantine with the rejected attempts, one per attempt_id, with the reason."""
    store = _store(spark, store)
    raw = Inputs(spark, data_dir).raw_payments
    return store.overwrite(landing.quarantine_rows(raw, "attempt_id"), "payment_quarantine").select(
        *QUARANTINE_COLUMNS)


def ingest_game_events(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace silver_game_events with the clean events and game_event_quarantine with the rejects."""
    store = _store(spark, store)
    raw = Inputs(spark, data_dir).raw_game_events
    clean = landing.clean_game_events(raw).withColumn("event_date", utc_date("event_ts"))
    store.overwrite(landing.quarantine_rows(raw, "event_id"), "game_event_quarantine")
    silver = store.overwrite(clean, "silver_game_events", partition_by="event_date")
    return silver.select(*GAME_EVENTS.fieldNames())


def game_event_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace game_event_quarantine with the rejected game events, one per event_id, with the reason."""
    store = _store(spark, store)
    raw = Inputs(spark, data_dir).raw_game_events
    return store.overwrite(landing.quarantine_rows(raw, "event_id"), "game_event_quarantine").select(
        "event_id", "reason", "event_ts", "user_id", "received_ts")


def _by_bucket_date(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket_date", utc_date("bucket_5m"))


def build_gold_kpi_5m(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild gold_kpi_5m from the clean payments, stored by UTC date."""
    store = _store(spark, store)
    kpi = Inputs(spark, data_dir).kpi
    return store.overwrite(_by_bucket_date(kpi), "gold_kpi_5m", "bucket_date").select(*GOLD_KPI_5M.fieldNames())


def build_gold_anomaly(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild gold_anomaly with the in-sample (all-days slot mean) scores."""
    store = _store(spark, store)
    scores = anomaly.anomaly_table(Inputs(spark, data_dir).totals)
    return store.overwrite(_by_bucket_date(scores), "gold_anomaly", "bucket_date").select(
        *GOLD_ANOMALY.fieldNames())


def build_gold_anomaly_rolling(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild gold_anomaly with trailing seven-day scores, stored by UTC date.

    A row depends only on its own day and the seven before, so appending a
    later day leaves stored rows unchanged.
    """
    store = _store(spark, store)
    scores = anomaly.rolling_anomaly(Inputs(spark, data_dir).totals)
    return store.overwrite(_by_bucket_date(scores), "gold_anomaly", "bucket_date").select(*ROLLING_COLUMNS)


def refresh_kpi_dates(store: TableStore, raw_payments: DataFrame, since, width: int = 300,
                      table: str = "gold_kpi_5m") -> DataFrame:
    """Rewrite only the UTC dates of the cube that received payment rows at or after ``since``.

    The affected dates are few (one per calendar day touched), so they are
    collected and pushed into the scan as a literal range filter; each date is
    recomputed from all of its clean payments and written with dynamic
    partition overwrite, so other dates keep their stored files. Recomputing
    is idempotent: a rerun after a stop, or with no new rows, gives the same table.
    """
    fresh = raw_payments.where(landing.loadable() & (F.col("received_ts") >= F.lit(since)))
    dates = [r["d"] for r in fresh.select(utc_date(time_bucket("event_ts", width)).alias("d")).distinct().collect()]
    if not dates:
        return store.read(table)
    in_dates = F.lit(False)
    for d in dates:
        lo = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
        next_day = lo + dt.timedelta(days=1)
        in_dates = in_dates | ((F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(next_day)))
    recomputed = kpi_ops.kpi_5m(landing.clean_payments(raw_payments.where(in_dates), CUBE_COLUMNS), width=width)
    return store.overwrite_partitions(_by_bucket_date(recomputed), table, "bucket_date")


def incremental_gold_refresh(spark: SparkSession, data_dir: str, cutoff=defaults.REFRESH_CUTOFF,
                             store: TableStore | None = None) -> DataFrame:
    """Build gold_kpi_5m from rows that arrived before ``cutoff``, then refresh the dates that later rows touch."""
    store = _store(spark, store)
    raw = Inputs(spark, data_dir).raw_payments
    arrived = raw.where(F.col("received_ts") < F.lit(cutoff))
    earlier = kpi_ops.kpi_5m(landing.clean_payments(arrived, CUBE_COLUMNS))
    store.overwrite(_by_bucket_date(earlier), "gold_kpi_5m", "bucket_date")
    return refresh_kpi_dates(store, raw, cutoff).select(*GOLD_KPI_5M.fieldNames())


def stream_alert_baseline(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the per-date trailing slot baseline that streaming alerts score against."""
    store = _store(spark, store)
    base = anomaly.alert_baseline(Inputs(spark, data_dir).totals)
    return store.overwrite(base, "alert_baseline").select("day", "h", "m", "n_history", "baseline", "std")


def incident_triage(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Detection to actions in one job; writes the incidents, cards and actions tables.

    One row per root-cause card with its incident and matched action.
    """
    store = _store(spark, store)
    p = IncidentPipeline(spark, data_dir)
    found = store.overwrite(p.incidents, "incidents")
    cards = store.overwrite(p.cards, "root_cause_cards")
    actions = store.overwrite(causes.recommended_actions(cards, p.inputs.action_rules), "recommended_actions")
    return (found.join(cards, "incident")
            .join(actions.select("incident", "rank", "mitigation", "follow_up"), ["incident", "rank"], "left")
            .select("incident", "window_start", "window_end", "impact", "rank", "family", "cause",
                    "excess_failures", "mitigation", "follow_up"))


def refresh_dashboard(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the silver and gold tables once, and serve the overview dashboard from them.

    Each table is built from the one stored before it, so the landing data are
    read once. The anomaly feed and summary are stored too; the result is the
    KPI trend with its flags and incidents.
    """
    store = _store(spark, store)
    ingest_payments(spark, data_dir, store)
    cube = store.overwrite(_by_bucket_date(kpi_ops.kpi_5m(store.read("silver_payments"))), "gold_kpi_5m", "bucket_date")
    totals = kpi_ops.kpi_overall(cube)
    scores = store.overwrite(_by_bucket_date(anomaly.rolling_anomaly(totals)), "gold_anomaly", "bucket_date")
    store.overwrite(dashboard.anomaly_feed(scores), "anomaly_feed")
    store.overwrite(dashboard.anomaly_summary(scores, totals), "anomaly_summary")
    return dashboard.marked_trend(kpi_ops.kpi_trend(cube), scores, incidents.anomaly_intervals(scores))


def weekly_active_payers(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store payer summaries by date in payer_summaries, and count the payers of each day and week from them."""
    summaries = payers.payer_summaries(Inputs(spark, data_dir).loadable_payments)
    return payers.active_payers(_store(spark, store).overwrite(summaries, "payer_summaries", "day"))
