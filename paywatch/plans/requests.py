"""Jobs over the saved drill-down requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paywatch.operators import requests
from paywatch.operators.kpi import kpi_5m
from paywatch.operators.scope import present_buckets
from paywatch.plans.inputs import CUBE_COLUMNS, Inputs
from paywatch.plans.tables import refresh_dashboard
from paywatch.session import materialize
from paywatch.sources.store import TableStore


def _windows(inputs: Inputs) -> DataFrame:
    return materialize(requests.drill_request_windows(inputs.drill_requests), "request_windows")


def _request_payments(inputs: Inputs, windows: DataFrame) -> DataFrame:
    buckets = present_buckets(requests.valid_windows(windows), "request_id", inputs.raw_payments, align="overlap")
    return materialize(inputs.payments_in_buckets(buckets), "request_payments")


def drill_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.drill_request_windows(Inputs(spark, data_dir).drill_requests)


def drill_request_region_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    windows = _windows(inputs)
    buckets = present_buckets(requests.valid_windows(windows), "request_id", inputs.raw_payments)
    cube = materialize(kpi_5m(inputs.payments_in_buckets(buckets, columns=CUBE_COLUMNS)), "request_cube")
    return requests.request_region_slices(windows, cube)


def drill_request_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    windows = _windows(inputs)
    return requests.request_error_codes(windows, _request_payments(inputs, windows))


def drill_request_failure_samples(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    windows = _windows(inputs)
    return requests.request_failure_samples(windows, _request_payments(inputs, windows), n)


def serve_drill_requests(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Answer every valid saved request from the stored tables, and store its slices, error codes and samples."""
    store = store or TableStore(spark)
    refresh_dashboard(spark, data_dir, store)
    payments, cube, scores = (store.read(name) for name in ("silver_payments", "gold_kpi_5m", "gold_anomaly"))
    windows = _windows(Inputs(spark, data_dir))
    store.overwrite(requests.request_region_slices(windows, cube), "drill_request_region_slices")
    store.overwrite(requests.request_error_codes(windows, payments), "drill_request_error_codes")
    store.overwrite(requests.request_failure_samples(windows, payments), "drill_request_failure_samples")
    return requests.request_overview(windows, cube, scores, payments)
