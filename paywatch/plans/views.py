"""Read-only jobs over the landing tables: KPI series, anomaly views and drill-downs.

Each job takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the landing
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paywatch.functions.time import align_up, day_before_window, in_window
from paywatch.operators import amounts, anomaly, checkouts, dashboard, drilldown, funnel, kpi, outages, releases, retries
from paywatch.plans import defaults
from paywatch.plans.inputs import CUBE_COLUMNS, Inputs
from paywatch.sources import landing


def hourly_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean game events per UTC hour: the post-load volume check."""
    return kpi.hourly_event_volume(Inputs(spark, data_dir).events_with("event_ts"))


def hourly_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments per UTC hour: the payment side of the post-load volume check."""
    return kpi.hourly_payment_volume(Inputs(spark, data_dir).payments_with("event_ts", "payment_status"))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event date and arrival-delay band, for sizing refresh lookback and watermarks."""
    return kpi.arrival_lag_profile(Inputs(spark, data_dir).payments_with("event_ts", "received_ts"))


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI cube totalled per bucket."""
    return Inputs(spark, data_dir).totals


def dashboard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute revenue and success-rate series for the overview chart."""
    return kpi.kpi_trend(Inputs(spark, data_dir).kpi)


def kpi_5m_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI cube with revenue from successful attempts only."""
    return kpi.kpi_5m(Inputs(spark, data_dir).payments_with(*CUBE_COLUMNS), revenue="settled")


def kpi_5m_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI cube with currency as a fifth dimension, so currencies are never added."""
    dims = ("platform", "app_version", "region", "provider", "currency")
    return kpi.kpi_5m(Inputs(spark, data_dir).payments_with(*CUBE_COLUMNS, "currency"), dims=dims)


def exact_dau_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """True distinct payers per bucket beside the cube's per-cell sum."""
    return kpi.exact_dau_per_bucket(Inputs(spark, data_dir).loadable_payments)


def approx_dau_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct payers per bucket."""
    return kpi.approx_dau_5m(Inputs(spark, data_dir).loadable_payments)


def slice_trend(spark: SparkSession, data_dir: str, slice_values: dict | None = None,
                start=defaults.TREND_START, end=defaults.TREND_END) -> DataFrame:
    """Trend series of one slice within a window, for the drill-down chart."""
    return kpi.slice_trend(Inputs(spark, data_dir).kpi_between(start, end), slice_values or defaults.TREND_SLICE,
                           start, end)


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-days mean and spread per time-of-day slot."""
    return anomaly.seasonal_baseline(Inputs(spark, data_dir).totals)


def gold_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample anomaly table over the landing data (not stored)."""
    return anomaly.anomaly_table(Inputs(spark, data_dir).totals)


def rate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.rate_anomaly(Inputs(spark, data_dir).totals)


def revenue_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.revenue_anomaly(Inputs(spark, data_dir).totals)


def rolling_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.rolling_anomaly(Inputs(spark, data_dir).totals)


def rolling_median_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.rolling_median_anomaly(Inputs(spark, data_dir).totals)


def rolling_anomaly_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = Inputs(spark, data_dir).payments_with("event_ts", "amount", "payment_status")
    return anomaly.rolling_settled_anomaly(payments)


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged in-sample rows for the dashboard, in time order."""
    return dashboard.anomaly_feed(gold_anomaly(spark, data_dir))


def rca_anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged in-sample rows, bucket column kept, for the root-cause assistant."""
    return dashboard.anomaly_feed(gold_anomaly(spark, data_dir), time_name="bucket_5m")


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    totals = inputs.totals
    return dashboard.anomaly_summary(anomaly.anomaly_table(totals), totals)


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.incident_summary(gold_anomaly(spark, data_dir))


def rate_slices(spark: SparkSession, data_dir: str, start=defaults.WINDOW_START,
                end=defaults.WINDOW_END) -> DataFrame:
    cube = Inputs(spark, data_dir).kpi_between(start, end)
    return drilldown.rate_slices(cube, drilldown.PLATFORM_VERSION, start, end)


def rate_slices_region(spark: SparkSession, data_dir: str, start=defaults.WINDOW_START,
                       end=defaults.WINDOW_END) -> DataFrame:
    cube = Inputs(spark, data_dir).kpi_between(start, end)
    return drilldown.rate_slices(cube, drilldown.REGION_PLATFORM_VERSION, start, end)


def rate_slices_provider(spark: SparkSession, data_dir: str, start=defaults.WINDOW_START,
                         end=defaults.WINDOW_END) -> DataFrame:
    cube = Inputs(spark, data_dir).kpi_between(start, end)
    return drilldown.rate_slices(cube, drilldown.PROVIDER_PLATFORM_VERSION, start, end)


def error_code_ranking(spark: SparkSession, data_dir: str, start=defaults.WINDOW_START,
                       end=defaults.WINDOW_END) -> DataFrame:
    return drilldown.error_code_ranking(Inputs(spark, data_dir).payments_between(start, end), start, end)


def failure_samples(spark: SparkSession, data_dir: str, start=defaults.WINDOW_START,
                    end=defaults.WINDOW_END, n: int = 20) -> DataFrame:
    return drilldown.failure_samples(Inputs(spark, data_dir).payments_between(start, end), start, end, n)


def affected_users(spark: SparkSession, data_dir: str, start=defaults.WINDOW_START,
                   end=defaults.WINDOW_END) -> DataFrame:
    return drilldown.affected_users(Inputs(spark, data_dir).payments_between(start, end), start, end)


def device_slices(spark: SparkSession, data_dir: str, start=defaults.WINDOW_START,
                  end=defaults.WINDOW_END) -> DataFrame:
    return drilldown.device_slices(Inputs(spark, data_dir).game_events_between(start, end), start, end)


def rca_rate_slices_yesterday(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    return rate_slices(spark, data_dir, *day_before_window(as_of))


def rca_region_slices_yesterday(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    return rate_slices_region(spark, data_dir, *day_before_window(as_of))


def rca_provider_slices_yesterday(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    return rate_slices_provider(spark, data_dir, *day_before_window(as_of))


def rca_error_codes_yesterday(spark: SparkSession, data_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    return error_code_ranking(spark, data_dir, *day_before_window(as_of))


def payment_outages(spark: SparkSession, data_dir: str, since=defaults.MONITOR_SINCE, until=defaults.MONITOR_UNTIL) -> DataFrame:
    """Every five-minute bucket of the range, empty ones included, with those in which payments stopped."""
    in_range = Inputs(spark, data_dir).raw_payments.where(in_window("event_ts", align_up(since), align_up(until)))
    return outages.payment_outages(landing.clean_payments(in_range, ["event_ts"]), since, until)


def version_rollout_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payment success of each released version beside the version before it."""
    inputs = Inputs(spark, data_dir)
    payments = inputs.payments_with("event_ts", "payment_status", "platform", "app_version")
    return releases.version_rollout_health(payments, inputs.raw("app_releases"))


def checkout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that were paid but not delivered, or delivered but not paid."""
    inputs = Inputs(spark, data_dir)
    return checkouts.checkout_reconciliation(inputs.raw("checkouts"), inputs.raw_payments)


def payment_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What players did after each failed payment: retries, providers tried, and how it ended."""
    payments = Inputs(spark, data_dir).payments_with("event_ts", "user_id", "payment_status", "provider", "error_code")
    return retries.retry_chains(payments)


def purchase_amount_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the spread of purchase amounts differs from that of the week before, per currency."""
    return amounts.amount_shift(Inputs(spark, data_dir).payments_with("event_ts", "payment_status", "amount", "currency"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who opened the store, tried to buy and bought, per day, platform and version."""
    return funnel.purchase_funnel(Inputs(spark, data_dir).events_with("event_ts", "user_id", "event_name", "platform", "app_version"))
