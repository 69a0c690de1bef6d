"""Declared schemas of the landing tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENT_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("region", T.StringType()),
])

GAME_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("device_model", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("event_name", T.StringType()),
])

ACTION_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("match_value", T.StringType()),
    T.StructField("mitigation", T.StringType()),
    T.StructField("follow_up", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

DRILL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

CHECKOUTS = T.StructType([
    T.StructField("checkout_id", T.LongType()),
    T.StructField("attempt_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("device_model", T.StringType()),
    T.StructField("outcome", T.StringType()),
])

APP_RELEASES = T.StructType([
    T.StructField("release_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
])

LANDING_SCHEMAS = {
    "payment_attempts": PAYMENT_ATTEMPTS,
    "game_events": GAME_EVENTS,
    "action_rules": ACTION_RULES,
    "drill_requests": DRILL_REQUESTS,
    "checkouts": CHECKOUTS,
    "app_releases": APP_RELEASES,
}

# Dimensions of the five-minute KPI cube, in output order.
KPI_DIMENSIONS = ("platform", "app_version", "region", "provider")

GOLD_KPI_5M = T.StructType([
    T.StructField("bucket_5m", T.TimestampType()),
    T.StructField("platform", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("pay_attempts", T.LongType()),
    T.StructField("pay_success", T.LongType()),
    T.StructField("pay_success_rate", T.DoubleType()),
    T.StructField("dau_5m", T.LongType()),
])

GOLD_ANOMALY = T.StructType([
    T.StructField("bucket_5m", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("baseline", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("impact_estimated", T.DoubleType()),
])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
