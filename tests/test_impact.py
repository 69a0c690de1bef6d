"""Hand-worked cases of outages, recovery, messages, checkouts and alerts."""

from __future__ import annotations

import datetime as dt

from helpers import DAY, at, payments
from paywatch.operators import checkouts, impact, outages
from paywatch.schemas import CHECKOUTS

HOUR = dt.timedelta(hours=1)


def incident(spark, start, end):
    return spark.createDataFrame([(start, start, end, 1, 2.0)],
                                 "incident timestamp, window_start timestamp, window_end timestamp, n_buckets bigint, impact double")


def test_empty_buckets_are_outages_of_one_run(spark):
    usual = [{"event_ts": at(10, m) - dt.timedelta(days=d)} for d in range(1, 8) for m in (0, 5, 10) for _ in range(16)]
    today = [{"event_ts": at(10, 10)} for _ in range(16)]
    rows = outages.payment_outages(payments(spark, usual + today), DAY - dt.timedelta(days=7), DAY + dt.timedelta(days=1))
    assert rows.count() == 8 * 288
    found = [(r.bucket_5m, r.attempts, r.n_history, r.expected, r.z_score, r.outage_start) for r in rows.where("is_outage").orderBy("bucket_5m").collect()]
    first, second = (at(10, m).replace(tzinfo=None) for m in (0, 5))
    assert found == [(first, 0, 7, 16.0, -4.0, first), (second, 0, 7, 16.0, -4.0, first)]


def test_recovery_counts_payments_after_the_last_failure_only(spark):
    rows = payments(spark, [
        {"user_id": "again", "event_ts": at(10, 0), "payment_status": "fail", "amount": 5.0},
        {"user_id": "again", "event_ts": at(10, 0) + 24 * HOUR, "currency": "EUR"},
        {"user_id": "late", "event_ts": at(10, 1), "payment_status": "fail", "amount": 7.0},
        {"user_id": "late", "event_ts": at(10, 1, 1) + 24 * HOUR},
        {"user_id": "before", "event_ts": at(10, 2)},
        {"user_id": "before", "event_ts": at(10, 3), "payment_status": "fail", "amount": None},
    ])
    got = impact.incident_payment_recovery(incident(spark, at(10, 0), at(10, 5)), rows, rows).collect()
    assert [tuple(r)[1:] for r in got] == [("USD", 3, 1, 12.0, 7.0)]


def test_messages_share_a_pattern_whatever_their_numbers_and_later_lines(spark):
    rows = payments(spark, [
        {"event_ts": at(9, 0), "payment_status": "fail", "error_message": "limit 7"},
        {"event_ts": at(10, 0), "payment_status": "fail", "error_message": "limit 12\ntrace 1"},
        {"event_ts": at(10, 1), "payment_status": "fail", "error_message": "limit 3\rtrace 2", "user_id": "u2"},
        {"event_ts": at(10, 2), "payment_status": "fail", "error_message": ""},
        {"event_ts": at(10, 3), "payment_status": "fail", "error_message": None},
    ])
    got = impact.failure_message_patterns(incident(spark, at(10, 0), at(10, 5)), rows, rows).collect()
    assert {(r.pattern, r.cnt, r.users, round(r.share, 4), r.is_new) for r in got} == {
        ("limit #", 2, 2, 0.6667, False), ("", 1, 1, 0.3333, True)}


def test_checkouts_against_payments(spark):
    seen = spark.createDataFrame([
        (1, 1, at(10, 0), "a", "failed"), (1, 1, at(10, 0), "a", "failed"), (2, 1, None, "b", "Delivered "),
        (3, 2, at(10, 1), "a", None), (4, 3, None, None, "delivered"), (5, 9, at(10, 2), "a", "delivered"),
        (6, None, at(10, 3), "a", "cancelled")], CHECKOUTS)
    rows = payments(spark, [{"event_ts": at(10, 0)}, {"event_ts": at(10, 1)}, {"event_ts": None, "payment_status": None}])
    got = checkouts.checkout_reconciliation(seen, rows).collect()
    assert {(r.attempt_id, r.issue, r.checkouts) for r in got} == {
        (2, "paid_not_delivered", 1), (3, "delivered_not_paid", 1), (9, "delivered_unknown_attempt", 1)}
    assert {tuple(r) for r in checkouts.attempt_devices(seen).collect()} == {(1, "a"), (2, "a"), (3, None), (9, "a")}


def test_alerts_met_missed_and_false(spark):
    found = incident(spark, at(10, 0), at(10, 10)).unionByName(incident(spark, at(12, 0), at(12, 5)))
    alerts = spark.createDataFrame([(at(10, 5), at(10, 20)), (at(11, 0), at(11, 15))], "bucket_5m timestamp, alert_ts timestamp")
    got = impact.alert_review(found, alerts).orderBy("started").collect()
    assert [(r.outcome, r.alerts, r.delay_minutes, r.impact) for r in got] == [
        ("alerted", 1, 20.0, 2.0), ("false_alarm", 1, 15.0, None), ("missed", 0, None, 2.0)]
