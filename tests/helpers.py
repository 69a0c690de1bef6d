"""Small typed inputs for hand-built test cases."""

from __future__ import annotations

import datetime as dt

from paywatch.schemas import GAME_EVENTS, PAYMENT_ATTEMPTS

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 2, 10, tzinfo=UTC)


def at(hh: int, mm: int, ss: int = 0, day: dt.datetime = DAY) -> dt.datetime:
    return day.replace(hour=hh, minute=mm, second=ss)


def payments(spark, rows: list[dict]):
    """Payment rows with defaults for every column not given."""
    defaults = {"currency": "USD", "platform": "iOS", "app_version": "1.2.7", "region": "SG",
                "provider": "prov_a", "payment_status": "success", "error_code": None, "error_message": None,
                "amount": 1.0, "user_id": "u1"}
    out = []
    for i, r in enumerate(rows):
        full = {**defaults, **r}
        full.setdefault("attempt_id", i + 1)
        full.setdefault("received_ts", full.get("event_ts") or DAY)
        out.append(tuple(full.get(f.name) for f in PAYMENT_ATTEMPTS.fields))
    return spark.createDataFrame(out, PAYMENT_ATTEMPTS)


def game_events(spark, rows: list[dict]):
    defaults = {"region": "SG", "platform": "iOS", "device_model": "ip15", "app_version": "1.2.7",
                "event_name": "purchase_success", "user_id": "u1"}
    out = []
    for i, r in enumerate(rows):
        full = {**defaults, **r}
        full.setdefault("event_id", i + 1)
        full.setdefault("received_ts", full.get("event_ts") or DAY)
        out.append(tuple(full.get(f.name) for f in GAME_EVENTS.fields))
    return spark.createDataFrame(out, GAME_EVENTS)


def totals(spark, rows: list[tuple]):
    """Per-bucket totals: (bucket_5m, pay_attempts, pay_success, revenue)."""
    data = [(b, float(rev) if rev is not None else None, a, s, a, s / a) for b, a, s, rev in rows]
    return spark.createDataFrame(
        data, "bucket_5m timestamp, revenue double, pay_attempts bigint, pay_success bigint, dau_5m bigint, "
              "pay_success_rate double")
