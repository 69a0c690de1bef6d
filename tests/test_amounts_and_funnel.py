"""Purchase amounts and the purchase funnel on hand-worked cases. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import DAY, at, game_events, payments
from paywatch.operators.amounts import amount_shift
from paywatch.operators.funnel import purchase_funnel


def amounts_by_day(spark, days: list[list[float]], currency: str = "USD"):
    rows = [{"event_ts": DAY + dt.timedelta(days=i, minutes=j), "amount": a, "currency": currency}
            for i, day in enumerate(days) for j, a in enumerate(day)]
    return payments(spark, rows)


@pytest.mark.parametrize("scale", [1.0, 160.0])
def test_a_change_of_shape_with_an_equal_mean_is_flagged(spark, scale):
    usual, split = [5.0 * scale] * 200, [1.0 * scale] * 100 + [9.0 * scale] * 100
    rows = {r["day"]: r for r in amount_shift(amounts_by_day(spark, [usual, usual, split])).collect()}
    same, changed = (rows[(DAY + dt.timedelta(days=i)).date()] for i in (1, 2))
    assert len(rows) == 2  # nothing to compare the first day with
    assert (same["shift"], same["is_shifted"]) == (0.0, False)
    assert (changed["purchases"], changed["earlier_purchases"], changed["shift"], changed["is_shifted"]) == (200, 400, 0.5, True)
    assert (changed["median_amount"], changed["earlier_median"]) == (5.0 * scale, 5.0 * scale)


def test_few_purchases_and_old_ones_flag_nothing(spark):
    few = amount_shift(amounts_by_day(spark, [[1.0, 2.0, 3.0], [3.0, 4.0]])).collect()
    assert [(r["shift"], r["is_shifted"]) for r in few] == [(pytest.approx(2 / 3), False)]
    assert amount_shift(amounts_by_day(spark, [[1.0], *[[]] * 7, [2.0]])).count() == 0
    assert amount_shift(amounts_by_day(spark, [[1.0]]).where("false")).count() == 0


def test_funnel_steps_keep_their_order_and_time(spark):
    step = lambda user, name, when: {"user_id": user, "event_name": name, "event_ts": when}
    next_day = DAY + dt.timedelta(days=1)
    rows = [
        # Buys on the next day, 24 hours after the visit to the second.
        step("a", "store_open", at(23, 0)), step("a", "purchase_attempt", at(22, 0, day=next_day)), step("a", "purchase_success", at(23, 0, day=next_day)),
        # Buys before trying, so the purchase belongs to an earlier attempt.
        step("b", "store_open", at(10, 0)), step("b", "purchase_success", at(10, 1)), step("b", "purchase_attempt", at(10, 2)),
        # Tries a second too late.
        step("c", "store_open", at(10, 0)), step("c", "purchase_attempt", at(10, 0, 1, day=next_day)), step("c", "purchase_success", at(10, 1, day=next_day)),
        # All at one moment, twice.
        *[step("d", name, at(12, 0)) for name in ("purchase_success", "purchase_attempt", "store_open")] * 2,
        # Never opens the store.
        step("e", "purchase_attempt", at(12, 0)), step("e", "purchase_success", at(12, 1)),
    ]
    found = purchase_funnel(game_events(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(DAY.date(), "iOS", "1.2.7", 4, 3, 2, 0.75, 0.5)]
    assert purchase_funnel(game_events(spark, rows).where("false")).count() == 0
