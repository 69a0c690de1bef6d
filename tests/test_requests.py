"""Parsing of typed drill-down bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paywatch.operators.requests import drill_request_windows, parse_bound

UTC = dt.timezone.utc


def parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_bound(F.col("t"))).collect()]


def test_accepted_forms(spark):
    got = parse(spark, ["2026-02-11 13:00:00", "2026-02-11T13:00:00", "  2026-02-11 13:00  ", "2026-02-11T13:05"])
    assert got == [dt.datetime(2026, 2, 11, 13, 0), dt.datetime(2026, 2, 11, 13, 0), dt.datetime(2026, 2, 11, 13, 0),
                   dt.datetime(2026, 2, 11, 13, 5)]


def test_rejected_forms(spark):
    bad = [None, "", "   ", "yesterday", "2026-02-30 10:00:00", "2026-02-11 24:00:00", "2026-02-11 10:60",
           "2026-02-11 10:00:60", "2026-2-11 10:00", "2026-02-11 10:00:00.5", "2026/02/11 10:00", "2026-02-11"]
    assert parse(spark, bad) == [None] * len(bad)


def test_reasons(spark):
    rows = [(1, "2026-02-11 13:00", "2026-02-11 14:00", dt.datetime(2026, 2, 16, tzinfo=UTC)),
            (2, "soon", "2026-02-11 14:00", dt.datetime(2026, 2, 16, tzinfo=UTC)),
            (3, "2026-02-11 13:00", None, dt.datetime(2026, 2, 16, tzinfo=UTC)),
            (4, "2026-02-11 14:00", "2026-02-11 14:00", dt.datetime(2026, 2, 16, tzinfo=UTC)),
            (5, "bad", "worse", dt.datetime(2026, 2, 16, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "request_id long, window_start string, window_end string, requested_at timestamp")
    got = {r["request_id"]: (r["is_valid"], r["reason"]) for r in drill_request_windows(df).collect()}
    assert got == {1: (True, None), 2: (False, "unparsable_start"), 3: (False, "unparsable_end"),
                   4: (False, "empty_or_reversed"), 5: (False, "unparsable_start")}


def test_a_final_newline_is_rejected(spark):
    assert parse(spark, ["2026-02-11 13:00\n"]) == [None]


def test_a_request_of_any_length_returns_every_attempt(spark):
    from helpers import at, payments
    from paywatch.operators.requests import request_error_codes

    requests = spark.createDataFrame([(1, "0001-01-01 00:00", "9999-12-31 00:00", None), (2, "2026-02-10 10:02", "2026-02-10 10:03", None)],
                                     "request_id long, window_start string, window_end string, requested_at timestamp")
    rows = payments(spark, [{"attempt_id": i, "event_ts": at(10, i), "error_code": "E"} for i in range(4)])
    counts = request_error_codes(drill_request_windows(requests), rows).collect()
    assert sorted((r["request_id"], r["cnt"]) for r in counts) == [(1, 4), (2, 1)]
