"""Evidence text, prompts and reports."""

from __future__ import annotations

import datetime as dt

from helpers import UTC, at
from paywatch.operators import evidence

ANOMALY_SCHEMA = ("bucket_5m timestamp, metric string, actual double, baseline double, std double, "
                  "z_score double, is_anomaly boolean, impact_estimated double")
INCIDENT_SCHEMA = "incident timestamp, window_start timestamp, window_end timestamp, n_buckets long, impact double"
EVIDENCE_SCHEMA = "incident timestamp, section string, rank int, source_table string, line string"


def test_fetch_evidence_lines_and_placeholders(spark):
    rows = [(at(10, 5), "revenue", 10.0, 20.123456, 1.0, -10.12345, True, 10.1),
            (at(10, 5), "pay_success_rate", 0.5, 0.98, 0.01, -48.0, True, 240.0),
            (at(10, 0), "revenue", 1.0, 1.0, 0.0, 0.0, False, 0.0),
            (at(9, 55), "revenue", None, 1.0, 0.0, None, None, None)]
    got = dict(evidence.fetch_evidence(spark.createDataFrame(rows, ANOMALY_SCHEMA)).collect())
    assert got["anomaly_windows"] == (
        "2026-02-10 10:05:00 pay_success_rate actual=0.5000 baseline=0.9800 z=-48.0000\n"
        "2026-02-10 10:05:00 revenue actual=10.0000 baseline=20.1235 z=-10.1235")
    assert got["platform_version"] == "(see Step 2 query result above)"
    assert got["region_slice"] == "(see Step 2b above)"
    assert got["error_codes"] == "(see Step 3 above)"
    assert got["provider_slice"] == "(see Step 4 above)"


def test_fetch_evidence_without_flags(spark):
    rows = [(at(10, 0), "revenue", 1.0, 1.0, 0.0, 0.0, False, 0.0)]
    got = dict(evidence.fetch_evidence(spark.createDataFrame(rows, ANOMALY_SCHEMA)).collect())
    assert got["anomaly_windows"] == "None" and len(got) == 5


def test_prompt_fills_empty_sections(spark):
    incidents = spark.createDataFrame([(at(10, 5), at(10, 5), at(10, 15), 2, 5.0)], INCIDENT_SCHEMA)
    lines = spark.createDataFrame([
        (at(10, 5), "error_codes", 2, "silver_payments", "SUCCESS: 3"),
        (at(10, 5), "error_codes", 1, "silver_payments", "TOKEN_EXPIRED: 4"),
        (at(10, 5), "anomaly_windows", 1, "gold_anomaly", "2026-02-10 10:05 pay_success_rate actual=0.5000"),
    ], EVIDENCE_SCHEMA)
    prompt = evidence.rca_prompt(incidents, lines).first()["prompt"]
    assert prompt == (
        "Incident 2026-02-10 10:05 to 2026-02-10 10:15 UTC."
        "\n\n## anomaly_windows (gold_anomaly)\n2026-02-10 10:05 pay_success_rate actual=0.5000"
        "\n\n## platform_version (gold_kpi_5m)\nnone"
        "\n\n## region_slice (gold_kpi_5m)\nnone"
        "\n\n## error_codes (silver_payments)\nTOKEN_EXPIRED: 4\nSUCCESS: 3"
        "\n\n## provider_slice (gold_kpi_5m)\nnone"
        "\n\nList up to three root causes; cite table, window and numbers for each.")


def test_report_sections(spark):
    incidents = spark.createDataFrame([(at(10, 5), at(10, 5), at(10, 15), 2, 1234.5)], INCIDENT_SCHEMA)
    share = spark.createDataFrame([(at(10, 5), 12, 300, 0.04)], "incident timestamp, affected long, dau long, share double")
    cards = spark.createDataFrame([
        (at(10, 5), 2, "region", "SG / iOS / 1.3.0", "SG", 7.5, "gold_kpi_5m"),
        (at(10, 5), 1, "error_code", "TOKEN_EXPIRED", "TOKEN_EXPIRED", 9.0, "silver_payments")],
        "incident timestamp, rank int, family string, cause string, cause_value string, excess_failures double, "
        "source_table string")
    actions = spark.createDataFrame([
        (at(10, 5), 1, "error_code", 3, "Force a token refresh", None),
        (at(10, 5), 2, "region", None, None, None)],
        "incident timestamp, rank int, family string, rule_id long, mitigation string, follow_up string")
    report = evidence.incident_report(incidents, share, cards, actions,
                                      dt.datetime(2026, 2, 11, 8, 30, tzinfo=UTC)).first()["report"]
    lines = report.splitlines()
    assert lines[0] == "# Payments failing from 2026-02-10 10:05"
    assert {"| To (UTC) | 2026-02-10 10:15 |", "| Minutes | 10 |", "| Flagged buckets | 2 |", "| Estimated loss | 1234.5000 |",
            "| Paying players inside | 12 of 300, 4.0000% |"} <= set(lines)
    causes = [x for x in lines if x.startswith(("| 1 ", "| 2 "))]
    assert causes == ["| 1 | error code TOKEN_EXPIRED | 9.0000 | Force a token refresh | - |",
                      "| 2 | region SG / iOS / 1.3.0 | 7.5000 | - | - |"]
    assert lines[-1] == "As of 2026-02-11 08:30 UTC"
    bare = evidence.incident_report(incidents, share, cards.where("false"), actions, dt.datetime(2026, 2, 11, tzinfo=UTC)).first()["report"]
    assert "No slice or error code failed more often" in bare


def test_text_times_ignore_the_session_zone(spark):
    from pyspark.sql import functions as F

    from paywatch.functions.time import format_utc

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 2, 10, 23, 55, 7, tzinfo=UTC),),
                                    (dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),), (None,)], "t timestamp")
        got = [tuple(r) for r in df.select(format_utc(F.col("t"), "yyyy-MM-dd HH:mm:ss"),
                                           format_utc("t", "yyyy-MM-dd HH:mm")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [("2026-02-10 23:55:07", "2026-02-10 23:55"), ("1969-12-31 23:59:59", "1969-12-31 23:59"),
                   (None, None)]
