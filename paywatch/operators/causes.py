"""Root causes: slices and error codes that fail more during an incident than before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.numeric import safe_ratio
from paywatch.functions.text import slice_label
from paywatch.operators.scope import (CURRENT, EARLIER, bounded_broadcast, broadcast_if_small, comparison_scope,
                                      scope_stats)
from paywatch.functions.time import time_bucket

SLICE_FAMILIES = ("region", "provider")
ERROR_CODE = "error_code"
SOURCE_TABLES = {"region": "gold_kpi_5m", "provider": "gold_kpi_5m", ERROR_CODE: "silver_payments"}


def _phase_sum(col: str, phase: str) -> F.Column:
    return F.sum(F.when(F.col("phase") == F.lit(phase), F.col(col)).otherwise(F.lit(0))).cast("long")


def slice_comparison(incidents: DataFrame, kpi: DataFrame, days: int = 7, width: int = 300) -> DataFrame:
    """Failure rate of each region and provider slice during an incident against earlier days.

    B is the incident's buckets and C the same buckets 1..days days earlier.
    ``earlier_fail_rate`` is the slice's own rate over C, or, for a slice with
    no earlier attempts, the rate over all of C. ``excess_failures`` is
    ``failures - attempts * earlier_fail_rate``. Both families come from one
    aggregation: each cube row is emitted once per family.
    """
    scope = bounded_broadcast(comparison_scope(incidents, "incident", days, width))
    rows = (kpi.select("bucket_5m", "region", "provider", "platform", "app_version", "pay_attempts",
                       (F.col("pay_attempts") - F.col("pay_success")).alias("failures"))
            .join(scope, "bucket_5m"))
    families = F.array(*[F.struct(F.lit(f).alias("family"), F.col(f).alias("slice_value")) for f in SLICE_FAMILIES])
    per_family = rows.select("incident", "phase", "platform", "app_version", "pay_attempts", "failures",
                             F.explode(families).alias("fam")).select(
        "incident", "phase", "platform", "app_version", "pay_attempts", "failures",
        F.col("fam.family").alias("family"), F.col("fam.slice_value").alias("slice_value"))
    agg = (per_family.groupBy("incident", "family", "slice_value", "platform", "app_version")
           .agg(_phase_sum("pay_attempts", CURRENT).alias("attempts"),
                _phase_sum("failures", CURRENT).alias("failures"),
                F.sum(F.when(F.col("phase") == F.lit(CURRENT), 1).otherwise(0)).alias("current_rows"),
                _phase_sum("pay_attempts", EARLIER).alias("earlier_attempts"),
                _phase_sum("failures", EARLIER).alias("earlier_failures")))
    family_window = Window.partitionBy("incident", "family")
    overall = safe_ratio(F.sum("earlier_failures").over(family_window),
                         F.sum("earlier_attempts").over(family_window))
    own = safe_ratio(F.col("earlier_failures"), F.col("earlier_attempts"))
    out = (agg.withColumn("overall_rate", overall)
           .where(F.col("current_rows") > 0)
           .withColumn("fail_rate", safe_ratio(F.col("failures"), F.col("attempts")))
           .withColumn("earlier_fail_rate",
                       F.when(F.col("earlier_attempts") > 0, own).otherwise(F.col("overall_rate")))
           .withColumn("excess_failures", F.col("failures") - F.col("attempts") * F.col("earlier_fail_rate")))
    return out.select("incident", "family", "slice_value", "platform", "app_version", "attempts", "failures",
                      "fail_rate", "earlier_attempts", "earlier_failures", "earlier_fail_rate", "excess_failures")


def error_code_spike(incidents: DataFrame, payments: DataFrame, days: int = 7, width: int = 300,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Each error code's share of attempts during an incident against the same clock times before.

    ``lift = share / earlier_share``; ``excess_failures = cnt - attempts * earlier_share``,
    an unseen code counting as all excess. With ``by`` (such as ``("provider",)``)
    shares are taken within each value of those columns (nulls form their own
    group). Payments are filtered to the scope's time span at the scan, then
    equi-joined to the broadcast scope.
    """
    by = tuple(by)
    scope = comparison_scope(incidents, "incident", days, width)
    n, lo, hi = scope_stats(scope, width)
    narrowed = payments.where(F.lit(False)) if lo is None else payments.where(
        (F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi)))
    rows = (narrowed.select(time_bucket("event_ts", width).alias("bucket_5m"), *by, "error_code")
            .join(broadcast_if_small(scope, n), "bucket_5m"))
    counts = (rows.groupBy("incident", *by, "error_code")
              .agg(F.sum(F.when(F.col("phase") == F.lit(CURRENT), 1).otherwise(0)).cast("long").alias("cnt"),
                   F.sum(F.when(F.col("phase") == F.lit(EARLIER), 1).otherwise(0)).cast("long").alias("earlier_cnt")))
    per_incident = Window.partitionBy("incident", *by)
    out = (counts.withColumn("attempts", F.sum("cnt").over(per_incident))
           .withColumn("earlier_attempts", F.sum("earlier_cnt").over(per_incident))
           .where(F.col("error_code").isNotNull() & (F.col("cnt") > 0))
           .withColumn("share", safe_ratio(F.col("cnt"), F.col("attempts")))
           .withColumn("earlier_share", safe_ratio(F.col("earlier_cnt"), F.col("earlier_attempts")))
           .withColumn("lift", F.when(F.col("earlier_share") != 0, F.col("share") / F.col("earlier_share")))
           .withColumn("excess_failures",
                       F.col("cnt") - F.col("attempts") * F.coalesce(F.col("earlier_share"), F.lit(0.0))))
    return out.select("incident", *by, "error_code", "cnt", "share", "earlier_cnt", "earlier_share", "lift",
                      "excess_failures")


def root_cause_cards(slices: DataFrame, spikes: DataFrame) -> DataFrame:
    """Per incident, the strongest region slice, provider slice and error code, ranked.

    Candidates need a positive excess. Within a family the largest excess wins
    (ties to the smallest cause); winners are ranked by excess, ties by family.
    The excesses overlap (one failure can sit in all three), so never add them.
    """
    slice_cands = (slices.where(F.col("family").isin(*SLICE_FAMILIES) & (F.col("excess_failures") > 0))
                   .select("incident", "family",
                           slice_label("slice_value", "platform", "app_version").alias("cause"),
                           F.col("slice_value").alias("cause_value"), "excess_failures"))
    code_cands = (spikes.where(F.col("excess_failures") > 0)
                  .select("incident", F.lit(ERROR_CODE).alias("family"), F.col("error_code").alias("cause"),
                          F.col("error_code").alias("cause_value"), "excess_failures"))
    cands = slice_cands.unionByName(code_cands)
    best = Window.partitionBy("incident", "family").orderBy(F.col("excess_failures").desc(), F.col("cause"))
    winners = cands.withColumn("pick", F.row_number().over(best)).where(F.col("pick") == 1)
    ranking = Window.partitionBy("incident").orderBy(F.col("excess_failures").desc(), F.col("family"))
    source = F.when(F.col("family") == F.lit(ERROR_CODE), F.lit(SOURCE_TABLES[ERROR_CODE])).otherwise(
        F.lit(SOURCE_TABLES["region"]))
    return winners.select("incident", F.row_number().over(ranking).cast("int").alias("rank"), "family", "cause",
                          "cause_value", "excess_failures", source.alias("source_table"))


def recommended_actions(cards: DataFrame, rules: DataFrame, max_rules: int = 100_000) -> DataFrame:
    """Match each card to the most specific fitting rule.

    A rule fits when its family equals the card's and its ``match_value`` is
    null or equals the card's ``cause_value`` exactly. A value-specific rule
    beats a family-wide one, then the smaller priority, then the smaller
    rule id. Cards without a fitting rule keep a row with null rule fields.
    The rule table is broadcast after a size check.
    """
    r = rules.select(F.col("family").alias("r_family"), "match_value", "rule_id", "mitigation", "follow_up",
                     "priority")
    r = F.broadcast(r) if rules.count() <= max_rules else r
    fits = (F.col("family") == F.col("r_family")) & (
        F.col("match_value").isNull() | (F.col("match_value") == F.col("cause_value")))
    joined = cards.join(r, fits, "left")
    choice = F.struct(F.col("match_value").isNull().alias("generic"), F.col("priority"), F.col("rule_id"),
                      F.col("mitigation"), F.col("follow_up"))
    best = joined.groupBy("incident", "rank", "family").agg(F.min(choice).alias("w"))
    return best.select("incident", "rank", "family", F.col("w.rule_id").alias("rule_id"),
                       F.col("w.mitigation").alias("mitigation"), F.col("w.follow_up").alias("follow_up"))
