"""Search for the slices, of any dimensions, that best explain an incident's failures."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.numeric import safe_ratio
from paywatch.operators.scope import CURRENT, bounded_broadcast, comparison_scope
from paywatch.schemas import KPI_DIMENSIONS
from paywatch.session import materialize

COUNTS = ("attempts", "failures", "earlier_attempts", "earlier_failures")


def incident_cells(incidents: DataFrame, kpi: DataFrame, days: int = 7) -> DataFrame:
    """Return attempts and failures of every cell of the cube during each incident and at the same times before."""
    scope = bounded_broadcast(comparison_scope(incidents, "incident", days))
    rows = kpi.withColumn("failed", F.col("pay_attempts") - F.col("pay_success")).join(scope, "bucket_5m")
    during = F.col("phase") == CURRENT
    value = {"attempts": F.when(during, F.col("pay_attempts")), "failures": F.when(during, F.col("failed")),
             "earlier_attempts": F.when(~during, F.col("pay_attempts")), "earlier_failures": F.when(~during, F.col("failed"))}
    return rows.groupBy("incident", *KPI_DIMENSIONS).agg(
        *(F.coalesce(F.sum(value[name]), F.lit(0)).cast("long").alias(name) for name in COUNTS))


def _slices() -> Column:
    """All slices that a cell belongs to: one for every choice of fixed dimensions, the finest last."""
    def slice_of(fixed: tuple[str, ...]) -> Column:
        parts = [F.concat(F.lit(f"{name}="), F.coalesce(F.col(name), F.lit("NULL"))) for name in fixed]
        # The values tell a null from a text that reads NULL.
        values = F.array(*(F.col(name) if name in fixed else F.lit(None).cast("string") for name in KPI_DIMENSIONS))
        mask = F.lit(sum(1 << KPI_DIMENSIONS.index(name) for name in fixed))
        return F.struct(F.lit(len(fixed)).alias("fixed"), (F.concat_ws(", ", *parts) if parts else F.lit("all")).alias("slice"),
                        mask.alias("mask"), values.alias("values"))
    return F.array(*(slice_of(fixed) for size in range(len(KPI_DIMENSIONS) + 1) for fixed in combinations(KPI_DIMENSIONS, size)))


def root_cause_search(incidents: DataFrame, kpi: DataFrame, days: int = 7, ranks: int = 3, prior: float = 100.0) -> DataFrame:
    """Return the ``ranks`` slices of each incident whose failures exceed what was expected the most.

    A slice fixes none, some or all of the cube's dimensions; null is a value
    of its own. The expected failures follow from the slice's own failure rate at
    the same times on the ``days`` days before, drawn towards the rate of all
    payments as if ``prior`` more attempts had shown it. The excess is divided by
    the square root of the expected failures, so neither the largest nor the
    smallest slices win by their size. What a found slice explains is taken out
    before the next one is searched, so a fault is not reported again through slices that overlap it.

    The payments are summed up once, to the cells of the cube; the search works on those sums.
    """
    cells = materialize(incident_cells(incidents, kpi, days), "cells")
    everyone = Window.partitionBy("incident")
    rate = (F.sum("earlier_failures").over(everyone) + 1) / (F.sum("earlier_attempts").over(everyone) + 2)
    left = materialize(cells.withColumn("rate", rate).withColumn("slices", _slices()), "cells")
    found = []
    for rank in range(1, ranks + 1):
        sums = left.select("incident", "rate", *COUNTS, F.explode("slices").alias("s")).groupBy("incident", "rate", "s").agg(
            *(F.sum(name).alias(name) for name in COUNTS))
        expected = F.col("attempts") * (F.col("earlier_failures") + prior * F.col("rate")) / (F.col("earlier_attempts") + prior)
        scored = sums.withColumn("expected", expected).withColumn("excess_failures", F.col("failures") - F.col("expected")).withColumn(
            "score", safe_ratio(F.col("excess_failures"), F.sqrt("expected"))).where("excess_failures > 0")
        order = Window.partitionBy("incident").orderBy(F.desc("score"), "s.fixed", "s.slice")
        best = materialize(scored.withColumn("place", F.row_number().over(order)).where("place = 1"), "best")
        found.append(best.select("incident", F.lit(rank).alias("rank"), "s.slice", "attempts", "failures", "expected", "excess_failures", "score"))
        taken = best.select(F.col("incident").alias("of"), F.col("s").alias("taken"))
        left = materialize(left.join(taken, (F.col("incident") == F.col("of")) & F.array_contains("slices", F.col("taken")), "left_anti"), "cells")
    return reduce(DataFrame.unionByName, found)
