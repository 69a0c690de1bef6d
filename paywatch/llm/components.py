"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Links to oneself
    and links with a null end count for nothing; repeated links are harmless.

    Each round first hangs every node's larger neighbours on its smallest one,
    then its smaller neighbours, until the links form stars. The number of
    rounds grows with the logarithm of the longest chain. Minima are combined
    before they are shuffled and stored before they are joined, so that Spark
    can split the rows of a node with very many links over several tasks.
    """
    stars = materialize(_ordered(links.select(F.col("a").alias("high"), F.col("b").alias("low"))), "links")
    state = _digest(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = materialize(
            both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least")),
            "least")
        larger = both.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        larger = materialize(_ordered(larger), "links")

        smallest = materialize(larger.groupBy("high").agg(F.min("low").alias("least")), "least")
        smaller = larger.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = materialize(_ordered(smaller.unionByName(smallest.select("high", F.col("least").alias("low")))), "links")
        before, state = state, _digest(stars)
        if state == before:
            break
    roots = stars.select(F.col("low").alias("node")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("high <> low").select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()


def _digest(links: DataFrame) -> tuple[int, int | None]:
    """Count and order-free digest: equal before and after a round once nothing moves."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]
