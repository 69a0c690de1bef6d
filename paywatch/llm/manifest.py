"""A Merkle tree over a dataset, with a proof of inclusion for every row.

Rows are the leaves of one tree for each source, in order of their ids, and the
sources' roots are the leaves of the tree above them. Every run of ``FAN``
nodes has one parent.

Proofs are made as octopus multiproofs: rows are dealt into blocks of
neighbouring leaves, and a block asks only for the nodes that it cannot derive
from its own leaves, each once. With these it derives the nodes that its proofs
share, and expands the proof of each row by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.session import materialize

#: Children of a node.
FAN = 16
#: Leaves that one block of a multiproof covers.
BLOCK = 4096
#: Stands for the tree over the sources' roots where trees are numbered.
TOP = -1


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, ``:`` and the value, null as ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def number_rows(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Return ``rows`` with their places from 0 in the given order in ``place``.

    The rows are sorted over all tasks, and each task's first place is the
    number of rows before it. Rows that tie take neighbouring places. The
    result is written once, so every later read finds the same places.
    """
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_row", F.monotonically_increasing_id()), "sorted")
    task = F.shiftright("_row", 33)
    before = F.sum("n").over(Window.orderBy("task")) - F.col("n")  # one row for each task
    tasks = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n")).select("task", before.alias("before"))
    return rows.join(tasks, task == F.col("task")).withColumn(
        "place", F.col("before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))).drop("_row", "task", "before")


def _parents(nodes: DataFrame) -> DataFrame:
    """Return the nodes one level above ``nodes(tree, level, at, size, digest)``; trees of one node have none."""
    run = F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"]
    return nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / FAN).alias("at")).agg(
        (F.first("level") + 1).alias("level"), F.ceil(F.first("size") / FAN).cast("long").alias("size"),
        F.sha2(F.array_join(run, ""), 256).alias("digest")).select("tree", "level", "at", "size", "digest")


def build_nodes(leaves: DataFrame) -> list[DataFrame]:
    """Return the levels of all trees of ``leaves(tree, level, at, size, digest)``, from the leaves up."""
    levels = [leaves]
    highest = leaves.agg(F.max("size")).first()[0] or 0
    while highest > 1:
        levels.append(materialize(_parents(levels[-1]), "nodes"))
        highest = -(-highest // FAN)
    return levels


def known_runs(first: int, last: int, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield, for each level of a tree of ``size`` leaves, the runs that hold the nodes above leaves ``first`` to ``last``.

    Each is ``(level, start, first, last, end)``: of the nodes from ``start``
    up to ``end`` (excluded), those from ``first`` to ``last`` can be derived
    and the others are missing.
    """
    level = 0
    while size > 1:
        yield level, first // FAN * FAN, first, last, min((last // FAN + 1) * FAN, size)
        level, first, last, size = level + 1, first // FAN, last // FAN, -(-size // FAN)


def missing_nodes(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """Return ``(level, at)`` of every node that proofs of leaves ``first`` to ``last`` need and cannot derive."""
    return [(level, at) for level, start, a, b, end in known_runs(first, last, size) for at in [*range(start, a), *range(b + 1, end)]]


class _Tree:
    """The part of a tree that proofs of neighbouring leaves need."""

    def __init__(self, first: int, digests: list[str], size: int, fetched: dict[tuple[int, int], str]):
        self.runs: list[tuple[int, str]] = []
        for level, start, a, b, end in known_runs(first, first + len(digests) - 1, size):
            left = [fetched[level, at] for at in range(start, a)]
            nodes = left + digests + [fetched[level, at] for at in range(b + 1, end)]
            self.runs.append((start, "".join(nodes)))
            digests = [_digest("".join(nodes[i:i + FAN])) for i in range(0, len(nodes), FAN)]
        self.root = digests[0]
        self._above: dict[tuple[int, int], str] = {}

    def run(self, level: int, at: int) -> tuple[str, str]:
        """Return the digests before and after a node in its run."""
        start, nodes = self.runs[level]
        a, b = (at // FAN * FAN - start) * 64, (at - start) * 64
        return nodes[a:b], nodes[b + 64:a + FAN * 64]

    def siblings(self, at: int, level: int = 0) -> str:
        """Return the digests that the proof of a node needs in this tree, level by level."""
        if level == len(self.runs):
            return ""
        key = level + 1, at // FAN
        if key not in self._above:
            self._above[key] = self.siblings(at // FAN, level + 1)
        return "".join(self.run(level, at)) + self._above[key]

    def fold(self, at: int, digest: str) -> str:
        """Return the root that follows if the leaf ``at`` has this digest."""
        for level in range(len(self.runs)):
            before, after = self.run(level, at)
            digest, at = _digest(before + digest + after), at // FAN
        return digest


_PROOFS = "id string, leaf string, subroot string, root string, proof string, folded_root string"


def _expand(leaves: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Make the proofs of one block from its leaves and the nodes that it asked for."""
    fetched: dict[int, dict[tuple[int, int], str]] = {}
    for tree, level, at, digest in zip(nodes["tree"], nodes["level"], nodes["at"], nodes["digest"]):
        fetched.setdefault(tree, {})[level, at] = digest
    groups = [(tree, rows) for tree, rows in leaves.sort_values("place").groupby("tree")]
    trees = [_Tree(rows["at"].iloc[0], list(rows["leaf"]), rows["size"].iloc[0], fetched.get(tree, {})) for tree, rows in groups]
    top = _Tree(groups[0][0], [t.root for t in trees], leaves["trees"].iloc[0], fetched.get(TOP, {}))
    out = []
    for (number, rows), tree in zip(groups, trees):
        above = top.siblings(number)
        out += [(i, leaf, tree.root, top.root, tree.siblings(at) + above, top.fold(number, tree.fold(at, claimed)))
                for i, leaf, claimed, at in zip(rows["id"], rows["leaf"], rows["claimed"], rows["at"])]
    return pd.DataFrame(out, columns=["id", "leaf", "subroot", "root", "proof", "folded_root"])


def prove_rows(leaves: DataFrame, block: int = BLOCK) -> DataFrame:
    """Return a proof of inclusion for each row of ``leaves(id, source, leaf, claimed)``.

    ``leaf`` is the digest that the tree is built from, ``claimed`` the digest
    that is to be checked against the tree. The result has ``id``, ``leaf``,
    the source's root ``subroot``, the ``root`` of all, ``proof`` (the digests of the
    siblings on the way to the root, in hexadecimal one after another) and
    ``folded_root``, which equals ``root`` only if ``claimed`` equals ``leaf``.

    Sources are ordered by their UTF-8 bytes, rows by id, nulls first; rows that
    repeat an id are ordered by their digests. A leaf that is alone is its
    source's root, and a source that is alone gives the root. An empty table gives an empty result.
    """
    fields = [F.col("source"), F.col("id"), F.col("leaf"), F.col("claimed")]
    rows = number_rows(leaves.select(*fields), fields)
    sources = number_rows(rows.groupBy("source").agg(F.min("place").alias("start"), F.count("*").alias("size")), [F.col("source")])
    sources = materialize(sources.select(F.col("source").alias("of"), "start", "size", F.col("place").alias("tree")), "sources")
    trees = sources.count()
    rows = materialize(rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "leaf", "claimed", "place", "tree", (F.col("place") - F.col("start")).alias("at"), "size",
        F.lit(trees).cast("long").alias("trees"), F.floor(F.col("place") / block).alias("block")), "leaves")

    node = ("tree", "level", "at", "size", "digest")
    levels = build_nodes(rows.select("tree", F.lit(0).alias("level"), "at", "size", F.col("leaf").alias("digest")))
    subroots = reduce(DataFrame.unionByName, levels).where("size = 1")
    top = build_nodes(materialize(subroots.select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("at"),
        F.lit(trees).cast("long").alias("size"), "digest"), "nodes"))
    nodes = reduce(DataFrame.unionByName, [level.select(*node) for level in levels + top])

    @F.pandas_udf("array<struct<level:int,at:long>>")
    def missing(first: pd.Series, last: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([[{"level": level, "at": at} for level, at in missing_nodes(*x)] for x in zip(first, last, size)], dtype=object)

    # What a block holds of each tree, and of the tree above, is a row of neighbouring nodes.
    spans = rows.groupBy("block", "tree").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.first("size").alias("size"))
    above = rows.groupBy("block").agg(F.min("tree").alias("first"), F.max("tree").alias("last")).select(
        "block", F.lit(TOP).cast("long").alias("tree"), "first", "last", F.lit(trees).cast("long").alias("size"))
    wanted = spans.unionByName(above).select("block", F.col("tree").alias("in"), F.explode(missing("first", "last", "size")).alias("node"))
    same = (F.col("in") == F.col("tree")) & (F.col("node.level") == F.col("level")) & (F.col("node.at") == F.col("at"))
    fetched = materialize(wanted.join(nodes, same).select("block", "tree", "level", "at", "digest"), "fetched")
    # Ids travel as text, as pandas would make numbers with nulls inexact.
    proofs = rows.withColumn("id", F.col("id").cast("string")).groupBy("block").cogroup(fetched.groupBy("block")).applyInPandas(_expand, _PROOFS)
    return proofs.withColumn("id", F.col("id").cast(leaves.schema["id"].dataType))
