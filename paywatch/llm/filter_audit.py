"""How text filters work together, for every order in which they can be applied.

Each text is tested once against all filters. Texts that fail the same filters
form a cell, and only the cells' counts go on: every cell folds across all
orders of the filters with higher-order functions, which gives one weighted
struct for each order and step, and the structs of a part's cells are added
element by element. So the orders cost nothing that grows with the texts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.llm.batches import bound_batches

#: A: few words, B: few distinct words, C: many capitals, D: markup symbols, E: copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "#$%&*|"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_COUNTS_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
_COPY = 1 << FILTERS.index("E")


def failed_filters(text: str) -> int:
    """Return the filters A to D that ``text`` fails, as the sum of their bits, A being the lowest."""
    data = text.encode()
    words = data.split()
    capitals = int(np.count_nonzero(np.frombuffer(data, np.uint8) - np.uint8(ord("A")) < 26))
    fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * capitals > MAX_CAPITALS_PERCENT * len(text), any(c in text for c in SYMBOLS))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def filter_cells(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "lang") -> DataFrame:
    """Return ``(part, fails, good, toxic, n)``: how many texts fail exactly the filters whose bits are in ``fails``.

    Copies have equal text, so all but the first document of a text fail filter
    E. Copies are counted where they are read and never joined, so a text with
    very many of them is one row for each task by the time it is shuffled.
    """
    bound_batches(documents.sparkSession)

    @F.pandas_udf("int")
    def fails(texts: pd.Series) -> pd.Series:
        return texts.map(failed_filters).astype("int32")

    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")).where("good or toxic")
    text = F.coalesce(F.col(text_col), F.lit(""))
    tested = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                              F.unhex(F.sha2(text, 256)).alias("digest"), fails(text).alias("fails"))
    marked = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    tested = tested.join(marks, F.col("id") == F.col("labelled"), "left").select(
        "digest", F.struct("part", "fails", marked("good"), marked("toxic")).alias("cell"), "id")

    groups = tested.groupBy("digest", "cell").agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull(), "id")).alias("first"))
    # A text has at most one group for each part and mark.
    texts = groups.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("first", "cell", "n"))).alias("groups"))
    counts = texts.select(F.posexplode("groups").alias("place", "g")).select("g.cell.*", "g.n", (F.col("place") == 0).cast("long").alias("firsts"))
    parts = counts.select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", F.col("firsts").alias("n")),
        F.struct((F.col("fails") + _COPY).alias("fails"), (F.col("n") - F.col("firsts")).alias("n")))).alias("split"))
    return parts.groupBy("part", "split.fails", "good", "toxic").agg(F.sum("split.n").alias("n"))


def fold_cell(cell: Column, orders: Column) -> Column:
    """Return one struct of :data:`COUNTS` for each order and step, weighted by the cell's number of texts.

    An order is an array of filter bits. The fold carries the bits of the
    filters applied so far; a text is gone once it fails one of them.
    """
    def step(state: Column, bit: Column) -> Column:
        fails, gone = cell["fails"].bitwiseAND(bit) != 0, cell["fails"].bitwiseAND(state["applied"]) != 0
        counted = {"kept": ~fails & ~gone, "removed": fails & ~gone, "redundant": fails & gone, "unique_fails": cell["fails"] == bit,
                   "good_lost": fails & ~gone & cell["good"], "toxic_lost": fails & ~gone & cell["toxic"]}
        counts = F.struct(*(F.when(counted[name], cell["n"]).otherwise(F.lit(0).cast("long")).alias(name) for name in COUNTS))
        return F.struct(state["applied"].bitwiseOR(bit).alias("applied"), F.array_append(state["steps"], counts).alias("steps"))

    start = F.struct(F.lit(0).alias("applied"), F.lit([]).cast(f"array<{_COUNTS_TYPE}>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_filters(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Return what each filter does in every order, for each part of ``documents``.

    One row for each part, ``filter_order`` and ``step`` from 1, with the number
    of texts that are ``kept`` after the step and ``removed`` by it, that fail its filter but
    were removed before (``redundant``), that fail it alone
    (``unique_fails``), and the removed ones of good quality and toxic
    (``good_lost``, ``toxic_lost``). ``shapley`` is what the step's filter
    removes in all orders together.

    A null text counts as empty and a null part as "". Of documents with equal
    text all but the one with the smallest id are copies, whatever part they
    are in; of rows that also share that id, or where none has an id, one is no copy. A document is
    good or toxic if any of its labels says so. Other columns are ignored; an empty table gives
    an empty result.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = F.lit([[1 << FILTERS.index(f) for f in order] for order in orders])
    zeros = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(name) for name in COUNTS)), len(orders) * len(FILTERS))
    add = lambda a, b: F.struct(*((a[name] + b[name]).alias(name) for name in COUNTS))

    # At most 128 cells a part: 32 sets of failed filters, good or not, toxic or not.
    cells = filter_cells(documents, labels, id_col, text_col, part_col).groupBy("part").agg(
        F.collect_list(F.struct("fails", "good", "toxic", "n")).alias("cells"))
    sums = cells.select("part", F.aggregate("cells", zeros, lambda total, cell: F.zip_with(total, fold_cell(cell, bits), add)).alias("sums"))
    rows = sums.select("part", F.posexplode("sums").alias("place", "counts"))
    order = F.element_at(F.lit(orders), F.floor(F.col("place") / len(FILTERS)).cast("int") + 1)
    step = (F.col("place") % len(FILTERS) + 1).cast("int")
    rows = rows.select("part", order.alias("filter_order"), step.alias("step"), "counts.*")
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))
