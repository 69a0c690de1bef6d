"""Mixing sources to target weights by Pareto order sampling.

A source that is to give more words than it has gives whole copies of all its
documents first. For the rest, every document draws a random number and is
ranked by the odds of that number divided by the odds of its inclusion. Down
this order every document is taken that fits into what is left of the target.
The drawn numbers are hashes of the document's id, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywatch.session import materialize

#: Steps of the rank scale whose words are summed before single documents are ordered.
RANK_STEPS = 4096
#: Share of its target that a source may miss although further documents would fit.
NEAR = 0.001


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and \\t to \\r; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times all words. No target exceeds ``most`` times the
    source's words; the excess goes to the others by weight. Taken in order of
    limit by weight, the sources at their limit come first, so one running sum
    finds them. There is one row for each source, and one task orders them.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limits = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    limits = limits.withColumns({
        "budget": share * F.sum("source_size").over(everything),
        "used": F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit"),
        "open": F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    }).withColumn("level", (F.col("budget") - F.col("used")) / F.col("open"))
    free = F.col("level") * F.col("weight") < F.col("limit")
    level = F.max(F.when(free, F.struct(-F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    target = F.when(free, level * F.col("weight")).otherwise(F.col("limit"))
    return limits.withColumn("target", target).select("source", "source_size", "target")


def _rank(id_col: Column, size: Column, odds: Column, seed: int) -> Column:
    """Odds of the number drawn for a document by its odds of inclusion, on a scale from 0 to 1; null where none are drawn.

    A document of average length has its source's odds of inclusion, one four
    times as long has twice as much, so that many short texts do not crowd out
    the long ones. A document without which the source cannot fill its target is certain, and comes first.
    """
    drawn = (F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    included = F.col("part") / (1 - F.col("part")) * F.sqrt(F.greatest(size, F.lit(1)) / F.col("mean_size")) * odds
    rank = drawn / (1 - drawn) / included
    certain = F.col("source_size") - size < F.col("to_fill")
    return F.when(F.col("part") > 0, F.when(certain, 0.0).otherwise(F.coalesce(rank / (1 + rank), F.lit(1.0))))


def _next_cut(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Go on down each source's order from where ``state(of, rest, rank, id)`` stands, up to the first document that does not fit.

    Documents longer than ``rest``, which were passed over, are left out. The
    result has the new state of every source in which a document was taken.
    """
    place = F.struct(F.col("rank"), F.col("id"))
    left = state.select(F.col("of").alias("at"), "rest", F.struct("rank", "id").alias("from"))
    open_ = ranked.join(left, F.col("of").eqNullSafe(F.col("at"))).where((place > F.col("from")) & (F.col("size") <= F.col("rest"))).drop("at", "from")

    # The step of the rank scale in which the words of the documents reach what is left of the target.
    steps = open_.groupBy("of", "step").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    running = F.sum("words").over(Window.partitionBy("of").orderBy("step"))
    last = steps.withColumn("before", running - F.col("words")).where("before < rest").groupBy("of").agg(
        F.max(F.struct("step", "before")).alias("last")).select(F.col("of").alias("last_of"), "last")
    last = materialize(last, "last")

    # Only the documents of that step are ordered one by one.
    close = open_.join(last, F.col("of").eqNullSafe(F.col("last_of")) & (F.col("step") == F.col("last.step")))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fitting = close.withColumn("used", F.col("last.before") + running).where("used <= rest").groupBy("of").agg(
        F.max(F.struct("rank", "id", "used")).alias("cut"), F.first("rest").alias("rest"))
    # Where the step's first document does not fit already, the cut lies between two steps.
    cuts = last.join(fitting, F.col("of").eqNullSafe(F.col("last_of")), "left").join(
        left.select("at", F.col("rest").alias("had")), F.col("last_of").eqNullSafe(F.col("at")))
    return materialize(cuts.select(
        F.col("last_of").alias("of"), F.col("had").alias("limit"), (F.col("had") - F.coalesce("cut.used", "last.before")).alias("rest"),
        F.coalesce("cut.rank", F.col("last.step") / RANK_STEPS).alias("rank"), F.col("cut.id").alias("id")), "cut")


def source_cuts(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int) -> DataFrame:
    """Return, for each source of ``sizes(id, source, size, odds)``, what decides on its documents.

    These are the number of whole copies of every document and the ``cuts`` of
    the order: one more copy goes to each document that lies before a cut, after
    the cut before it, and is no longer than what was missing then. With one row
    for each source, they can be joined to the documents without moving any text.
    """
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    means = sizes.groupBy(F.col("source").alias("of")).agg(F.greatest(F.avg("size"), F.lit(1.0)).alias("mean_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-12)
    targets = materialize(targets.join(means, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", "target", "mean_size", whole.alias("whole"), F.greatest(ratio - whole, F.lit(0.0)).alias("part"),
        (F.col("target") - whole * F.col("source_size")).alias("to_fill")), "targets")
    ranked = sizes.where("size > 0").join(targets.where("part > 0"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "id", "size", _rank(F.col("id"), F.col("size"), F.col("odds"), seed).alias("rank"))
    ranked = materialize(ranked.withColumn("step", F.floor(F.col("rank") * RANK_STEPS)), "ranked")

    state = targets.where("part > 0").select("of", F.col("to_fill").alias("rest"), F.lit(-1.0).alias("rank"), F.lit(None).cast(sizes.schema["id"].dataType).alias("id"))
    cuts = []
    # Every pass leaves less to fill, and a source is done once hardly anything is missing or no document fits.
    while not state.isEmpty():
        cuts.append(_next_cut(ranked, state))
        near = targets.where("part > 0").select(F.col("of").alias("near_of"), (NEAR * F.col("target")).alias("near"))
        state = cuts[-1].join(near, F.col("of").eqNullSafe(F.col("near_of"))).where("rest > near").select("of", "rest", "rank", "id")
    if not cuts:
        return targets.withColumn("cuts", F.lit(None).cast("array<struct<rank:double,id:bigint,limit:double>>"))
    found = reduce(DataFrame.unionByName, cuts).groupBy(F.col("of").alias("cut_of")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "id", "limit"))).alias("cuts"))
    return materialize(targets.join(found, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of"), "cuts")


def _copies(id_col: Column, size: Column, odds: Column, seed: int) -> Column:
    """Copies of a document that is joined to its source's cuts."""
    place = F.struct(_rank(id_col, size, odds, seed).alias("rank"), id_col.alias("id"))
    # The first cut that the document does not lie behind is the one that decides on it.
    cut = F.get(F.filter("cuts", lambda c: F.struct(c["rank"], c["id"]) >= place), F.lit(0))
    more = F.coalesce((size > 0) & (size <= cut["limit"]), F.lit(False))
    return F.coalesce(F.col("whole") + more.cast("long"), F.lit(0)).cast("long")


def _sizes(documents: DataFrame, id_col: str, text_col: str, source_col: str, odds_col: str | None) -> DataFrame:
    return materialize(documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        (F.col(odds_col).cast("double") if odds_col else F.lit(1.0)).alias("odds")), "sizes")


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                odds_col: str | None = None, seed: int = 11) -> DataFrame:
    """Return ``(id, source, size, source_size, target, copies, taken)`` of every row of ``documents``.

    ``size`` is the document's number of words, ``copies`` how often the mix
    holds it, ``taken`` the words it gives. A source's taken words lie at most
    :data:`NEAR` of its ``target`` below it, or no further document fits. A
    document's odds of inclusion grow with the square root of its length;
    ``odds_col`` names a positive number that multiplies them.

    A null text has no words; a null source is a source of its own. Documents
    without words are never drawn, and a source without any word takes
    none. Rows that repeat an id and a length are drawn together, so they may exceed the target. Other
    columns are ignored; an empty table gives an empty result.
    """
    sizes = _sizes(documents, id_col, text_col, source_col, odds_col)
    cuts = source_cuts(sizes, weights, share, most, seed)
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", _copies(F.col("id"), F.col("size"), F.col("odds"), seed).alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size"))


def repeat_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """Return the rows of ``documents`` as often as the mix holds them, with all their columns.

    Rows without id are drawn together if they have the same length.
    """
    cuts = source_cuts(_sizes(documents, id_col, text_col, source_col, None), weights, share, most, seed)
    rows = documents.select(F.struct("*").alias("row"))
    copies = _copies(F.col("row")[id_col], word_count(F.col("row")[text_col]), F.lit(1.0), seed).cast("int")
    return rows.join(cuts, F.col("row")[source_col].eqNullSafe(F.col("of"))).select(
        "row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
