"""Near-duplicate vectors by cross-polytope hashing with multiprobe buckets.

Every distinct vector is rotated pseudo-randomly with fast Hadamard transforms;
the axis it then lies closest to is its hash. A few such hashes make a bucket,
and several tables of buckets are used. A vector also enters the buckets it
only just missed. Vectors that share a bucket are compared by exact cosine.

The number of hashes grows with the logarithm of the number of vectors, so that
vectors that only meet by chance stay few for each vector, however many there
are. More tables then make up for the pairs that finer buckets part.

Buckets are first formed from ids alone. A vector is only sent to buckets that
it shares, and of buckets with the same members only one is compared.

Buckets are compared in blocks: a bucket with more vectors than a block holds
is cut into chunks, and every pair of chunks is a task's work of its own. No
pair leaves a block: a pair counts once, in the smallest bucket that both
vectors are in, and only sums per vector and links that keep a block's groups
connected are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from math import ceil, log, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.components import connected_components
from paywatch.session import materialize

#: Buckets that a vector enters in each table.
PROBES = 4
#: Buckets of a table for each entry of the largest label.
SPARE = 8
#: Hashes of a bucket and tables, at most. Vectors of few dimensions cannot be told apart further; blocks bound their buckets.
MOST_HASHES, MOST_TABLES = 6, 24
#: Share of pairs exactly at the lowest cosine that are to be found; closer pairs are found more often.
RECALL = 0.98
#: Vectors of one bucket that are held together at most, on average.
BLOCK = 1024
#: Pairs whose buckets are compared at once.
PAIR_BLOCK = 1 << 16

FOUND = "id long, links long, low long"


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    size, step = vectors.shape[1], 1
    while step < size:
        halves = vectors.reshape(-1, size // (2 * step), 2, step)
        vectors = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), axis=2)
        vectors = vectors.reshape(-1, size)
        step *= 2
    return vectors / np.sqrt(size)


def bucket_keys(vectors: np.ndarray, hashes: int = 2, tables: int = 4, probes: int = PROBES, seed: int = 7) -> np.ndarray:
    """Return the buckets of each row, ``probes`` for each table at most, first the one that fits best."""
    rows, size = vectors.shape
    padded = np.zeros((rows, _padded(size)))
    padded[:, :size] = vectors
    signs, at, width = np.random.default_rng(seed), np.arange(rows), 2 * padded.shape[1]
    # Which hashes take the second nearest axis instead of the nearest.
    choices = np.array(list(product((0, 1), repeat=hashes)))
    keys = []
    for table in range(tables):
        axes, losses = np.empty((rows, hashes, 2), np.int64), np.empty((rows, hashes))
        for i in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * signs.choice((-1.0, 1.0), padded.shape[1]))
            length, reached = np.abs(turned), []
            for rank in range(2):
                nearest = length.argmax(axis=1)
                axes[:, i, rank] = 2 * nearest + (turned[at, nearest] < 0)
                reached.append(length[at, nearest])
                length[at, nearest] = -1
            losses[:, i] = reached[0] - reached[1]
        best = np.argsort(losses @ choices.T, axis=1, kind="stable")[:, :probes]
        found = np.full(best.shape, table, np.int64)
        for i in range(hashes):
            found = found * width + np.take_along_axis(axes[:, i], choices[best, i], axis=1)
        keys.append(found)
    return np.concatenate(keys, axis=1)


def _padded(size: int) -> int:
    return max(2, 1 << (size - 1).bit_length())


@cache
def plan_tables(size: int, vectors: int, min_cosine: float, probes: int = PROBES, recall: float = RECALL) -> tuple[int, int]:
    """Return the hashes of a bucket and the number of tables for so many ``vectors`` of ``size`` dimensions.

    How often two vectors at ``min_cosine`` share a bucket of a table is
    measured on random pairs; the tables are as many as ``recall`` then takes.
    """
    width = 2 * _padded(size)
    wanted = ceil(log(max(2, SPARE * probes * vectors)) / log(width))
    dice = np.random.default_rng(11)
    one, other = dice.normal(size=(2, max(50, min(2000, (1 << 20) // size)), size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    near = min_cosine * one + np.sqrt(max(0.0, 1 - min_cosine**2)) * other
    for hashes in range(max(1, min(wanted, MOST_HASHES, 57 // int(log2(width)))), 0, -1):
        a, b = (bucket_keys(x, hashes, 1, probes) for x in (one, near))
        shared = (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean()
        tables = ceil(log(1 - recall) / log(1 - min(max(shared, 0.001), 0.999)))
        if tables <= MOST_TABLES:
            break
    return hashes, tables


def _comparable(embedding: Column) -> Column:
    """True for vectors that have a cosine: no null or non-finite component, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", embedding_col: str = "embedding",
                    label_col: str = "label", min_cosine: float = 0.93, recall: float = RECALL, probes: int = PROBES,
                    block: int = BLOCK) -> DataFrame:
    """Return ``(id, n_links, component_id)`` of every row of ``vectors``.

    Vectors are linked when their labels are equal and not null and their
    cosine, in double precision, is at least ``min_cosine``. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest id
    reachable. The search is approximate: it never links a pair below the
    limit, and finds at least about ``recall`` of those above it.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and always linked. Ids are expected to be unique and not
    null. Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(embedding_col).cast("array<double>").alias("embedding"),
                          F.col(label_col).alias("label"))
    usable = rows.where(F.col("label").isNotNull() & _comparable(F.col("embedding")))
    distinct = usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    distinct = materialize(distinct.withColumn("size", F.size("embedding")), "vectors")
    # One row for each power of two that a vector's length is padded to.
    largest = distinct.groupBy("label", "size").count().groupBy(F.length(F.bin(2 * F.col("size") - 1)).alias("bits")).agg(F.max("count").alias("n"))
    padded = {1 << (r["bits"] - 1): r["n"] for r in largest.collect()}
    plans = {size: plan_tables(size, n, min_cosine, probes, recall) for size, n in padded.items()}

    @F.pandas_udf("array<long>")
    def keys(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), dtype=object)
        for size, same in embedding.groupby(embedding.map(len)):
            matrix = _unit(np.array(same.tolist(), np.float64))
            hashes, tables = plans[1 << (size - 1).bit_length()]
            for i, found in zip(same.index, bucket_keys(matrix, hashes, tables, probes)):
                out[i] = found
        return out

    bucket = ["label", "size", "key"]
    entries = materialize(distinct.select("id", "label", "size", F.explode(keys("embedding")).alias("key")), "entries")
    members = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"members{i}") for i in range(2)]
    shared = entries.groupBy(*bucket).agg(F.count("*").alias("n"), *members).where("n > 1")
    shared = shared.groupBy("label", "size", "n", "members0", "members1").agg(F.min("key").alias("key"))
    shared = materialize(shared.select(*bucket, F.ceil(F.col("n") / block).cast("int").alias("chunks")), "buckets")
    visits = entries.join(shared, bucket).groupBy("id").agg(F.collect_list(F.struct("key", "chunks")).alias("visits"))
    work = distinct.join(visits, "id").withColumn("keys", F.col("visits.key")).withColumn("visit", F.explode("visits"))
    chunks = F.col("visit.chunks")
    work = work.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
    work = work.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    work = work.select(F.col("label").cast("string").alias("label"), "size", "visit.key",
                       F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"), "chunk",
                       "id", "copies", "embedding", "keys")
    run = ["label", "size", "key", "first", "second"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _runs(batches, run):
            yield _block_links(part, min_cosine)

    found = materialize(work.repartition(*run).sortWithinPartitions(*run).mapInPandas(compare, FOUND), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    groups = distinct.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        F.col("label").alias("same_label"), F.col("embedding").alias("same"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    groups = materialize(groups, "groups")
    return rows.join(groups, (rows["label"] == groups["same_label"]) & (rows["embedding"] == groups["same"]), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _runs(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches into the runs of rows that are equal in ``by``."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        columns = [batch[c].to_numpy() for c in by]
        starts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        edges = [0, *starts.tolist(), len(batch)]
        if rest and any(rest[-1][c].iloc[-1] != batch[c].iloc[0] for c in by):
            yield pd.concat(rest)
            rest = []
        for start, end in zip(edges[:-1], edges[1:]):
            part = batch.iloc[start:end]
            if end < len(batch):
                yield pd.concat([*rest, part]) if rest else part
                rest = []
            else:
                rest.append(part)
    if rest:
        yield pd.concat(rest)


def _block_links(part: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Compare the vectors of one chunk, or of one chunk with those of another."""
    ids, copies = part["id"].to_numpy(), part["copies"].to_numpy()
    keys, key = _filled(part["keys"].tolist()), part["key"].iloc[0]
    unit = _unit(np.array(part["embedding"].tolist(), np.float64))
    if part["first"].iloc[0] == part["second"].iloc[0]:
        left, right = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
    else:
        one = part["chunk"].to_numpy() == part["first"].iloc[0]
        a, b = np.flatnonzero(one), np.flatnonzero(~one)
        i, j = np.nonzero(unit[a] @ unit[b].T >= min_cosine)
        left, right = a[i], b[j]
    links = np.zeros(len(ids), np.int64)
    for start in range(0, len(left), PAIR_BLOCK):
        x, y = left[start:start + PAIR_BLOCK], right[start:start + PAIR_BLOCK]
        earlier = np.zeros(len(x), bool)
        for k in range(keys.shape[1]):
            own = keys[x, k]
            earlier |= (own >= 0) & (own < key) & (keys[y] == own[:, None]).any(axis=1)
        x, y = x[~earlier], y[~earlier]
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
    low = _lowest_reachable(ids, left, right)
    kept = (links > 0) | (low < ids)
    return pd.DataFrame({"id": ids[kept], "links": links[kept], "low": low[kept]})


def _filled(lists: list[np.ndarray]) -> np.ndarray:
    """Return lists of keys as the rows of a matrix, filled up with -1."""
    lengths = np.array([len(x) for x in lists])
    matrix = np.full((len(lists), lengths.max()), -1, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.concatenate(lists)
    return matrix


def _lowest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, left, before[right])
        np.minimum.at(low, right, before[left])
        if (low == before).all():
            return low
