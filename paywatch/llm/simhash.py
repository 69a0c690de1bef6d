"""SimHash near-duplicates of texts, found through Golay-code keys.

A 64-bit fingerprint is cut into three segments. Two fingerprints that differ
in at most two bits have a segment without a difference followed (cyclically)
by a segment with at most one. The first is compared exactly. The second is
decoded with the perfect binary Golay code of length 23: every segment lies
within three bits of one codeword, and a segment one bit away lies within four
bits of that same codeword. So one side of the join carries its nearest
codeword, the other side every codeword within four bits (one or six), and
no link is missed. The join verifies the bit distance itself.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.batches import bound_batches
from paywatch.llm.components import connected_components
from paywatch.session import materialize

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011
#: First bit and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 2
#: Shingle hashes whose bits are unpacked at once.
HASH_BLOCK = 1 << 18


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """Return the unsigned 64-bit SimHash of ``text`` over shingles of ``words`` words.

    Words are runs of characters other than space and \\t to \\r, with A-Z in
    lower case. Repeated shingles count each time. A text with fewer words has
    one shingle, its whole sequence; a text without words (or null) has
    fingerprint 0.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    count = max(1, len(found) - words + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), seed) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, HASH_BLOCK):
        block = hashes[start:start + HASH_BLOCK].astype("<u8")
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, id_col: str, text_col: str, words: int = 3) -> DataFrame:
    """Return ``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer."""
    bound_batches(texts.sparkSession)

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, words) for x in text], np.uint64).view(np.int64))

    return texts.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fingerprint"))


@cache
def error_patterns() -> np.ndarray:
    """By syndrome: the error patterns of at most four bits, fewest bits first, padded with the first."""
    shifts = [1 << i for i in range(23)]
    syndromes = [int(x) for x in _remainder(np.array(shifts, np.int64))]
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for bits in range(5):
        for chosen in combinations(range(23), bits):
            pattern = syndrome = 0
            for i in chosen:
                pattern |= shifts[i]
                syndrome ^= syndromes[i]
            found[syndrome].append(pattern)
    return np.array([x + x[:1] * (6 - len(x)) for x in found], np.int64)


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit polynomial divided by the generator."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where((rest >> bit) & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


def segment_keys(prints: np.ndarray) -> np.ndarray:
    """Return the join keys of each fingerprint, shaped (fingerprints, 3, 6).

    The first of each six is the key of the nearest codeword; keys repeat where
    only one codeword lies within four bits.
    """
    unsigned = prints.view(np.uint64)
    parts = [((unsigned >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = np.empty((len(prints), 3, 6), np.int64)
    for k in range(3):
        exact, fuzzy = parts[k], parts[(k + 1) % 3]
        codewords = fuzzy[:, None] ^ error_patterns()[_remainder(fuzzy)]
        keys[:, k] = (np.int64(k) << 34) | (exact[:, None] << 12) | (codewords >> 11)
    return keys


def _keys(prints: str, nearest: bool) -> Column:
    """Join keys of a fingerprint column: of the nearest codewords only, or of all within four bits."""

    @F.pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        found = segment_keys(values.to_numpy(np.int64))
        return pd.Series(list(found[:, :, 0]) if nearest else [np.unique(x) for x in found], dtype=object)

    return keys(F.col(prints))


def fingerprint_links(distinct: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Return ``(a, b)``: the ids of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``distinct`` has one row ``(fingerprint, id)`` for each fingerprint. A
    fingerprint has at most 2,080 others within two bits, so the result grows
    with the number of fingerprints, however many texts share them.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}: the keys guarantee no more")
    left = distinct.select(F.col("id").alias("a"), F.col("fingerprint").alias("x"),
                           F.explode(_keys("fingerprint", nearest=True)).alias("key"))
    right = distinct.select(F.col("id").alias("b"), F.col("fingerprint").alias("y"),
                            F.explode(_keys("fingerprint", nearest=False)).alias("key"))
    near = (F.col("x") < F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits)
    return left.join(right, (left["key"] == right["key"]) & near).select("a", "b")


def simhash_groups(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                   max_bits: int = MOST_BITS) -> DataFrame:
    """Return ``(id, fingerprint, component_id)`` of every row of ``texts``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the row's own id
    included. Repeated rows give the same result each; where rows with one id
    have different texts, that id may join the groups of those texts. A null
    text counts as empty. A null id names no group: its component is the smallest id linked
    to its text, or null. Other columns are ignored; an empty table gives an
    empty result.
    """
    prints = materialize(fingerprints(texts, id_col, text_col, words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    components = connected_components(fingerprint_links(distinct.where("id is not null"), max_bits))
    groups = distinct.join(components, distinct["id"] == components["node"], "left").select(
        F.col("fingerprint").alias("shared"), F.coalesce("component", "id").alias("component_id"))
    groups = materialize(groups, "groups")
    return prints.join(groups, prints["fingerprint"] == groups["shared"], "left").select(
        "id", "fingerprint", "component_id")


def drop_near_duplicates(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                         max_bits: int = MOST_BITS) -> DataFrame:
    """Return ``texts`` with one row of each group: the one with the smallest id.

    All columns stay as they are. Rows are told apart by a key of their own, so
    of rows that repeat an id or have none, one stays as well; a row without id
    stays only where its whole group has none.
    """
    # Written once, so that every later read finds the same key at the same row.
    rows = materialize(texts.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "rows")
    groups = simhash_groups(rows.select("row_key", F.col("row")[text_col].alias("text")), "row_key", "text", words, max_bits)
    shared = groups.where("id <> component_id").select("component_id").distinct()
    members = groups.join(shared, "component_id", "left_semi").select("component_id", F.col("id").alias("member"))
    doc_id = F.col("row")[id_col]
    members = materialize(members.join(rows.select("row_key", doc_id.isNull().alias("no_id"), doc_id.alias("doc")),
                                       F.col("member") == F.col("row_key")).drop("row_key"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("no_id", "doc", "member"))["member"].alias("kept"))
    copies = materialize(members.join(first, "component_id").where("member <> kept").select("member"), "copies")
    return rows.join(copies, rows["row_key"] == copies["member"], "left_anti").select("row.*")
