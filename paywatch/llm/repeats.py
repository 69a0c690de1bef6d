"""Removal of passages that repeat an earlier document word for word.

A passage of ``length`` words holds a whole block of ``(length + 1) // 2``
words, wherever the blocks of its document begin. So the non-overlapping blocks
of every document are the anchors, and every rolling window of that many words
is looked up among them. Hits are extended: all windows of ``length`` words
around a hit, in both documents, are compared by longer digests, and windows
that overlap join up to the longest repeat.

Windows travel packed, many in a row, in buckets by their hash. A passage that
very many documents share does not fill its bucket: a task settles all that its
own documents decide, and passes on only the first and last documents that hold
a window. What it sees often it holds back until its end, so such a passage
costs a few entries for each task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm.batches import bound_batches
from paywatch.session import materialize

#: Windows that one bucket is planned to hold, and characters to a word by which buckets are planned.
BUCKET_WINDOWS = 1 << 21
WORD_CHARACTERS = 6
#: A task may hold back windows that a batch holds this often.
OFTEN = 64
#: Odd factors of the two polynomials over word hashes: one compares windows, the other deals them into buckets.
COMPARE, DEAL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Windows(NamedTuple):
    """Places where windows begin, with the document (by id and text) and the window's two hashes."""

    key: np.ndarray
    deal: np.ndarray
    doc: np.ndarray
    mark: np.ndarray
    place: np.ndarray

    def where(self, chosen: np.ndarray) -> Windows:
        return Windows(*(x[chosen] for x in self))

    def plus(self, other: Windows) -> Windows:
        return Windows(*(np.concatenate(x) for x in zip(self, other)))


def polynomial(words: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """Hash every window of ``length`` word hashes."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        out = out * factor + words[i:i + len(out)]
    return out


def find_windows(docs: np.ndarray, texts: list[str | None], length: int, least: int, hits: list[bytes | None] | None) -> Windows:
    """Return the windows of ``length`` words in all texts of at least ``least`` words.

    With ``hits`` only the windows around the hits of each text are returned.
    """
    data = [x.encode() if x else b"" for x in texts]
    words = [x.split() for x in data]
    sizes = np.array([len(x) for x in words], np.int64)
    total = int(sizes.sum())
    hashes = np.fromiter((h for x in words for h in map(xxhash.xxh64_intdigest, x)), np.uint64, total)
    key, deal = polynomial(hashes, length, COMPARE), polynomial(hashes, length, DEAL)
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)[:len(key)]
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(key)]
    place = np.arange(len(key)) - begins
    chosen = (place + length <= sizes[owner]) & (sizes[owner] >= least)
    if hits is not None:
        near = np.zeros(total, bool)
        for begin, size, hit in zip(np.cumsum(sizes) - sizes, sizes, hits):
            near[begin:begin + size] = spread(places_of(hit, size), length - (length + 1) // 2, 0)
        chosen &= near[:len(key)]
    marks = np.array([zlib.crc32(x) for x in data], np.uint32)
    return Windows(key, deal, docs[owner], marks[owner], place.astype(np.uint32)).where(chosen)


def places_of(bits: bytes | None, size: int) -> np.ndarray:
    """Unpack the places marked in ``bits`` to one boolean for each of ``size`` words."""
    return np.unpackbits(np.frombuffer(bits or b"", np.uint8), count=size).astype(bool)


def spread(marked: np.ndarray, before: int, after: int) -> np.ndarray:
    """Mark also the ``before`` places before and the ``after`` places after every marked one."""
    change = np.zeros(len(marked) + 1, np.int64)
    at = np.flatnonzero(marked)
    np.add.at(change, np.maximum(at - before, 0), 1)
    np.add.at(change, np.minimum(at + after + 1, len(marked)), -1)
    return np.cumsum(change[:-1]) > 0


def first_block(docs: np.ndarray, step: int) -> np.ndarray:
    """Return how far each document's blocks are moved against the others'.

    So a passage that stands at the same place in many documents, as headers
    and copies do, is an anchor in some of them at each of its words.
    """
    return (docs.view(np.uint64) * COMPARE >> np.uint64(40)) % np.uint64(step)


def settle(windows: Windows, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare windows of equal key; return three masks: hits, windows that others need, and those to hold back.

    Anchors are every ``step``-th window of a document. A hit is a window with an
    anchor in an earlier document, or an anchor with a window in a later one;
    where every window is an anchor, only the first kind counts. Whatever other
    tasks hold, the windows up to the first anchor's document and those of the
    last document tell all that these windows can tell. Few of many are held back.
    """
    if not len(windows.key):
        return (np.zeros(0, bool),) * 3
    order = np.argsort(windows.key, kind="stable")
    keys, docs = windows.key[order], windows.doc[order]
    anchor = (windows.place[order] + first_block(docs, step)) % np.uint64(step) == 0
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.append(starts, len(keys)))
    first = np.repeat(np.minimum.reduceat(np.where(anchor, docs, np.iinfo(np.int64).max), starts), counts)
    last = np.repeat(np.maximum.reduceat(docs, starts), counts)
    hits = docs > first
    if step > 1:
        hits |= anchor & (docs < last)
    needed = (docs <= first) | (docs == last)
    held = needed & np.repeat((counts >= OFTEN) & (4 * np.add.reduceat(needed, starts, dtype=np.int64) <= counts), counts)
    masks = np.empty((3, len(keys)), bool)
    masks[:, order] = hits, needed, held
    return masks[0], masks[1], masks[2]


PACKED = "bucket long, keys binary, docs binary, marks binary, places binary"


def _pack(windows: Windows, bucket: np.ndarray, key_type: type | None = None) -> pd.DataFrame:
    """Return one row of :data:`PACKED` for each bucket that occurs."""
    order = np.argsort(bucket, kind="stable")
    windows, bucket = windows.where(order), bucket[order]
    cuts = np.append(np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))), len(bucket)) if len(bucket) else np.zeros(1, np.int64)
    # The two halves of the places are kept apart, as the upper one hardly changes and compresses well.
    halves = np.ascontiguousarray(windows.place.view(np.uint16).reshape(-1, 2).T)
    keys = None if key_type is None else windows.key.astype(key_type)
    return pd.DataFrame([(int(bucket[a]), None if keys is None else keys[a:b].tobytes(), windows.doc[a:b].tobytes(), windows.mark[a:b].tobytes(),
                          halves[:, a:b].tobytes()) for a, b in zip(cuts, cuts[1:])], columns=["bucket", "keys", "docs", "marks", "places"])


def _unpack(rows: pd.DataFrame, key_type: type | None = None) -> Windows:
    column = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
    places = [np.frombuffer(x, np.uint16).reshape(2, -1).T.reshape(-1).view(np.uint32) for x in rows["places"]]
    docs = column("docs", np.int64)
    keys = np.empty(len(docs), np.uint64) if key_type is None else column("keys", key_type)
    return Windows(keys, keys, docs, column("marks", np.uint32), np.concatenate([np.empty(0, np.uint32), *places]))


def _mark_hits(rows: pd.DataFrame) -> pd.DataFrame:
    """Return ``(doc, mark, hits)`` for each document in ``rows``, with one bit for each word up to the last hit."""
    hits = _unpack(rows)
    order = np.lexsort((hits.place, hits.mark, hits.doc))
    docs, marks, places = hits.doc[order], hits.mark[order], hits.place[order]
    starts = np.flatnonzero(np.concatenate(([True], (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1]))))

    def bits(found: np.ndarray) -> bytes:
        marked = np.zeros(int(found[-1]) + 1, bool)
        marked[found] = True
        return np.packbits(marked).tobytes()
    return pd.DataFrame({"doc": docs[starts], "mark": marks[starts].astype(np.int64),
                         "hits": [bits(places[a:b]) for a, b in zip(starts, np.append(starts[1:], len(docs)))]})


def shared_windows(texts: DataFrame, length: int, step: int, least: int, buckets: int, key_type: type) -> DataFrame:
    """Return ``(doc, mark, hits)``: for each text of ``texts(doc, text[, hits])`` the windows that are hits, one bit a word.

    See :func:`settle` for what a hit is. With a column ``hits`` only windows
    around those are compared.
    """
    narrowed = "hits" in texts.columns

    def by_document(hits: Windows) -> pd.DataFrame:
        return _pack(hits, first_block(hits.doc, buckets))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Windows | None = None
        for batch in batches:
            windows = find_windows(batch["doc"].to_numpy(np.int64), list(batch["text"]), length, least,
                                   list(batch["hits"]) if narrowed else None)
            windows = windows.plus(held) if held else windows
            hits, needed, back = settle(windows, step)
            held, sent = windows.where(back), windows.where(needed & ~back)
            yield _pack(sent, sent.deal % np.uint64(buckets), key_type)
            yield by_document(windows.where(hits))
        if held:
            yield _pack(held, held.deal % np.uint64(buckets), key_type)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["keys"].isna()
        windows = _unpack(rows[~settled], key_type)
        # What a task has settled is dealt by document already.
        return pd.concat([rows[settled], by_document(windows.where(settle(windows, step)[0]))])

    found = texts.mapInPandas(deal, PACKED).groupBy("bucket").applyInPandas(compare, PACKED)
    return found.groupBy("bucket").applyInPandas(_mark_hits, "doc long, mark long, hits binary")


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Return ``(id, n_words, n_removed, kept)`` of every row of ``documents``.

    Words are runs of characters other than space and \\t to \\r. A word goes
    if it lies in ``length`` words in a row that also stand, in this order, in a document with a
    smaller id. ``kept`` holds the words that stay, joined by one space.
    What repeats is judged on the texts as they come, not on what is left of them.

    ``id_col`` holds integers. A null text has no words. Rows without id are
    neither searched nor changed, and rows that share an id do not take words
    from one another. Other columns are ignored; an empty table gives an empty result.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    searched = texts.where("doc is not null and text is not null").withColumn("mark", F.coalesce(F.crc32("text"), F.lit(0)))
    characters = searched.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1
    while buckets * BUCKET_WINDOWS * WORD_CHARACTERS < characters:
        buckets *= 2

    def with_hits(hits: DataFrame, how: str) -> DataFrame:
        # Both joins deal the same texts by the same keys, so Spark moves the texts once.
        return searched.join(hits, ["doc", "mark"], how).select("doc", "text", "hits")

    block = (length + 1) // 2
    anchored = materialize(shared_windows(searched.select("doc", "text"), block, block, length, buckets, np.uint32), "anchored")
    repeated = shared_windows(with_hits(anchored, "inner"), length, 1, length, buckets, np.uint64)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        rows = []
        for text, hit in zip(texts, hits):
            words = text.encode().split() if text else []
            stays = words
            if hit:
                gone = spread(places_of(hit, len(words)), 0, length - 1)
                stays = [words[i] for i in np.flatnonzero(~gone)]
            rows.append((len(words), len(words) - len(stays), b" ".join(stays).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    others = texts.where("doc is null or text is null").withColumn("hits", F.lit(None).cast("binary"))
    cuts = with_hits(repeated, "left").unionByName(others).select("doc", cut("text", "hits").alias("cut"))
    return cuts.select(F.col("doc").alias("id"), "cut.*")
