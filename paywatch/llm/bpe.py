"""Byte-pair encoding and decoding with a public vocabulary file.

A text is normalised and cut into pre-tokens as the vocabulary's file asks.
Each pre-token's symbols form a doubly linked list. A priority queue holds the
rank of every neighbouring pair; the best pair is merged, its new neighbours
are queued, and entries whose symbols have changed since are skipped. Decoding
looks up the vocabulary strings and joins them.

Supported are files in the ``tokenizers`` JSON format with a BPE model over
bytes, an end-of-word suffix and no decoder of their own.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.llm.batches import bound_batches

#: Bytes of words and their encodings that a worker remembers. It keeps them while it does other work, and an executor
#: has several workers. When half is full, the words of the half before that have not come again are forgotten.
REMEMBERED = 64 << 20
#: Bytes that a remembered word takes besides its letters and ids: two objects and a place in the dictionary.
ENTRY = 190

#: Characters at which Python splits words although vocabularies do not count them as white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairEncoding:
    """Encode texts to vocabulary ids and back."""

    def __init__(self, definition: str):
        """``definition`` is the content of the vocabulary file."""
        spec = json.loads(definition)
        model = spec["model"]
        steps = [x.get("type") for x in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or spec["decoder"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("unsupported vocabulary file")
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        names = {i: s for s, i in [*self.ids.items(), *self.added.items()]}
        self.strings = np.array([names.get(i, "") for i in range(max(names) + 1)], dtype=object)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.ids[a + b] for a, b in merges]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pretokens = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.characters = _byte_characters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered = 0

    def encode(self, text: str | None) -> np.ndarray:
        """Return the ids of ``text``; none for null or empty text."""
        if not text:
            return np.empty(0, np.int32)
        if self.specials and any(s in text for s in self.added):
            parts = self.specials.split(text)
            return np.concatenate([np.array([self.added[p]], np.int32) if i % 2 else self._encode_plain(p) for i, p in enumerate(parts)])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> np.ndarray:
        # Each character is put in lower case by itself, so a final sigma is a plain one.
        text = (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()
        # No pre-token holds white space, so what stands between it is encoded once and remembered.
        words = self.pretokens.findall(text) if any(c in text for c in _SEPARATORS) else text.split()
        if self.remembered > REMEMBERED // 2:
            self.older, self.known, self.remembered = self.known, {}, 0
        known, older = self.known, self.older
        for word in set(words).difference(known):
            ids = known[word] = older.get(word) or self._encode_word(word)
            self.remembered += ENTRY + len(word) + len(ids)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def _encode_word(self, word: str) -> bytes:
        """Return the ids of a word as packed 32-bit integers."""
        if word.isalpha():
            return array("i", self._merge(word)).tobytes()
        return b"".join(self.known.get(part) or self.older.get(part) or self._remember(part) for part in self.pretokens.findall(word))

    def _remember(self, part: str) -> bytes:
        """Encode and remember a pre-token, which may stand beside other signs in other words."""
        ids = self.known[part] = array("i", self._merge(part)).tobytes()
        self.remembered += ENTRY + len(part) + len(ids)
        return ids

    def _merge(self, word: str) -> list[int]:
        """Merge the symbols of one pre-token, the pair of lowest rank and then the leftmost first."""
        symbols = list(word) if word.isascii() and word.isalpha() else [self.characters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        ids = [self.ids[s] for s in symbols]
        end, ranks, merged = len(ids), self.ranks, self.merged
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        ids.append(-1)
        # An entry is the rank of a pair and the place of its first symbol in one number.
        queue = [ranks[pair] * end + i for i, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), end)
            j = after[i]
            if ranks.get((ids[i], ids[j])) != rank:
                continue  # stale: one of the two symbols has been merged since
            new = ids[i] = merged[rank]
            ids[j] = -1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                rank = ranks.get((new, ids[k]))
                if rank is not None:
                    heappush(queue, rank * end + i)
            h = before[i]
            if h >= 0:
                rank = ranks.get((ids[h], new))
                if rank is not None:
                    heappush(queue, rank * end + h)
        return [i for i in ids if i >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """Return the vocabulary strings of ``ids``, special ones included, joined by spaces."""
        return " ".join(self.strings[ids])


_loaded: dict[str, BytePairEncoding] = {}


def _load(name: str, definition: Broadcast) -> BytePairEncoding:
    """Return this worker's encoder, which keeps what it remembers from task to task.

    A worker has one encoder: that of another vocabulary takes its place.
    """
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = BytePairEncoding(definition.value)
    return _loaded[name]


class Tokenizer:
    """Column functions that encode and decode with one vocabulary file.

    The file is read once where the session runs and sent to the tasks, whose
    machines need no copy. Its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        bound_batches(spark)
        self._name = hashlib.sha256(definition.encode()).hexdigest()

    def encode(self, text: Column) -> Column:
        """Ids of a text as ``array<int>``; empty for null or empty text."""
        name, definition = self._name, self._definition

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            bpe = _load(name, definition)
            return pd.Series([bpe.encode(x) for x in texts], dtype=object)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Text of an array of ids; empty for null or an empty array."""
        name, definition = self._name, self._definition

        @F.pandas_udf("string")
        def decode(arrays: pd.Series) -> pd.Series:
            bpe = _load(name, definition)
            return pd.Series([bpe.decode(x) if x is not None and len(x) else "" for x in arrays], dtype=object)

        return decode(ids)


def tokenise(texts: DataFrame, tokenizer: Tokenizer, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Return ``texts`` with the ids of ``text_col`` in ``ids_col``.

    All rows and other columns stay; a column already named ``ids_col`` is
    replaced. Null and empty texts have no ids; an empty table stays empty.
    """
    return texts.withColumn(ids_col, tokenizer.encode(F.col(text_col)))
