"""Language identification with interpolated Kneser-Ney character models.

One model for each language gives every character's probability after the
three characters before it. The n-grams of all models lie in one sorted array
of hashes for each length, with a column of log probabilities for each
language. A text gets the language with the lowest cross-entropy per
character. It is rejected when even that is higher than texts of the language
show, by a limit calibrated on labelled texts that the models did not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.llm.batches import bound_batches

ORDER = 4
#: Labelled texts of each language that are counted, about, and the longest text among them.
SAMPLE_TEXTS = 1500
SAMPLE_CHARACTERS = 50_000
#: One labelled text in so many calibrates instead of being counted.
CALIBRATION_PART = 8
#: A text may cost ``MARGIN`` times as much per character as this quantile of the calibration texts.
#: A quantile, so that a few odd texts with a wrong label do not open a language to everything.
QUANTILE = 0.95
MARGIN = 1.4
#: What a text of one character may cost on top, in usual costs; it falls with the square root of the length.
SHORT = 3.0
#: Characters that are scored at once.
BLOCK = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)

UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    """Code points of ``text`` in lower case, every run of non-letters as one space, led and closed by one."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
    blank = codes == 32
    return codes[~(blank & np.concatenate(([False], blank[:-1])))]


def _pieces(text: str) -> Iterator[np.ndarray]:
    for start in range(0, len(text), BLOCK):
        codes = _codes(text[start:start + BLOCK])
        if len(codes) > 1:
            yield codes


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each length up to ``ORDER``: the hash of the n-gram that ends at each position from ``ORDER - 2`` on."""
    one = codes.astype(np.uint64) + np.uint64(1)
    found = [one]
    for _ in range(1, ORDER):
        one = one[1:]
        found.append(found[-1][:-1] * MIX + one)
    start = ORDER - 2
    # The longest n-gram needs one position more; what stands in its first place is never read.
    return [x[start - i:] for i, x in enumerate(found[:-1])] + [np.concatenate(([np.uint64(0)], found[-1]))]


def _gram_hash(gram: str) -> np.uint64:
    with np.errstate(over="ignore"):
        value = np.uint64(ord(gram[0]) + 1)
        for c in gram[1:]:
            value = value * MIX + np.uint64(ord(c) + 1)
    return value


#: Blanks set before a text, so that its first character has a whole context.
_LEAD = np.full(ORDER - 2, 32, np.uint32)


def count_grams(texts: pd.Series) -> dict[str, int]:
    """Count the n-grams of length ``ORDER`` of all texts."""
    totals: dict[str, int] = {}
    for text in texts:
        for codes in _pieces(text):
            codes = np.concatenate((_LEAD, codes))
            _, at, counts = np.unique(_hashes(codes)[-1][1:], return_index=True, return_counts=True)
            for i, n in zip(at.tolist(), counts.tolist()):
                gram = "".join(map(chr, codes[i:i + ORDER]))
                totals[gram] = totals.get(gram, 0) + n
    return totals


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Carry differences in the last character to the leading bits."""
    return (hashes ^ (hashes >> np.uint64(31))) * MIX


@dataclass
class HashTable:
    """A sorted array of hashes, a row of values for each, and where each value of the leading bits begins."""

    hashes: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, probabilities: pd.DataFrame) -> HashTable:
        """Store the logarithms of a table indexed by n-gram."""
        hashes = _spread(np.array([_gram_hash(g) for g in probabilities.index], np.uint64))
        order = np.argsort(hashes)
        hashes = hashes[order]
        bits = max(4, len(hashes).bit_length() + 1)
        starts = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)
        # A last hash that is never looked for spares a check for the end.
        values = np.log(probabilities.to_numpy()[order]).astype(np.float32)
        return cls(np.append(hashes, np.uint64(2**64 - 1)), np.vstack((values, values[-1:])), starts, np.uint64(64 - bits))

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row of each hash and whether it is there; a missing hash gets any row."""
        wanted = _spread(wanted)
        at = np.take(self.starts, (wanted >> self.shift).astype(np.int64))
        here = np.take(self.hashes, at)
        behind = np.flatnonzero(here < wanted)
        while len(behind):
            at[behind] += 1
            here[behind] = self.hashes[at[behind]]
            behind = behind[here[behind] < wanted[behind]]
        return np.take(self.values, at, axis=0), here == wanted


@dataclass
class LanguageModels:
    """The models of all languages: for each n-gram length sorted hashes and a matrix of log probabilities."""

    languages: list[str]
    grams: list[HashTable]
    #: For each length, hashes of contexts and the log weight that each language then gives to the shorter context.
    weights: list[HashTable]
    floor: float
    #: For each language: highest usual cross-entropy of long texts, and what a short text may add.
    limits: np.ndarray | None = None
    slack: np.ndarray | None = None
    sharpness: float = 1.0

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """Fit the models to ``counts(lang, gram, n)``."""
        table = counts.pivot_table(index="gram", columns="lang", values="n", fill_value=0, aggfunc="sum").astype(float)
        tables = [table]
        for _ in range(ORDER - 1):  # below the top, an n-gram counts the different characters seen before it
            tables.append((tables[-1] > 0).groupby(tables[-1].index.str[1:]).sum().astype(float))
        tables.reverse()
        characters = len(tables[0]) + 1
        lower: pd.DataFrame | None = None
        grams, weights = [], []
        for size, seen in enumerate(tables, 1):
            ones, twos = (seen == 1).sum(), (seen == 2).sum()
            discount = (ones / (ones + 2 * twos).replace(0, 1)).clip(0.1, 0.9)
            context = seen.index.str[:-1]
            total, kinds = seen.groupby(context).sum(), (seen > 0).groupby(context).sum()
            weight = (kinds * discount / total.where(total > 0, 1)).where(total > 0, 1.0)
            below = 1 / characters if lower is None else lower.reindex(seen.index.str[1:]).to_numpy()
            own = (seen - discount).clip(lower=0).to_numpy() / np.maximum(total.reindex(context).to_numpy(), 1)
            lower = pd.DataFrame(own + weight.reindex(context).to_numpy() * below, seen.index, seen.columns)
            grams.append(HashTable.of(lower))
            if size > 1:
                weights.append(HashTable.of(weight))
            else:
                floor = float(np.log(weight.to_numpy().min() / characters))
        return cls([str(x) for x in table.columns], grams, weights, floor)

    def _log_probabilities(self, hashes: list[np.ndarray], at: np.ndarray, size: int) -> np.ndarray:
        """Log probability of the characters at positions ``at``, a row for each, by n-grams of ``size`` and shorter."""
        result, found = self.grams[size - 1].look_up(hashes[size - 1][at])
        missing = np.flatnonzero(~found)
        if len(missing) and size == 1:
            result[missing] = self.floor
        elif len(missing):
            at = at[missing]
            # The context of an n-gram is the shorter n-gram that ends one character earlier.
            weight, found = self.weights[size - 2].look_up(hashes[size - 2][at - 1])
            weight[~found] = 0
            result[missing] = weight + self._log_probabilities(hashes, at, size - 1)
        return result

    def cross_entropy(self, text: str | None) -> tuple[np.ndarray, int]:
        """Return each language's cross-entropy per character in nats, and the number of characters (0: no letter)."""
        total, characters = np.zeros(len(self.languages)), 0
        for codes in _pieces(text or ""):
            hashes = _hashes(np.concatenate((_LEAD, codes)))
            at = np.arange(1, len(hashes[0]))
            total -= self._log_probabilities(hashes, at, ORDER).sum(axis=0, dtype=np.float64)
            characters += len(at)
        return total / max(characters, 1), characters

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Return the language, its probability and whether the text is accepted as being in it."""
        if not self.languages:
            return UNKNOWN, 0.0, False
        entropy, characters = self.cross_entropy(text)
        if not characters:
            return UNKNOWN, 0.0, False
        best = int(entropy.argmin())
        odds = np.exp((entropy[best] - entropy) * self.sharpness * np.sqrt(characters))
        fits = self.limits is None or entropy[best] <= self.limits[best] + self.slack[best] / np.sqrt(characters)
        return self.languages[best], float(1 / odds.sum()), bool(fits)

    def calibrate(self, texts: pd.Series, languages: pd.Series) -> None:
        """Set the limits of rejection and the sharpness of the probabilities from labelled texts."""
        scored = [(*self.cross_entropy(t), self.languages.index(lang)) for t, lang in zip(texts, languages) if lang in self.languages]
        scored = [x for x in scored if x[1]]
        everywhere = [e[own] for e, _, own in scored] or [-self.floor]
        self.limits, self.slack = np.empty(len(self.languages)), np.empty(len(self.languages))
        for i in range(len(self.languages)):
            own = [(e[i], n) for e, n, lang in scored if lang == i]
            long = [e for e, n in own if n >= 200] or [e for e, _ in own] or everywhere
            self.limits[i] = MARGIN * np.quantile(long, QUANTILE)
            self.slack[i] = SHORT * np.median(long)
        loss = lambda s: sum(np.log(np.exp((e[own] - e) * s * np.sqrt(n)).sum()) for e, n, own in scored)
        self.sharpness = min((0.5, 1.0, 2.0, 4.0, 8.0), key=loss) if scored else 1.0


def fit_language_models(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                        texts_per_language: int = SAMPLE_TEXTS, max_characters: int = SAMPLE_CHARACTERS) -> LanguageModels:
    """Fit the models to a bounded sample of ``labelled`` rows.

    From each language about ``texts_per_language`` texts of at most
    ``max_characters`` characters are drawn by a hash of their id, so reruns
    agree. Rows without text or language are not used; without any other row
    there is no language, and every text is ``und``. N-grams are counted
    where the texts lie; their number is bounded by the sample's size.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([], [], [], 0.0)
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n)))), F.col("lang"))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where((drawn < share) & (F.length("text") <= max_characters)).withColumn(
        "calibrates", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(CALIBRATION_PART)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, same in batch[~batch["calibrates"]].groupby("lang"):
                grams = count_grams(same["text"])
                yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    counts = sample.mapInPandas(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    models = LanguageModels.fit(counts.toPandas())
    held = sample.where("calibrates").select("id", "text", "lang").toPandas().sort_values("id")
    models.calibrate(held["text"], held["lang"])
    return models


def language_column(spark: SparkSession, models: LanguageModels, text: Column) -> Column:
    """Return a struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for ``text``."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(x) for x in texts], columns=["lang", "score", "accepted"])

    return identify(text)


def identify_languages(texts: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, lang, score, accepted)`` of every row of ``texts``.

    ``lang`` is the best fitting learned language, or ``und`` with score 0 for
    a text that is null or has no letter. ``accepted`` is false for those and
    for texts unlike any learned language. Repeated rows give equal results,
    other columns are ignored, and an empty table gives an empty result.
    """
    found = language_column(texts.sparkSession, models, F.col(text_col))
    return texts.select(F.col(id_col).alias("id"), found.alias("found")).select("id", "found.*")


def keep_known_languages(texts: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """Return the rows of ``texts`` whose text is accepted as being in a learned language, with all their columns."""
    return texts.where(language_column(texts.sparkSession, models, F.col(text_col))["accepted"])
