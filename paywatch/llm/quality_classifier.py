"""Quality scores from random Fourier features of document statistics.

A text is described by a few statistics. Random cosines of them approximate a
Gaussian kernel, so that a ridge regression on the cosines is a kernel
regression. Its normal equations are sums over the labelled rows: every
partition adds up its own, and only these sums are brought together. Isotonic
regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.batches import bound_batches
from paywatch.session import materialize

COSINES = 192
RIDGE = 1e-3
#: Width of the Gaussian kernel, in standard deviations of the statistics.
WIDTH = 4.0
#: Labelled rows used for fitting, about, and the share of them that calibrates.
SAMPLE_ROWS = 200_000
CALIBRATION_ROWS = 20_000
#: Partitions of the sample, each of which adds one sum to the normal equations.
SUMS = 16

STATISTICS = ["words", "word_length", "word_spread", "vocabulary", "top_word", "lines", "repeated_lines", "repeated_triples",
              "capitals", "digits", "symbols", "exclamations", "stops", "other_marks"]

_CLASSES = {"capitals": range(65, 91), "digits": range(48, 58), "symbols": b"#*$%&|<>=+~^\\{}[]@_/", "exclamations": b"!?",
            "stops": b".,;:", "other_marks": b"\"'()-`"}


def statistics(text: str | None) -> list[float]:
    """Return the statistics of a whole text; those of a null, empty or blank text are all zero."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    occurrences = Counter(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [x for x in data.split(b"\n") if x.strip()]
    triples = len(words) - 2
    repeated = 1 - len(set(zip(words, words[1:], words[2:]))) / triples if triples > 0 else 0.0
    size = int(lengths.sum())
    top = max(occurrences.values()) / len(words)
    return [np.log1p(len(words)), np.log(lengths.mean()), np.log1p(lengths.std()),
            np.log(len(occurrences)) / np.log(len(words)) if len(words) > 1 else 1.0, top,
            np.log1p(len(lines)), 1 - len(set(lines)) / len(lines), repeated,
            *(np.sqrt(counts[list(which)].sum() / size) for which in _CLASSES.values())]


def text_statistics(text: Column) -> Column:
    """Return the statistics of a text column as an array."""

    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(x) for x in texts], dtype=object)

    return describe(text)


@dataclass
class QualityModel:
    """A random Fourier map, ridge weights and an isotonic calibration."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    @classmethod
    def blank(cls, centre: np.ndarray, scale: np.ndarray, cosines: int = COSINES, seed: int = 3) -> QualityModel:
        """A model with the kernel's random map drawn and no weights yet."""
        dice = np.random.default_rng(seed)
        return cls(centre, np.where(scale > 1e-9, scale, 1.0), dice.normal(size=(len(centre), cosines)) / WIDTH,
                   dice.uniform(0, 2 * np.pi, cosines), np.zeros(cosines + 1), np.zeros(1), np.full(1, 0.5))

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random cosines of the statistics, and a constant."""
        turned = np.cos((rows - self.centre) / self.scale @ self.directions + self.phases)
        return np.hstack((turned * np.sqrt(2 / len(self.phases)), np.ones((len(rows), 1))))

    def sums(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """One block of the normal equations, the right-hand side as the last row."""
        features = self.features(rows)
        return np.vstack((features.T @ features, features.T @ labels))

    def solve(self, sums: np.ndarray) -> None:
        """Set the ridge weights from the summed normal equations."""
        count = max(sums[-2, -1], 1.0)
        self.weights = np.linalg.solve(sums[:-1] / count + RIDGE * np.eye(len(sums) - 1), sums[-1] / count)

    def calibrate(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Fit the isotonic calibration."""
        if len(rows):
            self.raw, self.calibrated = isotonic(self.features(rows) @ self.weights, labels)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of statistics."""
        return np.interp(self.features(rows) @ self.weights, self.raw, self.calibrated)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: return each pool's mean score and its share of label 1, both rising.

    Every pool's share is smoothed by one row of either label, spread over the
    pool's neighbours' order, so that no score is exactly 0 or 1.
    """
    pools: list[list[float]] = []
    for i in np.argsort(scores, kind="stable"):
        pools.append([1.0, float(labels[i]), float(scores[i])])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    count, ones, total = np.array(pools).T
    return total / count, np.maximum.accumulate((ones + 0.5) / (count + 1)).clip(0, 1)


def fit_quality_model(labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "quality", id_col: str = "id",
                      sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model to about ``sample_rows`` rows of ``labelled``, drawn by a hash of their id.

    Rows with a null label are not used. Without any labelled row every score is 0.5.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(statistics_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(statistics_col).alias("x"), F.col(label_col).cast("double").alias("y"))
    moments = [f(F.col("x")[i]) for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)]
    count, *found = rows.agg(F.count("*"), *moments).first()
    if not count:
        return QualityModel.blank(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = QualityModel.blank(np.array(found[::2], float), np.array(found[1::2], float))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(drawn < min(1.0, sample_rows / count)).withColumn("part", part)
    calibrates = min(0.2, CALIBRATION_ROWS / min(count, sample_rows))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((COSINES + 2, COSINES + 1))
        for batch in batches:
            if len(batch):
                total += model.sums(np.array(batch["x"].tolist()), batch["y"].to_numpy())
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = sample.where(F.col("part") >= calibrates).select("x", "y").repartition(SUMS).mapInPandas(add_up, "sums binary")
    model.solve(sum(np.frombuffer(r["sums"]).reshape(COSINES + 2, COSINES + 1) for r in parts.collect()))
    held = sample.where(F.col("part") < calibrates).select("id", "x", "y").toPandas().sort_values("id")
    if held.empty:
        held = sample.select("id", "x", "y").limit(CALIBRATION_ROWS).toPandas().sort_values("id")
    model.calibrate(np.array(held["x"].tolist()), held["y"].to_numpy())
    return model


def quality_score(model: QualityModel, statistics_of: Column) -> Column:
    """Return the probability of label 1 for a column of statistics."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(rows.tolist()).reshape(len(rows), len(STATISTICS))))

    return score(statistics_of)


def score_quality(texts: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return ``(id, score)`` of every row of ``texts``, learnt from ``labels(id_col, label_col)``.

    ``learn_from`` is a condition on ``id`` that says which labels may be used.
    A null or blank text is scored by its statistics, which are all zero.
    Repeated rows are scored alike, other columns are ignored, and an empty
    table gives an empty result.
    """
    bound_batches(texts.sparkSession)
    described = materialize(texts.select(F.col(id_col).alias("id"), text_statistics(F.col(text_col)).alias("statistics")), "statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    labelled = described.join(known if learn_from is None else known.where(learn_from), "id")
    model = fit_quality_model(labelled, label_col="label", sample_rows=sample_rows)
    return described.select("id", quality_score(model, F.col("statistics")).alias("score"))
