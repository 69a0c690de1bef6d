"""Quality filtering by weak supervision.

Each rule looks at one trait of a text and votes good, votes bad or abstains.
No rule decides alone: expectation-maximisation estimates from the votes of all
texts how accurate each rule is, and a text is kept when the posterior
probability that it is good reaches one half. Texts are reduced to their votes
inside Spark; what reaches the driver is one count for each pattern of votes,
at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.session import materialize

#: Words in a window that counts as repeated when the text holds it again.
WINDOW = 8
MIN_WORDS = 20
#: Most percent of a text's words in repeated windows.
MAX_REPEATED = 30
SYMBOLS = "#*$%&|<>"

#: Rule: the trait, the value up to which (or from which) it votes good, the value at which it votes bad.
#: Between the two a rule abstains, as it does for texts without words (and the one on lines for under eight lines).
RULES = {
    "symbols": ("symbol_share", 0.01, 0.05),
    "marks": ("mark_share", 0.07, 0.12),
    "repetition": ("repeat_share", 0.10, 0.30),
    "repeated_lines": ("dup_line_share", 0.10, 0.30),
    "capitals": ("capital_share", 0.15, 0.40),
    "exclamations": ("exclamation_share", 0.02, 0.15),
    "word_length": ("word_length_gap", 2.5, 5.0),
    "vocabulary": ("repeated_vocabulary", 0.35, 0.50),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _join_neighbours(hashes: Column, distance: int) -> Column:
    """Combine each hash with the one ``distance`` further on."""
    return _let(hashes, lambda h: F.zip_with(h, F.slice(h, distance + 1, F.greatest(F.size(h), F.lit(1))),
                                             lambda x, y: F.xxhash64(x, y)))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of eight words that the text holds twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for distance in (1, 2, 4):
        hashes = _join_neighbours(hashes, distance)
    windows = _let(hashes, lambda h: F.slice(h, 1, F.size(h) - (WINDOW - 1)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(order: Column) -> Column:
        again = F.filter(order, lambda x, i: F.coalesce(F.get(order, i - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(order, i + 1)["h"] == x["h"], F.lit(False)))
        return _let(F.sort_array(F.transform(again, lambda x: x["at"])), covered)

    count = _let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        _let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), repeats)).otherwise(0))
    return F.when(F.size(words) >= WINDOW, count).otherwise(0)


def text_traits(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``id`` and the counts behind the rules, one row for each text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.translate(text, "\t\x0b\x0c\r", " " * 4)
    rows = texts.select(F.col(id_col).alias("id"), text.alias("text"),
                        F.array_remove(F.split(F.translate(plain, "\n", " "), " "), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    return rows.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        without(f"[{SYMBOLS}]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        without(r"\p{Lu}+").alias("n_capitals"), without("!+").alias("n_exclamations"),
        (F.length(F.regexp_replace("text", r"[\p{L}\p{N} \t-\r]+", ""))).alias("n_marks"))


def _votes(traits: DataFrame) -> DataFrame:
    """Add one column for each rule: 1 good, 0 bad, null no vote."""
    share = lambda part, whole: F.col(part) / F.when(F.col(whole) > 0, F.col(whole))
    values = {
        "symbol_share": share("n_symbols", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": F.when(F.col("n_lines") >= 8, share("n_dup_lines", "n_lines")),
        "capital_share": share("n_capitals", "word_chars"),
        "exclamation_share": share("n_exclamations", "word_chars"),
        "word_length_gap": F.abs(share("word_chars", "n_words") - 5.5),
        # Zero when every word is new; rises as the vocabulary falls behind the length, on a logarithmic scale.
        "repeated_vocabulary": F.when(F.col("n_words") > 1, 1 - F.log("n_distinct") / F.log("n_words")),
    }
    vote = lambda trait, good, bad: F.when(values[trait] <= good, 1).when(values[trait] >= bad, 0)
    return traits.withColumns({rule: vote(*limits) for rule, limits in RULES.items()})


def estimate_accuracies(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 200,
                        ) -> tuple[float, list[tuple[float, float]]]:
    """Fit the share of good texts and each rule's accuracy on good and on bad texts.

    ``patterns`` are votes with the number of texts that have them. Rules vote
    independently given the class. They start as right about most good and half of
    the bad texts, which fixes which class is which; one imagined right and one
    wrong vote smooth the accuracies.
    """
    rules = len(patterns[0][0]) if patterns else 0
    prior, accuracy = 0.8, [(0.95, 0.5)] * rules
    for _ in range(rounds):
        right = [[1.0, 1.0] for _ in range(rules)]
        voted = [[2.0, 2.0] for _ in range(rules)]
        good = total = 0.0
        for votes, count in patterns:
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, _log_odds(votes, prior, accuracy)))))
            good, total = good + p * count, total + count
            for i, vote in enumerate(votes):
                if vote is not None:
                    voted[i][0] += p * count
                    voted[i][1] += (1 - p) * count
                    right[i][0] += p * count * (vote == 1)
                    right[i][1] += (1 - p) * count * (vote == 0)
        before = accuracy
        accuracy = [(r[0] / v[0], r[1] / v[1]) for r, v in zip(right, voted)]
        prior = (good + 1) / (total + 2)
        if all(abs(a - b) < 1e-9 for x, y in zip(accuracy, before) for a, b in zip(x, y)):
            break
    return prior, accuracy


def _log_odds(votes: tuple[int | None, ...], prior: float, accuracy: list[tuple[float, float]]) -> float:
    weights = (vote_weights(a) for a in accuracy)
    return math.log(prior / (1 - prior)) + sum(w[vote] for vote, w in zip(votes, weights) if vote is not None)


def vote_weights(accuracy: tuple[float, float]) -> tuple[float, float]:
    """Log odds that a bad vote and a good vote add, for accuracies on good and on bad texts."""
    good, bad = accuracy
    return math.log((1 - good) / bad), math.log(good / (1 - bad))


def judge_quality(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, quality)``.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their
    words in repeated windows; they are not kept. The rules' accuracies are
    estimated on the others, of which those are kept whose posterior ``quality``
    is at least 0.5. A null text counts as empty.
    Repeated rows are judged alike, other columns are ignored, and an empty
    table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    voted = _votes(materialize(text_traits(texts, id_col, text_col), "traits")).withColumn("base_failed", failed)
    rules = list(RULES)
    counts = voted.where(~F.col("base_failed")).groupBy(*rules).count().collect()
    prior, accuracy = estimate_accuracies(sorted(((tuple(row[r] for r in rules), row["count"]) for row in counts), key=str))
    odds = reduce(Column.__add__, (
        F.when(F.col(r) == 1, w[1]).when(F.col(r) == 0, w[0]).otherwise(0.0)
        for r, w in zip(rules, map(vote_weights, accuracy))), F.lit(math.log(prior / (1 - prior))))
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality")
