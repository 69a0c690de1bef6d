"""Operators on texts: brute-force versions, exact round trips and odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

import corpus_pipeline
from paywatch.llm import bpe, jobs, language_id, licences, mixing, pseudonyms, quality_classifier, quality_rules, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, id int, key string"
SYLLABLES = {"aa": "the th er ing on and re".split(), "bb": "der sch ung ein ich keit".split(), "cc": "que oi eau les ent ou".split()}


def made_up_text(dice: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts in three invented languages, near copies, and odd rows."""
    dice = random.Random(3)
    rows = []
    for i in range(240):
        lang = dice.choice(sorted(SYLLABLES))
        rows.append((i, made_up_text(dice, lang, dice.randint(3, 150)), lang, f"s{i % 5}", 1, "k"))
    long = rows[0][1] + " " + made_up_text(dice, "aa", 2000)
    odd = [None, "", " \n\t", "word", "two words", long, long + " more", long, "\x1c\x85 Ünï Σ ΑΣ 日本 <|endoftext|>", "again " * 50,
           "a b c d e f g h\n" * 4, "12 34 !!"]
    rows += [(1000 + i, text, None, None, None, None) for i, text in enumerate(odd)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_bpe_equals_the_public_library(spark, documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference, tokenizer = Reference.from_file(path), bpe.Tokenizer(spark, path)
    found = bpe.tokenise(documents, tokenizer).withColumn("decoded", tokenizer.decode(F.col("token_ids"))).collect()
    assert len(found) == documents.count()
    for row in found:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)
    assert bpe.tokenise(nothing, tokenizer).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list[int], linked: list[tuple[int, int]]) -> dict[int, int]:
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_the_token_stage_decodes_its_ids(spark, documents):
    reference = Reference.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in corpus_pipeline.encode(spark, documents.where("doc_id >= 1000"), "").collect():
        decoded = reference.decode(row["token_ids"], skip_special_tokens=False)
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_simhash_groups_equal_brute_force(documents, nothing):
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in documents.collect()}
    ids = sorted(prints)
    linked = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_components(ids, linked)
    found = {r["id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.simhash_groups(documents).collect()}
    assert found == {i: (prints[i], expected[i]) for i in ids}
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.simhash_groups(nothing).count() == 0


def test_one_row_stays_of_copies_with_one_id_or_none(spark):
    rows = [(1, "one text here"), (1, "one text here"), (None, "one text here"), (None, "another text"), (None, "another text"), (2, "alone")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "one text here"), (2, "alone"), (None, "another text")]


def test_golay_keys_find_every_pair_within_two_bits():
    dice = np.random.default_rng(1)
    base = dice.integers(0, 2**63, 3000).astype(np.uint64)
    for bits in (1, 2):
        flips = np.zeros(len(base), np.uint64)
        for row in range(len(base)):
            for b in dice.choice(64, bits, replace=False):
                flips[row] |= np.uint64(1) << np.uint64(b)
        one = simhash.segment_keys(base.view(np.int64))[:, :, 0]
        other = simhash.segment_keys((base ^ flips).view(np.int64))
        assert (one[:, :, None] == other).any(axis=(1, 2)).all()


def plain_traits(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_traits_equal_plain_counts(documents, nothing):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for row in quality_rules.judge_quality(documents).collect():
        traits = plain_traits(texts[row["id"]])
        assert tuple(row[1:6]) == traits
        assert row["base_failed"] == (traits[0] < 20 or 100 * traits[4] > 30 * traits[0])
        assert not (row["kept"] and row["base_failed"])
    assert quality_rules.judge_quality(nothing).count() == 0


def test_rules_drop_junk_and_keep_prose(spark):
    dice = random.Random(4)
    prose = [(i, made_up_text(dice, "aa", 80)) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "$$$" for w in made_up_text(dice, "aa", 80).split())) for i in range(40)]
    verdicts = {r["id"]: r["kept"] for r in quality_rules.judge_quality(spark.createDataFrame(prose + junk, "doc_id long, text string")).collect()}
    assert all(verdicts[i] for i, _ in prose)
    assert not any(verdicts[i] for i, _ in junk)


def test_languages_are_told_apart_and_others_rejected(spark, documents, nothing):
    models = language_id.fit_language_models(documents.where("doc_id % 4 <> 0"))
    rows = {r["doc_id"]: r for r in documents.collect()}
    found = {r["id"]: r for r in language_id.identify_languages(documents, models).collect()}
    held_out = [i for i, r in rows.items() if r["lang"] and i % 4 == 0]
    assert np.mean([found[i]["lang"] == rows[i]["lang"] for i in held_out]) > 0.95
    assert np.mean([found[i]["accepted"] for i in held_out]) > 0.95
    for i in (1000, 1001, 1002, 1011):
        assert (found[i]["lang"], found[i]["score"], found[i]["accepted"]) == ("und", 0.0, False)
    foreign = spark.createDataFrame([(1, "жил был у бабушки серенький козлик " * 5)], "doc_id long, text string")
    assert language_id.keep_known_languages(foreign, models).count() == 0
    assert language_id.identify_languages(nothing, models).count() == 0


@pytest.mark.parametrize("left_out", sorted(SYLLABLES))
def test_a_language_of_the_same_alphabet_is_rejected(documents, left_out):
    models = language_id.fit_language_models(documents.where(F.col("lang") != left_out))
    found = {r["id"]: r["accepted"] for r in language_id.identify_languages(documents, models).collect()}
    rows = [r for r in documents.where("lang is not null and length(text) >= 100").collect()]
    assert np.mean([found[r["doc_id"]] for r in rows if r["lang"] == left_out]) < 0.1
    assert np.mean([found[r["doc_id"]] for r in rows if r["lang"] != left_out]) > 0.95


def test_language_model_probabilities_add_up():
    dice = random.Random(2)
    import pandas as pd

    grams = language_id.count_grams(pd.Series([made_up_text(dice, "aa", 500)]))
    models = language_id.LanguageModels.fit(pd.DataFrame({"lang": "aa", "gram": list(grams), "n": list(grams.values())}))
    alphabet = sorted({g[-1] for g in grams})
    for context in (" th", "ing", "zzz"):
        total = 0.0
        for c in alphabet:
            hashes = language_id._hashes(np.array([32, *map(ord, context + c)], np.uint32))
            total += np.exp(models._log_probabilities(hashes, np.array([len(hashes[0]) - 1]), language_id.ORDER)[0, 0])
        assert 0.9 < total <= 1.0001  # the rest is left to characters never seen


def test_licence_notices(spark, nothing):
    apache = licences.TEMPLATES["Apache-2.0"][1]
    rows = [(1, "Some prose here.\nReleased under the MIT License.\nMore prose."), (2, apache.upper().replace(",", "")), (3, None), (4, ""),
            (5, "the licence of the land and the license to sing"), (6, "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.")]
    found = sorted((r["id"], r["licence"]) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, "MIT"), (2, "Apache-2.0"), (6, "Apache-2.0"), (6, "CC-BY-NC-4.0")]
    assert licences.scan_licences(nothing).count() == 0


FULL_TEXTS = [(name, text) for name, texts in licences.TEMPLATES.items() for text in texts if len(text) > 500]


@pytest.mark.parametrize("name, text", FULL_TEXTS, ids=[x[0] for x in FULL_TEXTS])
def test_full_licences_are_found_whole_and_with_foreign_lines(name, text):
    words, before, foreign = text.split(), "The owner of the software said in the morning that", "eight words that are not in any licence"
    middle = len(words) // 2
    for middle_words in ([], foreign.split()):
        whole = " ".join([*before.split(), *words[:middle], *middle_words, *words[middle:], "and", "so", "on"])
        found = licences.find_notices(whole)
        assert [x.licence for x in found] == [name]
        assert found[0].first_word == len(licences.plain_words(before))
        assert found[0].n_words == len(licences.plain_words(text)) + len(middle_words)


def test_licence_passages_equal_brute_force():
    """Whether any passage of a text is like a template, by comparing them all."""
    dice = random.Random(4)
    template = next(x for x in licences._templates()[0] if 20 <= x.size <= 40)
    source = next(t for t in licences.TEMPLATES[template.licence] if len(licences.plain_words(t)) == template.size + 1)
    likely = 0
    for _ in range(150):
        noise = dice.random() * 0.3
        words = [dice.choice(["of", "the", "x", w]) if dice.random() < noise else w for w in source.split()]
        words = ["the", "x"] * dice.randint(0, 5) + words + ["of", "the"] * dice.randint(0, 5)
        plain = licences.plain_words(" ".join(words))
        pairs = list(zip(plain, plain[1:]))
        best = max(2 * (Counter(pairs[i:j]) & template.bigrams).total() / (j - i + template.size)
                   for i in range(len(pairs)) for j in range(i + 1, len(pairs) + 1))
        starts = [i for i, pair in enumerate(pairs) if pair in template.bigrams]
        found = licences._passages(template, pairs, starts, template.size * 2 / 3, template.size * 1.5, 0.8)
        assert bool(found) == (best >= 0.8)
        likely += bool(found)
    assert 20 < likely < 140


def test_quality_scores_on_held_out_labels(spark, documents, nothing):
    dice = random.Random(6)
    texts = [(i, made_up_text(dice, "aa", 60) if i % 3 else made_up_text(dice, "aa", 3) * 30) for i in range(900)] + [(-1, None), (-2, "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(-1, None)], "doc_id long, quality int")
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    scores = {r["id"]: r["score"] for r in quality_classifier.score_quality(frame, labels, F.col("id") % 5 != 0).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(0, 900, 5)]) > 0.95
    assert {r["score"] for r in quality_classifier.score_quality(frame, labels.where("false")).collect()} == {0.5}
    assert quality_classifier.score_quality(nothing, labels).count() == 0


def test_the_top_word_is_counted_over_the_whole_text():
    words = ["often"] * 10 + [f"w{i}" for i in range(90)]
    top = quality_classifier.STATISTICS.index("top_word")
    for seed in range(20):
        random.Random(seed).shuffle(words)
        assert quality_classifier.statistics(" ".join(words))[top] == 0.1


def test_isotonic_calibration_rises():
    raw, calibrated = quality_classifier.isotonic(np.array([3.0, 1.0, 2.0, 4.0]), np.array([0, 0, 1, 1]))
    assert (np.diff(raw) > 0).all() and (np.diff(calibrated) >= 0).all()


def test_pseudonyms_keep_format_and_links(spark, nothing):
    text = ("Card 4111 1111 1111 1111 or 4111111111111111, no card 4111111111111112, born 1980-02-29, never 1980-02-30, "
            "mail ann.33@mail.example.org, host 10.20.30.40, call +1 (017) 555-7713.")  # made up for this test
    rows = [(1, text), (2, "again 4111-1111-1111-1111"), (3, None), (4, ""), (5, "nothing personal")]
    found = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    cards = re.findall(r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}", found[1] + found[2])
    assert len({re.sub(r"\D", "", c) for c in (cards[0], cards[1], cards[3])}) == 1
    assert "4111 1111 1111 1111" not in found[1] and "4111111111111112" in found[1] and "1980-02-30" in found[1]
    assert not any(x in found[1] for x in ("1980-02-29", "ann.33", "10.20.30.40", "555-7713"))
    assert re.sub(r"[a-z0-9]", "x", found[1].split("mail ")[1].split("@")[0]) == "xxx.xx"
    assert (found[3], found[4], found[5]) == (None, "", "nothing personal")
    assert pseudonyms.pseudonymise(nothing, "key").count() == 0


def test_cards_are_found_beside_other_numbers(spark):
    texts = {  # numbers made up for this test, each with what is to stay of the text
        "4111 1111 1111 1111 12/28": " 12/28", "4111 1111 1111 1111 123": " 123", "nr 123 4111-1111-1111-1111": "nr 123 ",
        "4111 1111 1111 1111 4111 1111 1111 1111 7": " 7", "3782 822463 10005 99 1": " 99 1", "12 4222222222222 17": " 17",
        "4111 1111 1111 1111 10.20.30.40": " "}
    rows = spark.createDataFrame([(x, x) for x in texts], "old string, text string").coalesce(1)
    for old, new in pseudonyms.pseudonymise(rows, "key").collect():
        assert texts[old] in new
        assert not re.search(r"4111.1111|1111.1111|822463|4222222222222|10\.20\.30\.40", new)


def test_secrets_and_dates_are_found_in_their_common_forms(spark):
    texts = {  # secrets and dates made up for this test, each with the form that is to stay
        "access_token = hunter2, on": r"access_token = [a-z]{6}\d, on", "client_secret=Ab1": r"client_secret=[A-Z][a-z]\d",
        '{"token": "ab12 cd"}': r'\{"token": "[a-z]{2}\d\d [a-z]{2}"\}', "password: pass.": r"password: [a-z]{4}\.",
        "31.12.1980": r"\d\d\.(0\d|1[012])\.(19|20)\d\d", "12/31/1980": r"(0\d|1[012])/\d\d/(19|20)\d\d",
        "31/12/1980": r"(1[3-9]|[23]\d)/(0\d|1[012])/(19|20)\d\d"}
    same = ["31.02.1980", "2/30/1980", "tokenizer: word"]
    rows = spark.createDataFrame([(x, x) for x in [*texts, *same]], "old string, text string").coalesce(1)
    for old, new in pseudonyms.pseudonymise(rows, "key").collect():
        assert (new == old) == (old in same), old
        assert old in same or re.fullmatch(texts[old], new), (old, new)


def test_permutations_are_one_to_one_and_can_be_undone(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("value"))
    for permute in (pseudonyms.permute_digits, pseudonyms.permute_characters):
        there = numbers.select("value", permute(F.col("value"), "key").alias("new"))
        back = there.select("value", "new", permute(F.col("new"), "key", undo=True).alias("back")).collect()
        assert len({r["new"] for r in back}) == 1000 and all(r["value"] == r["back"] for r in back)


def plain_targets(sizes: dict[str | None, int], weights: tuple[int, ...], share: float, most: float) -> dict[str | None, float]:
    """Share out the words by weight, and what exceeds a source's limit again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, limit = {s: weights[i % len(weights)] for i, s in enumerate(order)}, {s: most * n for s, n in sizes.items()}
    full: set[str | None] = set()
    while True:
        left = share * sum(sizes.values()) - sum(limit[s] for s in full)
        targets = {s: limit[s] if s in full else left * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes}
        over = {s for s in sizes if targets[s] > limit[s] + 1e-9}
        if not over:
            return targets
        full |= over


def test_mix_comes_near_its_targets(documents, nothing):
    rows = mixing.mix_sources(documents).collect()
    assert {r["id"]: r["taken"] for r in rows} == {r["id"]: r["taken"] for r in mixing.mix_sources(documents.repartition(3)).collect()}
    sizes = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in documents.collect()}
    assert {r["id"]: r["size"] for r in rows} == sizes
    by_source = Counter()
    for r in rows:
        by_source[r["source"]] += r["size"]
    expected = plain_targets(by_source, (5, 2, 1), 1.5, 2.0)
    for source, target in expected.items():
        own = [r for r in rows if r["source"] == source]
        assert all(r["target"] == pytest.approx(target) for r in own)
        taken = sum(r["taken"] for r in own)
        # What is missing is less than a thousandth, or less than any document that was left.
        left = [r["size"] for r in own if r["size"] and r["copies"] < 2 and r["taken"] <= r["size"] * int(target / by_source[source])]
        assert taken <= target and (target - taken <= 0.001 * target or target - taken < min(left))
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    repeated = mixing.repeat_documents(documents)
    assert repeated.columns == documents.columns
    assert repeated.count() == sum(r["copies"] for r in rows)
    assert mixing.mix_sources(nothing).count() == 0


def test_one_long_document_does_not_keep_a_source_from_its_target(spark):
    rows = [(i, "w " * (100 if i % 101 else 10_000), f"s{i // 101}") for i in range(303)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        taken, target = Counter(), {}
        for r in mixing.mix_sources(frame, seed=seed).collect():
            taken[r["source"]] += r["taken"]
            target[r["source"]] = r["target"]
        assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)


def test_documents_of_greater_odds_are_drawn_more_often(spark):
    rows = [(i, "w " * 10, "s", 9.0 if i % 2 else 1.0) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, chance double")
    drawn = Counter(r["id"] % 2 for r in mixing.mix_sources(frame, share=0.5, odds_col="chance").collect() if r["copies"])
    assert drawn[0] + drawn[1] == 1000 and 2.5 < drawn[1] / drawn[0] < 3.6  # near 0.75 to 0.25


def test_pseudonyms_of_very_long_values(spark):
    long = {1: "mail a@" + "x." * 20_000 + "org", 2: "7" * 20_000, 3: 'password = "' + "\\a" * 20_000 + '"', 4: "1-" * 20_000, 5: "+1 " + "12 " * 20_000}
    frame = spark.createDataFrame(list(long.items()), "doc_id long, text string")  # made up for this test
    found = dict(map(tuple, pseudonyms.pseudonymise(frame, "key").collect()))
    assert found.keys() == long.keys() and len(found[3]) == len(long[3]) and found[3] != long[3]


def test_an_address_keeps_its_pseudonym_in_capitals(spark):
    frame = spark.createDataFrame([(1, "Ann.Lee@x.org"), (2, "ann.lee@x.org"), (3, "ANN.LEE@x.org")], "doc_id long, text string")
    found = {r[0]: r[1] for r in pseudonyms.pseudonymise(frame, "key").collect()}
    assert found[2] != "ann.lee@x.org" and found[1].lower() == found[2] == found[3].lower()
    assert [c.isupper() for c in found[1]] == [c.isupper() for c in "Ann.Lee@x.org"]


def test_the_key_of_pseudonyms_is_not_in_the_plan(spark, capsys):
    frame = spark.createDataFrame([(1, "ann@x.org")], "doc_id long, text string")
    pseudonyms.pseudonymise(frame, "made-up-key").explain(extended=True)
    assert "made-up-key" not in capsys.readouterr().out


def test_languages_without_any_label(spark, documents, nothing):
    for labelled in (nothing, documents.where("lang is null")):
        models = language_id.fit_language_models(labelled)
        found = language_id.identify_languages(documents, models).collect()
        assert {(r["lang"], r["score"], r["accepted"]) for r in found} == {("und", 0.0, False)} and len(found) == documents.count()


def test_a_worker_keeps_one_encoder(spark):
    from types import SimpleNamespace

    text = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    first = bpe._load("one", SimpleNamespace(value=text))
    assert bpe._load("one", SimpleNamespace(value=text)) is first
    assert bpe._load("two", SimpleNamespace(value=text)) is not first and list(bpe._loaded) == ["two"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert bpe.Tokenizer(spark, path)._name == bpe.Tokenizer(spark, path)._name


def test_a_worker_remembers_words_in_little_memory(monkeypatch):
    text = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    encoder, most = bpe.BytePairEncoding(text), 0
    monkeypatch.setattr(encoder, "_encode_word", lambda word: int(word).to_bytes(4, "little") * 2)
    for start in range(0, 600_000, 5_000):
        assert len(encoder.encode(" ".join(map(str, range(start, start + 5_000))))) == 10_000
        held = [x for name, x in vars(encoder).items() if name in ("known", "older")]
        most = max(most, sum(sys.getsizeof(x) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in x.items()) for x in held))
    assert most < 64 << 20


def test_a_secret_costs_no_more_than_its_length(spark):
    """The value, made up for this test, runs on to the end of the text, as minified data does."""
    value = "Ab1-" * 100_000
    frame = spark.createDataFrame([(1, f"token={value} end")], "doc_id long, text string")
    began = time.monotonic()
    found = pseudonyms.pseudonymise(frame, "key").first()["text"]
    assert time.monotonic() - began < 60
    assert re.fullmatch(r"token=(?:[A-Z][a-z]\d-){100000} end", found) and value not in found


def test_long_strings_are_permuted_and_restored(spark):
    values = ["Ab1" * 200, "Ab1" * 199 + "Ab2", "x" * 257]
    frame = spark.createDataFrame([(v,) for v in values], "value string")
    hidden = frame.withColumn("hidden", pseudonyms.permute_characters(F.col("value"), "key"))
    rows = hidden.withColumn("back", pseudonyms.permute_characters(F.col("hidden"), "key", undo=True)).collect()
    assert [r["back"] for r in rows] == values and len({r["hidden"] for r in rows} - set(values)) == 3


def test_pseudonyms_on_a_cluster_without_a_key(monkeypatch):
    from types import SimpleNamespace

    monkeypatch.delenv(jobs.PSEUDONYM_KEY_VARIABLE, raising=False)
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="spark://cluster:7077"))
    monkeypatch.setattr(jobs, "SparkSession", SimpleNamespace(active=lambda: cluster))
    drawn = jobs.pseudonym_key()
    assert drawn == jobs.pseudonym_key() and len(drawn) == 64 and drawn != jobs.PSEUDONYM_KEY
    monkeypatch.setenv(jobs.PSEUDONYM_KEY_VARIABLE, "made-up-key")
    assert jobs.pseudonym_key() == "made-up-key"
