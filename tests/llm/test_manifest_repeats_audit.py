"""Merkle manifest, repeated passages and filter audit against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paywatch.llm import filter_audit, manifest, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_proof(levels: list[list[str]], at: int, claimed: str) -> tuple[str, str]:
    proof = ""
    for nodes in levels[:-1]:
        start = at // 16 * 16
        proof += "".join(nodes[start:at] + nodes[at + 1:start + 16])
        claimed = digest("".join(nodes[start:at] + [claimed] + nodes[at + 1:start + 16]))
        at //= 16
    return proof, claimed


@pytest.mark.parametrize("block", [7, 100, 4096])
def test_proofs_equal_a_plain_tree(spark, block):
    sizes = {None: 1, "": 17, "a": 300, "b": 16, "é": 2, "z": 1}
    rows = [(i * 7 + k, source, digest(f"{source}{i}"), digest(f"{source}{i}" if i % 5 else "changed"))
            for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    trees = {s: levels_of([r[2] for r in sorted(rows) if r[1] == s]) if s is not None else levels_of([r[2] for r in rows if r[1] is None])
             for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    top = levels_of([tree[-1][0] for tree in trees.values()])
    expected = set()
    for number, (source, tree) in enumerate(trees.items()):
        for at, row in enumerate(sorted((r for r in rows if r[1] == source), key=lambda r: r[0])):
            below, subroot = plain_proof(tree, at, row[3])
            above, root = plain_proof(top, number, subroot)
            expected.add((row[0], row[2], tree[-1][0], top[-1][0], below + above, root))
    leaves = spark.createDataFrame(rows, "id long, source string, leaf string, claimed string").repartition(3)
    found = manifest.prove_rows(leaves, block)
    assert {tuple(r) for r in found.collect()} == expected


def test_manifest_of_odd_tables(spark):
    schema = "id long, source string, leaf string, claimed string"
    assert manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0
    (alone,) = manifest.prove_rows(spark.createDataFrame([(1, "s", "aa", "bb")], schema)).collect()
    assert tuple(alone) == (1, "aa", "aa", "aa", "", "bb")
    big = 2**62 + 1  # would lose its last digit as a float
    odd = [(i, source, digest(text), digest(text)) for i, source, text in ((None, None, "a"), (big, None, "b"), (big, None, "b"), (None, "s", "c"))]
    found = manifest.prove_rows(spark.createDataFrame(odd, schema)).collect()
    assert sorted(str(r["id"]) for r in found) == sorted(["None", "None", str(big), str(big)])
    assert all(r["root"] == r["folded_root"] for r in found)


def test_a_block_asks_only_for_what_it_cannot_derive():
    assert manifest.missing_nodes(0, 299, 300) == []
    assert manifest.missing_nodes(16, 31, 40) == [(1, 0), (1, 2)]
    assert manifest.missing_nodes(17, 30, 40) == [(0, 16), (0, 31), (1, 0), (1, 2)]


def test_leaf_digest_tells_null_from_text(spark):
    row = spark.range(1).select(manifest.leaf_digest(F.lit(12), F.lit(None).cast("string"), F.lit("-"), F.lit("é:"))).first()
    assert row[0] == digest("2:12-1:-3:é:")


def plain_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, str]]:
    words = {i: WORD.findall(text or "") for i, text in texts.items()}
    first: dict[tuple[str, ...], int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    out = {}
    for i, found in words.items():
        gone = {k + j for k in range(len(found) - length + 1) if first[tuple(found[k:k + length])] < i for j in range(length)}
        out[i] = len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)
    return out


def repeated_texts() -> dict[int, str | None]:
    """Texts that share passages of 5 to 40 words at any offset, one of them with most others."""
    dice = random.Random(8)
    word = lambda: "".join(dice.choices("abcdeé", k=dice.randint(1, 4)))
    passages = [[word() for _ in range(dice.randint(5, 40))] for _ in range(12)]
    texts: dict[int, str | None] = {}
    for i in range(400):
        parts = [[word() for _ in range(dice.randint(0, 30))] for _ in range(3)]
        shared = [passages[0] if dice.random() < 0.7 else dice.choice(passages) for _ in range(2)]
        texts[i - 20] = dice.choice([" ", "\n", " \t "]).join(w for a, b in zip(parts, shared + [[]]) for w in a + b)
    texts |= {900: None, 901: "", 902: " \n", 903: "again " * 300, 904: "again " * 40, 905: texts[5], 906: texts[5] + " more"}
    return texts


@pytest.mark.parametrize("length", [13, 4])
def test_repeats_equal_brute_force(spark, length):
    texts = repeated_texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, hits string").repartition(6)
    found = {r["id"]: tuple(r)[1:] for r in repeats.remove_repeats(documents, length=length).collect()}
    assert found == plain_repeats(texts, length)


def test_repeats_of_rows_without_id_or_with_the_same(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text), (1, text), (1, "before " + text), (None, text), (2, text + " after")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["id"], r["n_removed"], r["kept"]) for r in found), key=str) == sorted(
        [(1, 0, text), (1, 0, text), (1, 0, "before " + text), (None, 0, text), (2, 20, "after")], key=str)
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_passage_in_every_text_sends_few_windows():
    texts = [f"only {i} " + "one two three four five six seven eight nine ten" for i in range(1000)]
    windows = repeats.find_windows(np.arange(1000), texts, 7, 7, None)
    _, needed, held = repeats.settle(windows, 7)
    shared = windows.place >= 2
    assert shared.sum() == 4000 and (needed & shared).sum() < 200
    assert (held == (needed & shared)).all()


def test_audit_equals_brute_force(spark):
    dice = random.Random(2)
    choices = ["word%d " * 1, "Cap ", "x# "]
    rows, labels = [], []
    for i in range(160):
        size = dice.choice([3, 60, 230])
        distinct = dice.choice([2, 500])
        text = "".join(dice.choice(choices).replace("%d", str(dice.randrange(distinct))) for _ in range(size))
        rows.append((i, dice.choice([text, text.replace("#", "").lower(), "same text"]), dice.choice(["en", "de", None]), "x"))
        if i % 3:
            labels.append((i, dice.randint(0, 1), dice.choice([0, 1, None])))
    rows += [(500, None, "en", "x"), (501, "", "", "x"), (502, "ÀÉ " * 300, "en", "x")]
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first: dict[str, int] = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    fails = {}
    for i, text, lang, _ in rows:
        text, words = text or "", WORD.findall(text or "")
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}
        fails[i] = lang or "", {f for f, failed in tests.items() if failed}, *marks.get(i, (False, False))
    expected, removed = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for step, f in enumerate(order):
            for part in ("en", "de", ""):
                counts = Counter()
                for _, failed, good, toxic in (x for x in fails.values() if x[0] == part):
                    gone, fail = bool(failed & set(order[:step])), f in failed
                    counts.update({"kept": not gone and not fail, "removed": fail and not gone, "redundant": fail and gone,
                                   "unique_fails": failed == {f}, "good_lost": fail and not gone and good, "toxic_lost": fail and not gone and toxic})
                expected[part, order, step + 1] = tuple(int(counts[name]) for name in filter_audit.COUNTS)
                removed[part, f] += counts["removed"]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(4)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(documents, table).collect()}
    assert found == {k: v + (removed[k[0], k[1][k[2] - 1]],) for k, v in expected.items()}
    assert filter_audit.audit_filters(documents.where("false"), table).count() == 0
