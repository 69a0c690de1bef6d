"""Embedding near-duplicates against brute force, components, and page extraction. All data is made up."""

from __future__ import annotations

import numpy as np
import pytest

from paywatch.llm import html_extraction
from paywatch.llm.components import connected_components
from paywatch.llm.embedding_dedup import bucket_keys, plan_tables, similar_vectors
from paywatch.llm.labelled_pages import training_pages

VECTORS = "vec_id long, embedding array<float>, label int, id string"


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200), (300, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_equal_brute_force(spark):
    dice = np.random.default_rng(5)
    base = dice.normal(size=(60, 48))
    rows = [(i, (base[i % 60] + dice.normal(scale=0.05, size=48)).tolist(), i % 3, "x") for i in range(300)]
    rows += [(300 + i, (base[0] + dice.normal(scale=0.01, size=48)).tolist(), 0, "x") for i in range(80)]  # one crowded bucket
    rows += [(500 + i, rows[0][1], 0, "x") for i in range(5)]
    odd = [None, [], [0.0] * 48, [float("nan")] + [1.0] * 47, [None] + [1.0] * 47, [float("inf")] + [1.0] * 47, [1.0, 2.0]]
    rows += [(600 + i, v, 0, "x") for i, v in enumerate(odd)] + [(700, rows[0][1], None, "x")]
    usable = [(i, np.array(v, np.float32).astype(float), label) for i, v, label, _ in rows if i < 600 and label is not None]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in usable])
    labels, ids = np.array([x[2] for x in usable]), np.array([x[0] for x in usable])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    low = ids.copy()
    for _ in range(20):
        low = np.minimum(low, np.where(near, low[None, :], 1 << 40).min(axis=1))
    expected = {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), low)}
    expected |= {i: (0, i) for i, *_ in rows if i not in expected}
    for block in (1024, 16):  # small blocks split the crowded bucket
        found = {r["id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(spark.createDataFrame(rows, VECTORS), block=block).collect()}
        assert found == expected
    assert similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("size, vectors", [(64, 100), (64, 5_000), (64, 10_000_000), (300, 5_000), (768, 1_000_000)])
def test_recall_at_the_limit(size, vectors):
    """Pairs exactly at the lowest cosine that links are the hardest to find."""
    dice = np.random.default_rng(8)
    one, other = dice.normal(size=(2, 1000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * other
    hashes, tables = plan_tables(size, vectors, 0.93)
    a, b = bucket_keys(one, hashes, tables), bucket_keys(near, hashes, tables)
    assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() >= 0.95


def test_chance_meetings_stay_few_as_vectors_grow():
    """With buckets of a fixed size, 50,000 vectors would meet 160 others each."""
    dice = np.random.default_rng(9)
    for vectors in (1_000, 10_000, 50_000):
        keys = bucket_keys(dice.normal(size=(vectors, 64)), *plan_tables(64, vectors, 0.93))
        _, sizes = np.unique(keys, return_counts=True)
        assert (sizes * (sizes - 1) / 2).sum() < 8 * vectors


def test_pages_never_seen_in_training():
    model = html_extraction.ContentModel.fit(training_pages())
    pages = [html_extraction.read_page(x) for x in training_pages(200, seed=77)]
    forest = html_extraction.Forest(pages)
    main = forest.marginals(model.weights, model.edge)[0][:, 1] > 0.5
    right = [main[start + node] == page.labels[node] for start, page in zip(forest.starts.tolist(), pages) for node, _ in page.blocks]
    assert np.mean(right) > 0.97


def test_marginals_equal_enumeration():
    page = html_extraction.read_page("<div><p>one</p><ul><li>two</li></ul></div>")
    dice = np.random.default_rng(0)
    weights, edge = dice.normal(size=html_extraction.HASHED), dice.normal(size=(2, 2))
    weights[0] = 0
    forest = html_extraction.Forest([page])
    score = np.array([weights[f].sum() for f in page.features])
    nodes, total, ones = len(page.parents), 0.0, np.zeros(len(page.parents))
    for number in range(1 << nodes):
        label = np.array([number >> i & 1 for i in range(nodes)])
        mass = np.exp((score * label).sum() + sum(edge[label[p], label[i]] for i, p in enumerate(page.parents) if p >= 0))
        total, ones = total + mass, ones + mass * label
    assert np.allclose(forest.marginals(weights, edge)[0][:, 1], ones / total)


def test_page_text(spark):
    page = ("<!DOCTYPE html><html><head><title>t</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            "<div class='ad'>Buy this now.</div><article><h1>A &amp; B</h1><p><b>First\n  line<br>goes on.<p>Second &lt;one&gt;.</article>"
            "<footer>&copy; someone</footer>")
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<nav><a href='/'>Only</a></nav>", "x"), (1, "u", page, "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = html_extraction.extract_main_text(frame).collect()
    text = "A & B\nFirst line goes on.\nSecond <one>."
    assert sorted((r["id"], r["text"]) for r in found) == [(1, text), (1, text), (2, ""), (3, ""), (4, "")]
    assert html_extraction.extract_main_text(frame.where("false")).count() == 0


@pytest.mark.parametrize("outer", ["<article>{}</article>", '<div class="content">{}</div>'])
def test_inserts_inside_the_article_go(outer):
    model = html_extraction.ContentModel.fit(html_extraction.training_pages())
    first, second = "First long paragraph of the text, with words.", "Second paragraph of the text, which is long."
    for names in ("sidebar", "popup", "sponsored", "widget", "ad", "newsletter-box", "related-posts", "a1 b2 c3 d4 e5 f6 g7 h8 i9 sidebar"):
        insert = f'<div class="{names}"><p>Buy our thing now, it is good.</p></div>'
        page = f"<p>{first}</p>{insert}<p>{second}</p>{insert}"
        html = f'<html><body><nav><a href="/">Home</a></nav>{outer.format(page)}<footer>Foot</footer></body></html>'
        assert model.extract([html]) == [f"{first}\n{second}"], names
