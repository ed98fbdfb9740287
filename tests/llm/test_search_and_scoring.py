"""Lexical search, hard negatives and the language model against plain versions over small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from candlewick.llm import hard_negatives, language_model, lexical

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def docs(spark):
    """Invented words in two vocabularies, with ties, copies, and null, empty, blank and long texts."""
    rng = random.Random(2)
    kinds = [[a + b for a in "bcdfg" for b in ("ing", "er", "th")], [a + b for a in "klmnp" for b in ("ón", "as", "os")]]
    texts = [None, "", " \n\t", "!?", "BING bing,bing", "bing " * 3000]
    texts += [" ".join(rng.choices(kinds[i % 2], k=rng.randint(5, 60))) + "." for i in range(300)]
    texts += texts[6:40] * 2
    return spark.createDataFrame([(i, t, -i, "own") for i, t in enumerate(texts)], "doc_id long, text string, score long, id string").repartition(4).cache()


def _ranked(docs, items, k):
    terms = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    held = {i: Counter(terms(t)) for i, t in docs if i is not None}
    every = [Counter(terms(t)) for _, t in docs]
    n, length, df = sum(map(bool, every)), sum(c.total() for c in every), Counter(x for c in every for x in c)
    out = []
    for item, text in items:
        scores = {}
        for i, c in held.items():
            long = 75 + 25 * c.total() * n // length
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * long)) for t in terms(text))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 4, "ENTRIES": 300, "QUERIES": 3}])
def test_lexical_search(spark, docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    items = [(1, "bing CER kas"), (2, "kas kas los thing"), (3, None), (4, ""), (5, "never seen"), (6, "món " * 4 + "dth"), (7, "bing")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, lexical.search(docs, queries, k=7).collect())) == _ranked(rows, items, 7)


def test_lexical_search_without_rows_or_keys(spark, docs):
    queries = spark.createDataFrame([(1, "bing")], "item_id int, text string")
    assert lexical.search(docs.limit(0), queries).count() == 0 == lexical.search(docs, queries.limit(0)).count()
    rows = [(None, "bing"), (3, "bing"), (3, "bing"), (4, "other")]
    found = lexical.search(spark.createDataFrame(rows, "doc_id long, text string"), queries).collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 3), (2, 3)]


def test_packed_products_are_exact():
    rng = np.random.default_rng(0)
    for low, high in ((-150, 150), (0, 1), (-3, 1 << 19), (5, 6)):
        a, b = (rng.integers(low, high, (n, 9)).astype(float) for n in (4, 7))
        assert (hard_negatives.products(a, b) == a.astype(int) @ b.astype(int).T).all()
    wide = hard_negatives.whole(np.array([[1e200, -0.001], [-2.5, 3e9]]))
    assert wide.tolist() == [[int(1e200) * 256, -1], [-640, int(3e9) * 256]]
    assert hard_negatives.products(wide, wide).tolist() == [[(1 << 63) - 1, -(1 << 63)], [-(1 << 63), (1 << 63) - 1]]


@pytest.mark.parametrize("limits", [{}, {"ANCHORS": 3, "CANDIDATES": 20, "ROWS": 2}])
def test_hard_negatives(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(3, 6))
    rows = [(i, (base[i % 3] + rng.normal(size=6) * 0.4).round(1).tolist(), i % 4) for i in range(120)]
    rows += [(200 + i, rows[i][1], (i + 1) % 4) for i in range(20)]
    odd = [(300, None, 1), (301, [1.0] * 6, None), (302, [None] + [1.0] * 5, 1), (303, [float("inf")] * 6, 1), (304, [], 1), (None, [9.0] * 6, 1), (305, [9.0, 9.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    label, want = {i: x for i, _, x in rows}, []
    for a in range(0, 120, 10):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a], whole[b], strict=True)), b) for b in whole if b != a)
        for p, i in [r for r in ranked if label[r[1]] == label[a]][:5]:
            near = [(s, j) for s, j in ranked if label[j] != label[a] and 80 * -p <= 100 * -s <= 100 * -p][:5]
            want += [(a, i, r + 1, j, -p, -s) for r, (s, j) in enumerate(near)]
    got = hard_negatives.mine(table, table.where("vec_id % 10 = 0 and vec_id < 120 or vec_id >= 300"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine(table.limit(0), table).count() == 0 == hard_negatives.mine(table, table.limit(0)).count()


def test_language_model(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 12)  # the other words are joined
    model = language_model.fit(docs.where("doc_id % 5 > 0"))
    scored = language_model.score(docs, model)
    assert scored.columns == ["doc_id", "text", "id", "n_tokens", "n_known", "base_score", "score"]
    rows = scored.collect()
    words = {r.doc_id: [*re.findall("[^\x20\x09-\x0d]+", (r.text or "").translate(LOWER)), None] for r in rows}
    seen = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    assert (model.vocabulary.tokens, model.vocabulary.words) == (seen.total(), len(seen))
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(seen[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in own))
    held_out = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id > 5]
    assert len(rows) == docs.count() and all(r.score <= 0 for r in rows)
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_probabilities_add_up(spark, docs):
    network = language_model.fit(docs).network
    context = np.array([0, 3, 1, 200], np.int16)
    every = [np.exp(language_model.log_probabilities(network, np.append(context, np.int16(i)))[0]) for i in range(len(network.bias))]
    assert sum(every) == pytest.approx(1, abs=1e-4)


def test_language_model_without_texts(spark, docs):
    model = language_model.fit(docs.limit(0))
    assert {r.base_score for r in language_model.score(docs, model).collect()} == {0.0}
    assert language_model.score(docs.limit(0), model).count() == 0
