"""Ranked search against a brute-force score of every document for every query, on small made-up rows."""

import math
import re

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents
from velocast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return [w.translate(LOWER) for w in TERM.findall(text or "")]


def ranked(docs, items, most):
    own = {i: words(t) for i, t in docs}
    n_docs, n_words = sum(bool(w) for w in own.values()), sum(map(len, own.values()))
    out = []
    for item, text in items:
        scores = {}
        for term in set(words(text)):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in w for w in own.values()) + 1)))
            for doc, w in own.items():
                if tf := w.count(term):
                    m = 50 + (50 * len(w) * n_docs) // n_words
                    scores[doc] = scores.get(doc, 0) + weight * (10**9 * tf // (1000 * tf + 20 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:most]
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(best)]
    return out


def made_up(seed, n, longest):
    draw = np.random.default_rng(seed)
    stock = ["the", "The", "of", "İx", "ß", "día", "a1", "x-y", "tail", "Rare", "b", "c", "d", "e f", "日本"]
    share = 1 / np.arange(1, len(stock) + 1)
    return [" ".join(draw.choice(stock, draw.integers(0, longest), p=share / share.sum())) for _ in range(n)]


def test_every_query_finds_its_best_documents(spark, monkeypatch):
    texts = ODD_TEXTS + made_up(1, 150, 12) + ["the of tail"] * 9
    items = list(enumerate([None, "", "nowhere", *made_up(2, 20, 9), "the of tail"]))
    found = lexical_search.search(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = ranked(list(enumerate(texts)), items, 7)
    assert sorted(map(tuple, found.collect())) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 20)
    monkeypatch.setattr(lexical_search, "SLICE_SUMS", 100)
    found = lexical_search.search(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == expected


def test_shared_term_sets_are_summed_once():
    plan = lexical_search.SharedSums([[0, 1, 2, 3], [0, 1, 2, 4], [0, 1, 5], [5]], 6)
    assert plan.nodes > 6 and sum(map(len, plan.left)) < 12
    sums = np.zeros((plan.nodes, 3), dtype=np.int64)
    sums[:6] = np.arange(18).reshape(6, 3) ** 2
    expected = [sums[q].sum(axis=0).tolist() for q in ([0, 1, 2, 3], [0, 1, 2, 4], [0, 1, 5], [5])]
    assert [s.tolist() for s in plan.scores(sums)] == expected


def test_empty_tables_repeated_items_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "z"), (5, "y"), (6, "x"), (7, "w"), (8, "v")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", "a"), ("q", "b"), (None, "z")], "item_id string, text string")
    rows = lexical_search.search(docs, items).collect()
    assert [(r.rank, r.doc_id) for r in rows if r.item_id == "q"] == [(1, 3), (2, 3), (3, None)]
    assert [(r.rank, r.doc_id) for r in rows if r.item_id is None] == [(1, 4)]
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
