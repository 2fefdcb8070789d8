"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from skyfact.llm import ranked_search
from skyfact.llm.common import word_lists
from skyfact.llm.ranked_search import ranked_documents, score_item

DOCS = "doc_id long, text string, item_id int, score string, n int"
ITEMS = "item_id long, text string, doc_id int"


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, k):
    texts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(t) for _, t in texts), sum(t.total() for _, t in texts)
    df = Counter(w for _, t in texts for w in t)
    rows = []
    for item_id, item in items:
        scored = []
        for doc_id, tf in texts:
            m = 75 + 25 * tf.total() * n_docs // n_terms
            held = [w for w in words(item) if w in tf]
            parts = [10**9 * tf[w] // (1000 * tf[w] + 12 * m) for w in held]
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * p for w, p in zip(held, parts))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:k], 1)]
    return sorted(rows, key=str)


def test_matches_scoring_every_document(spark, monkeypatch):
    """Made-up texts: nulls, empty ones, ties, repeated rows, capitals outside
    ASCII, a long text, and items in several blocks."""
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", 60)
    rng = random.Random(3)
    vocabulary = [f"W{int(rng.paretovariate(0.6))}x" for _ in range(400)] + ["Éa", "éa", "b_c", "the", "the", "the"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 60])))) for i in range(400)]
    docs += [(900, None), (901, " ,\n"), (None, docs[3][1]), (3, docs[3][1]), (902, "the w5x, " * 3000), (-4, docs[5][1])]
    items = [(i, " ".join(rng.choices(vocabulary, k=9))) for i in range(12)] + [(50, None), (51, "nowhere"), (0, "the w1x the"), (None, "w2x")]
    got = ranked_documents(
        spark.createDataFrame([(*d, 1, "s", 2) for d in docs], DOCS).repartition(3), spark.createDataFrame([(*i, 7) for i in items], ITEMS), k=5
    )
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, 5)


def test_no_accumulators_once_new_documents_cannot_win():
    rare = (np.array([2, 5]), np.array([90, 80]))
    common = (np.arange(10), np.full(10, 7))
    assert score_item([rare, common], 10, 2, 0).tolist() == [0, 0, 97, 0, 0, 87, 0, 0, 0, 0]
    assert score_item([common, rare], 10, 2, 0).tolist() == [7, 7, 97, 7, 7, 87, 7, 7, 7, 7]
    assert not score_item([common], 10, 2, 8).any()


def test_word_lists_cut_between_words():
    text = b" ab cde  f" + b"g" * 20 + b" h "
    assert [w for size in (1, 4, 99) for part in word_lists(text, size) for w in part] == 3 * text.split()
    assert max(len(part) for part in word_lists(b"a " * 50, 10)) <= 6


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert ranked_documents(docs, items).count() == 0
    assert ranked_documents(docs, spark.createDataFrame([(1, "a b", 1)], ITEMS)).count() == 0
    assert ranked_documents(spark.createDataFrame([(1, "a b", 1, "s", 2)], DOCS), items).count() == 0
