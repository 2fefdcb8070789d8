"""Language identification: sums over segmentations against enumeration, and
accuracy on documents that the model has not seen."""

import math
from collections import defaultdict

import numpy as np
import pytest

from skyfact.llm.language_id import STRAY, WORD_START, Lattice, PieceModel, document_languages, fit_languages, with_language
from tests.conftest import data_root

WEIGHTS = {f"{WORD_START}a": 0.2, "b": 0.1, "ab": 0.05, f"{WORD_START}ab": 0.03, "ba": 0.07, "a": 0.3}


def segmentations(text):
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if text[:n] in WEIGHTS or n == 1:
            yield from ([text[:n], *rest] for rest in segmentations(text[n:]))


def test_sums_over_all_segmentations():
    words, pieces = ["ababba", "b", "xab"], list(WEIGHTS)
    column = np.array([*WEIGHTS.values()])
    model = PieceModel(["x", "y"], pieces, np.column_stack([column, column / 2]), np.zeros(2))
    scores, want = model.word_scores(words), defaultdict(float)
    for word, score, copies in zip(words, scores, (3, 1, 2)):
        ways = [(w, math.prod(WEIGHTS.get(p, STRAY) for p in w)) for w in segmentations(WORD_START + word)]
        total = sum(p for _, p in ways)
        assert math.isclose(score[0], math.log(total))
        for way, p in ways:
            for piece in way:
                want[piece] += copies * p / total
    got = Lattice(pieces, words).expected(np.array([3, 1, 2]), np.append(column, STRAY)[:, None])
    assert got[:-1] == pytest.approx([want[p] for p in pieces])


def test_held_out_accuracy(spark):
    folder = f"{data_root()}/sf0.1"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(truth, "doc_id").collect()
    assert len(rows) == truth.count() and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(r.lang_pred == r.lang for r in held_out) / len(held_out) > 0.98


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 ½ !", "en"), (4, "der die das " * 50, "de"), (5, "the and of " * 50, "en")]
    rows += [(6, "the and", None), (7, "and" * 40_000, "en"), (8, "語" * 3000, None), (5, "the and of " * 50, "en"), (None, "der die", "de")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    model = fit_languages(docs)
    got = [(r.doc_id, r.identified.lang_pred) for r in with_language(docs, model).collect()]
    assert [p for _, p in got][:7] == ["und", "und", "und", "de", "en", "en", "en"] and got[-1] == (None, "de")
    unlabelled = fit_languages(docs.where("lang IS NULL"))
    assert {r.identified.lang_pred for r in with_language(docs, unlabelled).collect()} == {"und"}
    assert with_language(docs.limit(0), fit_languages(docs.limit(0))).count() == 0
