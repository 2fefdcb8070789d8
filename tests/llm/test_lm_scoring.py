"""Language-model scores: the byte model against a plain walk through counted
contexts, base scores against counting by hand, and held-out compression."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyfact.llm import lm_scoring
from skyfact.llm.lm_scoring import END, ORDER, build_contexts, document_scores, score_documents, text_grams
from tests.conftest import data_root


def plain_ppm(training, text):
    """Score one text by walking from the longest context to shorter ones."""
    follow = defaultdict(Counter)
    pad = bytes([END]) * ORDER
    for t in training:
        data = pad + t + bytes([END])
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                follow[data[i - k : i]][data[i]] += 1
    data, total = pad + text + bytes([END]), 0.0
    for i in range(ORDER, len(data)):
        excluded, chance = set(), 1.0
        for k in range(ORDER, -1, -1):
            seen = {s: n for s, n in follow[data[i - k : i]].items() if s not in excluded}
            if not seen:
                continue
            weight = sum(seen.values()) + len(seen)
            if data[i] in seen:
                chance *= seen[data[i]] / weight
                break
            chance *= len(seen) / weight
            excluded |= set(seen)
        else:
            chance /= 256 - len(excluded)
        total += math.log10(chance)
    return total


@pytest.mark.parametrize("held", [0, 20, lm_scoring.FREQUENT_GRAMS])
def test_scores_equal_a_plain_walk(spark, monkeypatch, held):
    monkeypatch.setattr(lm_scoring, "FREQUENT_GRAMS", held)
    training = ["abracadabra abra", "", "cadabra é", "banana band"]
    texts = ["abra", "", "zebra \x00", "cab banana é" * 90]
    docs, known = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, training))
    got = {r.doc_id: r.score for r in score_documents(docs, known).collect()}
    assert [got[i] for i in range(4)] == pytest.approx([plain_ppm([k.encode() for k in training], t.encode()) for t in texts])


def test_next_bytes_share_all_probability():
    codes, counts = np.unique(text_grams([b"abracadabra abra", b"", b"banana band"]), return_counts=True)
    model = build_contexts(codes, counts, ORDER)
    for context in (b"abra", b"zbra", b"xxxa", b"\0\0\0\0", b"\xff\xff\xff\xff"):
        assert model.chances((int.from_bytes(context) << 8) + np.arange(256))[0].sum() == pytest.approx(1)


def test_rare_contexts_count_in_a_large_corpus(spark):
    """A sentence seen once among many others is still recognised."""
    common, rare = "the same old line again and again. " * 2000, "Quixotic jackdaws vex my sphinx of black quartz."
    docs = spark.createDataFrame([(1, common), (2, rare)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_documents(docs, docs).collect()}
    assert got[2] == pytest.approx(plain_ppm([common.encode().lower(), rare.encode().lower()], rare.encode().lower()))


def test_document_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 500)
    folder = f"{data_root()}/sf0.01"
    texts = {r.doc_id: (r.text or "").encode().lower() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held_out[i] for w in [*t.split(), None])
    total, kinds = counts.total(), len(counts)
    rows = document_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        tokens = [*texts[r.doc_id].split(), None]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(tokens), total)
        assert r.n_known == sum(t in counts for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
    size = sum(len(texts[r.doc_id]) for r in rows if r.held_out)
    assert -sum(r.score for r in rows if r.held_out) * math.log2(10) / size < 3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "a b" * 50_000, 2), (2, "x", 2)], "doc_id long, text string, row int")
    rows = score_documents(docs, docs).collect()
    assert len(rows) == 4 and all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    untrained = score_documents(docs, docs.limit(0)).collect()
    assert {r.n_known for r in untrained} == {0} and max(r.score for r in untrained) == pytest.approx(-math.log10(256))
    assert score_documents(docs.limit(0), docs).count() == 0
