"""The set similarity join against comparing all pairs of documents."""

import random

import pyarrow.parquet as pq
import pytest

from skyfact.llm import jaccard_join
from skyfact.llm.jaccard_join import document_overlaps, overlapping_documents
from tests.conftest import data_root

DOCS = "doc_id long, text string, n long, key string, component_id int"


def shingles(text, k=3):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def all_pairs(docs, percent=90):
    """(doc_id, set size, component) of every row; ids are unique."""
    sets = [(i, shingles(t)) for i, t in docs]
    label = {i: i for i, _ in docs}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    by_size = sorted((s for s in sets if s[1]), key=lambda s: len(s[1]))
    for at, (i, x) in enumerate(by_size):
        for j, y in by_size[at + 1 :]:
            if 100 * len(x) < percent * len(y):
                break
            if root(i) != root(j) and 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return sorted((i, len(s), root(i)) for i, s in sets)


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1])] = [f"n{rng.random()}"] * rng.choice([0, 1])
    return " ".join(words)


@pytest.mark.parametrize("group, counted_below", [(20_000, 1 << 62), (3, 1 << 62), (8, 0)])
def test_matches_all_pairs(spark, monkeypatch, group, counted_below):
    """Made-up texts: light and heavy edits of common originals, edits of
    edits, passages that many share, short, empty and missing texts."""
    monkeypatch.setattr(jaccard_join, "GROUP", group)
    monkeypatch.setattr(jaccard_join, "COUNTED_BELOW", counted_below)
    rng = random.Random(11)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \n", "A b", "a\tB", "a b c", "a b", "É b c", "é b c", "long " * 50_000]
    for length in (30, 60, 100, 200):
        for _ in range(3):
            words = rng.choice([passage, []]) + [f"w{rng.randrange(150)}" for _ in range(length)]
            copies = [edited(rng, words, rng.choice([0, 1, 1, 2, 3, 4, 6])) for _ in range(25)]
            texts += copies + [edited(rng, rng.choice(copies).split(), rng.choice([1, 2])) for _ in range(25)]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    got = overlapping_documents(spark.createDataFrame([(*d, 0, "x", 1) for d in docs], DOCS))
    want = all_pairs(docs)
    assert len({c for *_, c in want}) < len(want) - 100
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_documents(spark, folder):
    rows = pq.read_table(f"{data_root()}/{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    got = sorted(map(tuple, document_overlaps(spark, f"{data_root()}/{folder}").collect()))
    assert got == all_pairs([(r["doc_id"], r["text"]) for r in rows])


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (9, "A B c d"), (None, "other text here"), (4, "x y z")]
    got = overlapping_documents(spark.createDataFrame([(*r, 0, "x", 1) for r in rows], DOCS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 1, None), (4, 1, 4)], key=str)


def test_empty_table(spark):
    assert overlapping_documents(spark.createDataFrame([], DOCS)).count() == 0
