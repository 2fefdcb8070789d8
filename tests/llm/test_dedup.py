"""Exact and near duplicates against direct comparisons of all texts."""

import hashlib
import random

import numpy as np
import pytest

from skyfact.llm import exact_dedup, simhash_dedup
from skyfact.llm.components import connected_components
from skyfact.llm.simhash_dedup import close_links, simhash
from skyfact.sources.tables import read_table
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

DOCS = "doc_id long, text string, kept string, fp string, component_id int"


def ascii_lower(text):
    return (text or "").encode().lower()


@pytest.fixture
def odd_docs(spark):
    """Made-up rows: nulls, empty and very long texts, copies, clashing
    column names, one repeated row."""
    long_text = "word. " * 50_000
    texts = [None, "", "A b", "a B", "É a", "é a", "É A", long_text, long_text.upper(), "x" * 30_000, "a b", " \t\n"]
    rows = [(i, t, "x", None, i) for i, t in enumerate(texts)] + [(2, "A b", "x", None, 2), (None, "lone", "x", None, 0)]
    return spark.createDataFrame(rows, DOCS), rows


def test_exact_duplicates_of_odd_rows(odd_docs):
    docs, rows = odd_docs
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_duplicates(docs).collect()}
    for doc_id, text, *_ in rows:
        same = [i for i, t, *_ in rows if ascii_lower(t) == ascii_lower(text)]
        r = got[doc_id, hashlib.sha256(ascii_lower(text)).hexdigest()]
        keep = max(same, key=lambda i: -1 if i is None else i)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), doc_id == keep)


def test_exact_duplicates_match_full_comparison(spark):
    folder = f"{data_root()}/sf0.01"
    got = exact_dedup.document_exact_duplicates(spark, folder)
    want = duck(folder).sql(exact_dedup.EXACT_DUPLICATES_SQL)
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


def test_a_shared_identifier_is_noticed(spark, monkeypatch):
    texts = spark.createDataFrame([("a b",), ("c d",), ("c d",)], "text string")
    assert not exact_dedup._has_clash(texts, 0)
    monkeypatch.setattr(exact_dedup, "_identifier", lambda chunk, salt: exact_dedup.F.lit("same"))
    assert exact_dedup._has_clash(texts, 0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash_dedup.near_duplicates(empty).count() == 0


def components(n, linked):
    label = list(range(n))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return [root(i) for i in range(n)]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(60, 99), (120, 110), (7, 7)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(90)]
    want = components(300, links)
    linked = {i for a, b in links if a != b for i in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, want[i]) for i in sorted(linked)]


@pytest.mark.parametrize("spread", [2**64 - 1, 0xFFFF0FF])
def test_close_links_lose_no_pair(spread):
    """Random fingerprints with planted neighbours, scattered and crowded."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64 - 1, 5000, np.uint64, endpoint=True) & np.uint64(spread)
    flips = np.uint64(1) << rng.integers(0, 64, (1500, 2)).astype(np.uint64)
    points = np.unique(np.concatenate([base, base[:1500] ^ flips[:, 0] ^ flips[:, 1]]))
    ids = rng.permutation(len(points))
    near = np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points) <= 2, 1))
    a, b = close_links(points, ids, 2)
    assert components(len(points), zip(a, b)) == components(len(points), ids[near])


@pytest.mark.parametrize("limits", [(60, 960, 4096), (20, 60, 4)])
def test_near_duplicates_match_comparison_of_all_pairs(spark, monkeypatch, limits):
    """With one tree, and with few shards a tree, so that shards are split again."""
    for name, value in zip(("SHARD_SIZE", "LARGE_SHARD", "MOST_SHARDS"), limits):
        monkeypatch.setattr(simhash_dedup, name, value)
    docs = read_table(spark, f"{data_root()}/sf0.01", "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    ids = sorted(texts)
    prints = np.array([simhash((texts[i] or "").encode()) for i in ids], np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1))
    want = {i: (f"{p:016x}", ids[c]) for i, p, c in zip(ids, prints.tolist(), components(len(ids), near))}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == want


def test_large_shards_are_split_again(spark, monkeypatch):
    """Scattered fingerprints end in small shards, a crowd that no split helps
    stays together, and no close pair is separated."""
    for name, value in (("SHARD_SIZE", 50), ("LARGE_SHARD", 200), ("MOST_SHARDS", 4)):
        monkeypatch.setattr(simhash_dedup, name, value)
    rng = np.random.default_rng(8)
    scattered = rng.integers(0, 2**63 - 1, 3000, np.int64)
    near = scattered[:300] ^ (1 << rng.integers(0, 62, 300))
    crowd = np.int64(5 << 40) ^ np.array([1 << i | 1 << j for i in range(30) for j in range(i)])
    points = np.unique(np.concatenate([scattered, near, crowd]))
    rows = spark.createDataFrame([(0, int(p), i) for i, p in enumerate(points)], "shard long, fp long, rep long")
    shards = {}
    for r in simhash_dedup.small_shards(rows, 2).collect():
        shards.setdefault(r.shard, set()).add(r.fp)
    assert set().union(*shards.values()) == set(points.tolist())
    crowded = set(crowd.tolist())
    assert max(len(s - crowded) for s in shards.values()) <= 200
    assert all(any({a, b} <= s for s in shards.values()) for a, b in zip(scattered[:300].tolist(), near.tolist()))


def test_simhash_of_short_texts():
    from xxhash import xxh64_intdigest

    assert simhash(b" \n") == 0
    assert simhash(b"One  TWO") == xxh64_intdigest(b"one two", 42)
    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash(b"A b\tc D") == hashes[0] & hashes[1]


def test_near_duplicates_of_odd_rows(odd_docs):
    docs, _ = odd_docs
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert {got[i].component_id for i in (0, 1, 11)} == {0}
    assert {got[i].component_id for i in (2, 3, 10)} == {2}
    assert got[8].component_id == 7
    assert got[None].component_id is None
