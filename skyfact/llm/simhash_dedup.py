"""Near-duplicates by SimHash and vantage-point trees.

Each text is reduced to a 64-bit fingerprint. A vantage-point tree splits the
distinct fingerprints by their Hamming distance from chosen points. By the
triangle inequality two fingerprints that lie at most ``radius`` bits apart
differ by no more than ``radius`` in their distance from any point, so copying
the narrow band just outside a split into the inner part brings every close
pair together in some shard. A first tree deals all fingerprints; shards that
are still large are split again by trees of their own, each grown and applied in
the task that streams the shard. Small shards are then searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import staged
from skyfact.llm.components import connected_components
from skyfact.sources.tables import read_table

# Vantage points tried for each split, and the size below which a part is
# compared in full.
TRIED_POINTS = 8
FULL_COMPARE = 1024
# Fingerprints aimed at in one shard, the size above which a shard is split
# again, and the most shards that one tree makes.
SHARD_SIZE = 4096
LARGE_SHARD = 16 * SHARD_SIZE
MOST_SHARDS = 4096
# Fingerprints that a tree is grown from, for each shard wanted.
SAMPLED = 32


def simhash(text: bytes, words_per_shingle: int = 3) -> int:
    """The unsigned SimHash of a UTF-8 text over its word shingles.

    A-Z are lower-cased; words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - k + 1)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fp`` of every row of ``docs``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.array([simhash(t, words_per_shingle) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(text).alias("fp"))


def choose_split(points: np.ndarray, radius: int) -> tuple[int, int] | None:
    """The vantage point and distance that split ``points`` best, or None if
    no split makes both parts clearly smaller."""
    best, least = None, 0.95 * len(points) ** 1.5
    for vantage in points[:: max(1, len(points) // TRIED_POINTS)][:TRIED_POINTS]:
        upto = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + radius))
        inner, outer = upto[radius:], len(points) - upto[: 65]
        cost = inner[:65] ** 1.5 + outer**1.5
        cut = int(np.argmin(cost))
        if cost[cut] < least and outer[cut]:
            best, least = (int(vantage), cut), cost[cut]
    return best


def grow_tree(points: np.ndarray, radius: int, leaf: float) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree as rows (vantage, cut, inner row, outer row).
    A negative row -n-1 is shard n."""
    rows: list = []
    shards = 0

    def grow(part: np.ndarray) -> int:
        nonlocal shards
        split = choose_split(part, radius) if len(part) > leaf else None
        if split is None:
            shards += 1
            return -shards
        at = len(rows)
        rows.append(None)
        away = np.bitwise_count(part ^ np.uint64(split[0]))
        rows[at] = (*split, grow(part[away <= split[1] + radius]), grow(part[away > split[1]]))
        return at

    return rows if grow(points) == 0 and rows else []


def shards_of(points: np.ndarray, tree: list, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``points`` and the shards they belong to. A point just
    outside a cut also goes to the inner part."""
    if not tree:
        return np.arange(len(points)), np.zeros(len(points), np.int64)
    rows, shards, todo = [], [], [(0, np.arange(len(points)))]
    while todo:
        node, members = todo.pop()
        if node < 0:
            rows.append(members)
            shards.append(np.full(len(members), -node - 1))
            continue
        vantage, cut, inner, outer = tree[node]
        away = np.bitwise_count(points[members] ^ np.uint64(vantage))
        todo += [(inner, members[away <= cut + radius]), (outer, members[away > cut])]
    return np.concatenate(rows), np.concatenate(shards)


def _full_compare(points: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Link each member of a group of close fingerprints to its smallest id.
    Walks outwards from each unvisited point, so a group of n gives n - 1
    links, not all its pairs."""
    lonely = np.empty(len(points), bool)
    step = max(1, FULL_COMPARE**2 // max(1, len(points)))
    for at in range(0, len(points), step):
        near = np.bitwise_count(points[at : at + step, None] ^ points) <= radius
        lonely[at : at + step] = near.sum(axis=1) == 1
    points, ids = points[~lonely], ids[~lonely]
    while len(points):
        todo, group, points, ids = [points[0]], [ids[:1]], points[1:], ids[1:]
        while todo and len(points):
            near = np.bitwise_count(points ^ todo.pop()) <= radius
            todo.extend(points[near])
            group.append(ids[near])
            points, ids = points[~near], ids[~near]
        members = np.concatenate(group)
        root = members.min()
        yield members[members != root], np.full(len(members) - 1, root)


def close_links(points: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, id) that connect the same points as all pairs of distinct
    ``points`` at most ``radius`` bits apart would."""
    found, todo = [(ids[:0], ids[:0])], [(points, ids)]
    while todo:
        part, own = todo.pop()
        split = choose_split(part, radius) if len(part) > FULL_COMPARE else None
        if split is None:
            found.extend(_full_compare(part, own, radius))
            continue
        away = np.bitwise_count(part ^ np.uint64(split[0]))
        for side in (away <= split[1] + radius, away > split[1]):
            todo.append((part[side], own[side]))
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _dealt(batch: pa.RecordBatch, tree: list, radius: int) -> pa.RecordBatch:
    """The fingerprints of ``batch`` under the number of each shard they go to."""
    rows, shards = shards_of(batch.column("fp").to_numpy().view(np.uint64), tree, radius)
    return pa.RecordBatch.from_arrays(
        [pa.array(shards), batch.column("fp").take(rows), batch.column("rep").take(rows)], ["shard", "fp", "rep"]
    )


def small_shards(shards: DataFrame, radius: int) -> DataFrame:
    """``shards`` (``shard``, ``fp``, ``rep``) with the large ones split until
    none is left that a split makes clearly smaller."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = [], 0
        for batch in batches:
            first.append(batch)
            seen += len(batch)
            if seen >= SAMPLED * MOST_SHARDS:
                break
        shard, held = (first[0].column(c)[0].as_py() for c in ("shard", "held"))
        wanted = min(MOST_SHARDS, 1 + held // SHARD_SIZE)
        points = np.concatenate([b.column("fp").to_numpy() for b in first]).view(np.uint64)
        tree = grow_tree(points, radius, len(points) / wanted)
        for batch in chain(first, batches):
            part = _dealt(batch, tree, radius)
            same = [pa.array(np.full(len(part), v)) for v in (shard, not tree)]
            yield pa.RecordBatch.from_arrays([same[0], *part.columns, same[1]], ["shard", "part", "fp", "rep", "whole"])

    ready = []
    while True:
        sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("held"))
        large = staged(sizes.where(F.col("held") > LARGE_SHARD), "large-shards")
        if large.isEmpty():
            return reduce(DataFrame.union, ready, shards)
        ready.append(shards.join(large, "shard", "left_anti"))
        parts = shards.join(large, "shard").groupBy("shard").applyInArrow(split, "shard long, part long, fp long, rep long, whole boolean")
        parts = staged(parts.select(F.xxhash64("shard", "part").alias("shard"), "fp", "rep", "whole"), "shard-parts")
        ready.append(parts.where("whole").drop("whole"))
        shards = parts.where("NOT whole").drop("whole")


def fingerprint_links(reps: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints (columns
    ``fp``, ``rep``) that connect all pairs at most ``radius`` bits apart."""
    size = reps.count()
    wanted = min(MOST_SHARDS, 1 + size // SHARD_SIZE)
    sample = reps.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(SAMPLED * wanted).toPandas()["fp"]
    tree = grow_tree(sample.to_numpy(np.int64).view(np.uint64), radius, len(sample) / wanted)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _dealt(batch, tree, radius)

    def link(shard: pa.Table) -> pa.Table:
        points = shard.column("fp").to_numpy().view(np.uint64)
        a, b = close_links(points, shard.column("rep").to_numpy(), radius)
        return pa.table({"a": a, "b": b})

    shards = staged(reps.select("fp", "rep").mapInArrow(route, "shard long, fp long, rep long"), "shards")
    return small_shards(shards, radius).groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in ``radius`` bits or
    fewer, directly or through other documents.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable, its own included.

    Ids are integers. A missing text counts as empty; texts without words have
    fingerprint zero and are linked like any others. A row without an id gets
    its group's ``component_id``, or null if no row with the same fingerprint
    has an id. Other columns are ignored.
    """
    prints = staged(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    reps = staged(prints.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct-prints")
    groups = connected_components(fingerprint_links(reps, radius))
    labels = staged(
        reps.join(groups, F.col("rep") == F.col("node"), "left").select(
            "fp", F.coalesce("component", "rep").alias("component_id")
        ),
        "print-components",
    )
    return prints.join(labels, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
