"""Documents that share most of their word shingles, found exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join orders all shingles, the rarest first. Linked sets then
have a common shingle near their beginnings, so an index of these suffices.
Relations between sets save most of the work:

* A set with enough shingles of its own can't link, whatever else it holds.
  This alone settles most documents from a quarter of their shingles.
* Index lists are made of blocks by set size, which know how far their sets
  reach from their position in them. A set skips the blocks, and so the lists,
  that can't hold a partner.
* The sets of a list are not compared with each other, but with one of them,
  its head. What each shares with another follows from their differences to
  the head, which are few when sets are highly similar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfact.llm.common import staged, word_lists
from skyfact.llm.components import connected_components
from skyfact.sources.tables import read_table

# Shingles whose number is below this, a quarter of all, are counted first.
COUNTED_BELOW = 1 << 62
# Most sets whose differences to one head are held in one task.
GROUP = 20_000

_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256)).lower()
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, words_per_shingle: int = 3) -> np.ndarray:
    """The distinct word shingles of a UTF-8 text as ascending 64-bit hashes.

    A-Z are lower-cased; words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; a text without words has none.
    """
    parts = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_lists(text.translate(_SPACES))]
    words = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    k = min(words_per_shingle, len(words))
    if not k:
        return words
    mixed = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD + words[i : len(words) - k + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _sets(docs: DataFrame, words_per_shingle: int, below: int | None) -> DataFrame:
    """``doc_id``, set size ``n``, ``key``, which equal sets share (null if
    empty), and the set's ``shingles``, or only those under ``below``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, held = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words_per_shingle)
                sizes.append(len(found))
                keys.append(hashlib.md5(found.tobytes()).digest() if len(found) else None)
                held.append((found if below is None else found[: np.searchsorted(found, np.uint64(below))]).view(np.int64))
            ends = np.cumsum([0, *map(len, held)], dtype=np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *held])))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), shingles]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "key", "shingles"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(read, "doc_id long, n long, key binary, shingles array<long>")


def _needed(n: Column, percent: int) -> Column:
    """Shingles that a set of ``n`` shares with any partner, at least."""
    return F.ceil(n * percent / 100)


def _similar(size_sum: Column, difference: Column, percent: int) -> Column:
    """Whether two sets link, from the sum of their sizes and the number of
    shingles that only one of them has."""
    return 100 * (size_sum - difference) >= percent * (size_sum + difference)


def _not_settled(prints: DataFrame, percent: int) -> DataFrame:
    """One document ``id`` and the ``key`` of every distinct set that may have
    a partner, judging by the shingles counted first."""
    named = prints.where("doc_id IS NOT NULL AND n > 0")
    distinct = named.groupBy("key").agg(F.min("doc_id").alias("id"), F.max("n").alias("n"))
    holders = named.select(F.xxhash64("key").alias("set"), F.explode("shingles").alias("shingle"))
    holders = holders.groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("other"))
    own = holders.where("set = other").groupBy("set").agg(F.count(F.lit(1)).alias("own"))
    found = distinct.join(own, F.xxhash64("key") == F.col("set"), "left")
    return found.where(F.coalesce("own", F.lit(0)) + _needed(F.col("n"), percent) <= F.col("n")).select("id", "key")


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """Index lists: for each ``list`` (a shingle) the sets ``id`` that may find
    a partner in it, and the ``place`` of the shingle in the set."""
    held = sets.select("id", "n", F.explode("shingles").alias("list"))
    shared = held.groupBy("list").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    of_set = Window.partitionBy("id", "n")
    own = F.col("n") - F.count(F.lit(1)).over(of_set)
    placed = held.join(shared, "list").select(
        "list", "id", "n", (own + F.row_number().over(of_set.orderBy("df", "list")) - 1).alias("place")
    )
    # Blocks hold sets whose sizes differ by less than a partner's may.
    block = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent)))
    entries = placed.where(F.col("place") + _needed(F.col("n"), percent) <= F.col("n"))
    entries = staged(entries.select("*", block.alias("block"), (F.col("n") - F.col("place")).alias("reach")), "index-entries")
    blocks = entries.groupBy("list", "block").agg(F.count(F.lit(1)).alias("sets"), F.min("n").alias("n"), F.max("reach").alias("reach"))
    lists = blocks.groupBy("list").agg(F.collect_list(F.struct("block", "sets", "n", "reach")).alias("blocks"))
    partner = f"""exists(blocks, b -> abs(b.block - block) <= 1 AND (b.sets > 1 OR b.block <> block)
        AND {100 + percent} * least(b.reach, reach) >= {percent} * (b.n + n))"""
    return entries.join(lists, "list").where(partner).select("list", "id", "place")


def _compared(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each set of a list with its ``head``, the set where the list's shingle
    comes first: sizes, the shingles that only one of both has, and whether
    they link."""
    heads = lists.groupBy("list").agg(F.min_by("id", F.struct("place", "id")).alias("head"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    pairs = staged(lists.join(heads, "list").where("id <> head").select("head", "id").distinct(), "head-pairs")
    head = sets.select(F.col("id").alias("head"), F.col("n").alias("head_n"), F.col("shingles").alias("head_shingles"))
    both = pairs.join(head, "head").join(sets, "id")
    differing = F.concat(F.array_except("shingles", "head_shingles"), F.array_except("head_shingles", "shingles"))
    found = both.select("head", "head_n", "id", "n", differing.alias("differing"))
    return staged(found.withColumn("linked", _similar(F.col("n") + F.col("head_n"), F.size("differing"), percent)), "compared-sets")


def links_by_difference(ids: np.ndarray, sizes: np.ndarray, linked: np.ndarray, differing: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links among the sets of one head that connect the same sets as all
    their links would, given those to the head.

    Two sets that both link to the head are connected already. A set that
    doesn't can only link to sets that differ from the head in the same way,
    since without a common difference both would be further apart than either
    is from the head. So only lists of common differences are read.
    """
    shingles, owner = np.concatenate(differing), np.repeat(np.arange(len(ids)), [len(d) for d in differing])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    away = np.array([len(d) for d in differing])
    group = np.where(linked, -1, np.arange(len(ids)))
    for i in np.flatnonzero(~linked):
        first, last = (np.searchsorted(shingles, differing[i], side) for side in ("left", "right"))
        common = np.zeros(len(ids), np.int64)
        for a, b in zip(first[last - first > 1], last[last - first > 1]):
            common[owner[a:b]] += 1
        apart, total = away + away[i] - 2 * common, sizes + sizes[i]
        near = (common > 0) & (100 * (total - apart) >= percent * (total + apart))
        for other in np.unique(group[near & (group != group[i])]):
            member = np.flatnonzero(near & (group == other))[0]
            yield int(ids[i]), int(ids[member])
            group[group == other] = group[i]


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same sets as all links would."""

    def derive(group: pa.Table) -> pa.Table:
        ids, sizes, linked = (group.column(c).to_numpy() for c in ("id", "n", "linked"))
        differing = [np.asarray(d.values) for d in group.column("differing")]
        found = list(links_by_difference(ids, sizes, linked, differing, percent))
        return pa.Table.from_pylist([{"a": a, "b": b} for a, b in found], pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    lists, links = staged(_index(sets, percent), "index-lists"), None
    while not lists.isEmpty():
        compared = _compared(lists, sets, percent)
        # Groups in which all link to the head are done.
        groups = compared.groupBy("head").agg(F.count(F.lit(1)).alias("sets"), F.count_if(~F.col("linked")).alias("unlinked"))
        rest = compared.join(groups.where("sets > 1 AND unlinked > 0"), "head")
        derived = rest.where(F.col("sets") <= GROUP).select("head", "id", "n", "linked", "differing").groupBy("head").applyInArrow(derive, "a long, b long")
        found = compared.where("linked").select(F.col("head").alias("a"), F.col("id").alias("b")).union(derived)
        links = found if links is None else links.union(found)
        # Larger groups are split into lists of sets with a common difference.
        parts = rest.where(F.col("sets") > GROUP).select("id", "linked", F.size("differing").alias("place"), "head", F.explode("differing").alias("shingle"))
        parts = parts.withColumn("list", F.xxhash64("head", "shingle"))
        open_lists = parts.groupBy("list").agg(F.count(F.lit(1)).alias("sets"), F.count_if(~F.col("linked")).alias("unlinked")).where("sets > 1 AND unlinked > 0")
        lists = staged(parts.join(open_lists, "list").select("list", "id", "place"), "index-lists")
    return sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0) if links is None else links


def overlapping_documents(docs: DataFrame, words_per_shingle: int = 3, percent: int = 90) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose sets of word shingles have
    a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the size of its
    set) and ``component_id``, the smallest id reachable, its own included.

    Ids are integers. A missing text counts as empty; texts without words are
    linked with nothing. Equal sets count as one. Rows that share an id are one
    document in the links. A row without an id gets the ``component_id`` of an
    equal set with one, or null. Other columns are ignored. Shingles are
    compared by 64-bit hashes, and a task holds one text's set at a time.
    """
    prints = staged(_sets(docs, words_per_shingle, COUNTED_BELOW), "shingle-counts")
    wanted = staged(_not_settled(prints, percent), "open-sets")
    texts = docs.join(wanted.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = _sets(texts, words_per_shingle, None).dropDuplicates(["key"]).join(wanted, "key")
    sets = staged(sets.select("id", "n", "shingles"), "shingle-sets")
    groups = connected_components(_links(sets, percent))
    distinct = prints.where("doc_id IS NOT NULL AND n > 0").groupBy("key").agg(F.min("doc_id").alias("id"))
    labels = staged(distinct.join(groups, F.col("id") == F.col("node"), "left").select("key", F.coalesce("component", "id").alias("component_id")), "set-components")
    return prints.join(labels, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their shingles."""
    return overlapping_documents(read_table(spark, data_dir, "documents"))
