"""The best documents for each item of a query set, one term at a time.

A first pass over the documents keeps, of each, its length and how often it
holds the items' terms. Tasks then score their documents term by term, the
rarest first. A document gets an accumulator when it holds a term of the item.
Once all terms that remain cannot lift a new document to the score of the
k-th best, no more accumulators are made, and the existing ones are completed
exactly. So common words only touch documents that also hold a rare one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfact.llm.common import staged, word_lists
from skyfact.sources.tables import read_table

# Characters of items searched in one pass over the documents.
ITEM_BLOCK = 4_000_000

# ASCII letters and digits belong to terms, as do all bytes of other characters.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    return word_lists(text.translate(_TERM_BYTES))


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n`` and the counts ``tf`` of the
    numbered ``terms``, for every document with a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, found = 0, Counter()
                for words in terms(text.as_py()):
                    n += len(words)
                    found.update(map(numbers.get, words))
                del found[None]
                if n:
                    rows.append({"doc_id": doc_id, "n": n, "terms": list(found), "tf": list(found.values())})
            yield pa.RecordBatch.from_pylist(rows, schema)

    whole = pa.list_(pa.int32())
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", whole), ("tf", whole)])
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


def score_item(postings: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int) -> np.ndarray:
    """The scores of documents 0 to ``n_docs`` - 1 from one item's
    ``postings``, the rarest term first: for each the documents that hold it,
    and what it adds to their scores. Documents whose full score is below
    ``least`` or below the k-th best may get 0."""
    scores = np.zeros(n_docs, np.int64)
    rest = np.cumsum([0, *(gains.max(initial=0) for _, gains in reversed(postings))])[:0:-1]
    complete = False
    for (docs, gains), reach in zip(postings, rest):
        if not complete:
            if n_docs > k:
                least = max(least, int(np.partition(scores, n_docs - k)[n_docs - k]))
            complete = reach < least
        if complete:
            held = scores[docs] > 0
            docs, gains = docs[held], gains[held]
        scores[docs] += gains
    return scores


def _best(counts: DataFrame, items: list[Counter], weights: np.ndarray, rarest: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """For each item the ``k`` best documents of every task."""
    order = [sorted(item, key=lambda t: rarest[t]) for item in items]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64))] * len(items)
        for batch in batches:
            ids, unnamed = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("doc_id").is_null().to_numpy(False)
            length = 100 - 25 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
            held, tf = batch.column("terms"), batch.column("tf").flatten().to_numpy().astype(np.int64)
            docs, term = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy()), held.flatten().to_numpy()
            by_term = np.argsort(term, kind="stable")
            docs, term, tf = docs[by_term], term[by_term], tf[by_term]
            gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[docs]))
            start = np.searchsorted(term, np.arange(len(weights) + 1))
            for i, item in enumerate(items):
                postings = [(docs[start[t] : start[t + 1]], item[t] * gains[start[t] : start[t + 1]]) for t in order[i]]
                scores = score_item(postings, len(ids), k, int(best[i][0][-1]) if len(best[i][0]) == k else 0)
                found = np.flatnonzero(scores)
                both = [np.append(a, b) for a, b in zip(best[i], (scores[found], unnamed[found], ids[found]))]
                top = np.lexsort((both[2], both[1], -both[0]))[:k]
                best[i] = tuple(x[top] for x in both)
        for i, (scores, unnamed, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids, mask=unnamed), pa.array(scores)], ["item", "doc_id", "score"])

    return counts.select("doc_id", "n", "terms", "tf").where("size(terms) > 0").mapInArrow(score, "item long, doc_id long, score long")


def _search(docs: DataFrame, ids: list, texts: list[bytes], k: int) -> DataFrame:
    words = [Counter(w for part in terms(text) for w in part) for text in texts]
    numbers = {w: i for i, w in enumerate(dict.fromkeys(w for item in words for w in item))}
    counts = staged(_term_counts(docs, numbers), "term-counts")
    n_docs, n_terms = counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(numbers), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    items = [Counter({numbers[w]: q for w, q in item.items()}) for item in words]
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    return _best(counts, items, weights, df, n_docs, n_terms, k).join(names, "item")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that fit each item
    (``item_id``, ``text``) best: ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``, a BM25 score in whole numbers that is above 0.

    Terms are runs of ASCII letters, digits and any non-ASCII characters, with
    A-Z lower-cased. An item's repeated terms count each time. Equal scores
    rank by ascending ``doc_id``, missing ones last. A missing text has no
    terms; an item without known terms has no rows. Repeated documents rank
    separately, as do items that share an id. Other columns are ignored.

    Items are searched in blocks of four million characters, each with one
    pass over the documents, so their number is not limited by memory.
    """
    found, ids, texts = [], [], []
    for item_id, text in items.select(F.col("item_id").cast("long"), F.coalesce(F.col("text"), F.lit(""))).toLocalIterator():
        ids.append(item_id)
        texts.append(text.encode())
        if sum(map(len, texts)) > ITEM_BLOCK:
            found.append(_search(docs, ids, texts, k).withColumn("block", F.lit(len(found))))
            ids, texts = [], []
    if ids or not found:
        found.append(_search(docs, ids, texts, k).withColumn("block", F.lit(len(found))))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    place = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
