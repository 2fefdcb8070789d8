"""Language-model scores by prediction by partial matching (PPM).

The model counts what follows every byte context of up to four bytes. A byte is
predicted from the longest context known; if it never followed there, the model
escapes to the next shorter context, in which bytes already ruled out are
excluded. Escapes get as much weight as a context has seen different bytes.

A byte with the four before it is called a gram here. Every task holds the
scores of the most frequent grams, in a table of fixed size. The other grams of
the texts are scored from the full counts, which stay in Spark, and joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import in_training_share, staged, text_slices
from skyfact.sources.tables import read_table

ORDER = 4
# Contexts up to this length have at most 2**24 next bytes in all, so every task
# can hold their counts.
SHORT = 2
# A byte that UTF-8 never uses ends each text and fills the context before it.
END = 0xFF
# Grams whose scores every task holds, and the hash tables for them: each takes
# the grams that found their place in the one before it occupied.
FREQUENT_GRAMS = 1_000_000
TABLES = [(21, 0x9E3779B97F4A7C15), (19, 0xC2B2AE3D27D4EB4F), (17, 0x165667B19E3779F9), (17, 0x85EBCA77C2B2AE63)]
# Every task holds the counts of words that make up at least one in
# ``COMMON_WORDS`` words, of which there are no more than that, if not longer.
COMMON_WORDS = 1_000_000
LONGEST_COMMON = 64
SLICE_BYTES = 1_000_000


def text_grams(texts: list[bytes]) -> np.ndarray:
    """Each byte and end of ``texts`` with the ``ORDER`` bytes before it, as one
    number; text by text, one more than it has bytes."""
    gap = bytes([END]) * ORDER
    stream = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    codes = np.zeros(len(stream) - ORDER, np.int64)
    for back in range(ORDER, -1, -1):
        codes = codes << 8 | stream[ORDER - back : len(stream) - back]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + ORDER)
    counted = np.ones(len(codes), bool)
    for extra in range(1, ORDER):
        counted[ends - extra] = False
    return codes[counted]


def _values_at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or 0; ``keys`` ascend."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Contexts:
    """What follows the contexts of one length. ``codes`` are contexts with the
    next byte last; longer contexts before them are ignored."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, length: int, shorter: Contexts | None):
        self.mask, self.shorter = (1 << 8 * (length + 1)) - 1, shorter
        self.codes, at = np.unique(codes & self.mask, return_inverse=True)
        self.counts = np.bincount(at, counts, len(self.codes))
        self.contexts, at = np.unique(self.codes >> 8, return_inverse=True)
        self.total = np.bincount(at, self.counts, len(self.contexts))
        self.kinds = np.bincount(at, minlength=len(self.contexts))
        if shorter:
            # What the next shorter context has besides the bytes seen here.
            suffixes = self.contexts & shorter.mask >> 8
            seen = np.bincount(at, shorter.count(self.codes), len(self.contexts))
            self.other_total = _values_at(shorter.contexts, shorter.total, suffixes) - seen
            self.other_kinds = _values_at(shorter.contexts, shorter.kinds, suffixes) - self.kinds

    def count(self, codes: np.ndarray) -> np.ndarray:
        return _values_at(self.codes, self.counts, codes & self.mask)

    def chances(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each last byte after the bytes before it, and after an
        escape from the context of this length."""
        own = (codes & self.mask) >> 8
        total, kinds = (_values_at(self.contexts, v, own) for v in (self.total, self.kinds))
        if self.shorter:
            unknown, escaped = self.shorter.chances(codes)
            other, other_kinds = (_values_at(self.contexts, v, own) for v in (self.other_total, self.other_kinds))
            weight, count = np.maximum(other + other_kinds, 1), self.shorter.count(codes)
            escaped = np.where(count > 0, count / weight, np.where(other_kinds > 0, other_kinds / weight, 1) * escaped)
        else:
            unknown = escaped = 1 / np.maximum(1, 256 - kinds)
        weight, count = np.maximum(total + kinds, 1), self.count(codes)
        return np.where(total > 0, np.where(count > 0, count, kinds * escaped) / weight, unknown), escaped


def build_contexts(codes: np.ndarray, counts: np.ndarray, longest: int, shorter: Contexts | None = None, shortest: int = 0) -> Contexts:
    """Contexts of ``shortest`` to ``longest`` bytes, on top of ``shorter``."""
    for length in range(shortest, longest + 1):
        shorter = Contexts(codes, counts, length, shorter)
    return shorter


class GramScores:
    """Scores of frequent grams by hash."""

    def __init__(self, codes: np.ndarray, scores: np.ndarray):
        self.tables = []
        for bits, factor in TABLES:
            slots = self._slots(codes, bits, factor)
            keys, values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
            keys[slots] = codes
            placed = keys[slots] == codes
            values[slots[placed]] = scores[placed]
            codes, scores = codes[~placed], scores[~placed]
            self.tables.append((keys, values))

    @staticmethod
    def _slots(codes: np.ndarray, bits: int, factor: int) -> np.ndarray:
        return (codes.astype(np.uint64) * np.uint64(factor) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each gram, or 0, and the places of those not held."""
        found, left = np.zeros(len(codes)), np.arange(len(codes))
        for (bits, factor), (keys, values) in zip(TABLES, self.tables):
            slots = self._slots(codes[left], bits, factor)
            hit = keys[slots] == codes[left]
            found[left[hit]] = values[slots[hit]]
            left = left[~hit]
        return found, left


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each gram (``code``, ``n``) occurs in the binary column
    ``text``, with A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            own = batch.column(0).to_pylist()
            for start, end in text_slices(own, SLICE_BYTES):
                more, n = np.unique(text_grams([t.lower() for t in own[start:end]]), return_counts=True)
                codes, at = np.unique(np.concatenate([codes, more]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(codes)).astype(np.int64)
                if len(codes) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([codes, counts], ["code", "n"])
                    codes, counts = codes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([codes, counts], ["code", "n"])

    return texts.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def short_contexts(grams: DataFrame) -> Contexts:
    """The contexts of up to ``SHORT`` bytes in counted grams."""
    last = F.col("code").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    counted = grams.groupBy(last.alias("code")).agg(F.sum("n").alias("n")).toPandas()
    return build_contexts(counted["code"].to_numpy(np.int64), counted["n"].to_numpy(np.int64), SHORT)


def frequent_grams(grams: DataFrame) -> DataFrame:
    """The most frequent grams, no more than ``FREQUENT_GRAMS``."""
    size = F.floor(F.log2("n") * 8)
    least, held = None, 0
    for step in sorted(grams.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += step["count"]
        if held > FREQUENT_GRAMS:
            break
        least = step["size"]
    return grams.where(size >= least if least is not None else F.lit(False))


def score_grams(wanted: DataFrame, grams: DataFrame, short) -> DataFrame:
    """``code`` and ``score``, the base-10 log probability of the last byte, for
    distinct wanted grams. ``short`` is the broadcast of the short contexts.

    Grams that share their longer contexts meet in one task: those with the same
    three bytes before the last, at most 2**16 counted ones.
    """
    middle = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            end = len(codes)
            if batch is not None:
                codes, counts = (np.concatenate([a, b.to_numpy()]) for a, b in zip((codes, counts), batch.columns))
                shared = codes >> 8 & (1 << 8 * (SHORT + 1)) - 1
                end = int(np.argmax(shared == shared[-1])) if len(codes) else 0
            own, n = codes[:end], counts[:end]
            codes, counts = codes[end:], counts[end:]
            asked = own[n == 0]
            if len(asked):
                known = build_contexts(own[n > 0], n[n > 0], ORDER, short.value, SHORT + 1)
                yield pa.RecordBatch.from_arrays([asked, np.log10(known.chances(asked)[0])], ["code", "score"])

    both = grams.select("code", "n").union(wanted.select("code", F.lit(0).cast("long")))
    return both.repartition(middle).sortWithinPartitions(middle).mapInArrow(score, "code long, score double")


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (``word``, ``c``) occurs in the binary column ``text``,
    with A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(text.lower().split())
                if len(words) > 250_000:
                    yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(words.values(), pa.int64())], ["word", "c"])
                    words.clear()
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(words.values(), pa.int64())], ["word", "c"])

    return texts.select("text").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` by models learned from ``training``.

    Returns one row per input row: ``doc_id``; ``n_tokens``, its words and one
    end; ``n_known``, those that occur in the training texts; ``train_tokens``;
    ``base_score``, the log probability of the tokens by their smoothed
    frequencies; and ``score``, that of the text by the byte model. Logarithms
    are to base 10; A-Z are lower-cased; words are separated by ASCII white
    space. A missing text counts as empty. Without training texts every byte
    is equally likely. Other columns are ignored.

    Frequent words and grams are looked up in tables of fixed size that every
    task holds; all others are joined with the full counts.
    """

    def as_bytes(rows: DataFrame, *keep) -> DataFrame:
        return rows.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), *keep)

    sources = as_bytes(training)
    counts = staged(word_counts(sources), "word-counts")
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    total, kinds = words + ends, distinct + bool(ends)
    common = counts.where((F.col("c") * COMMON_WORDS >= words) & (F.octet_length("word") <= LONGEST_COMMON))
    spark = docs.sparkSession
    grams = staged(gram_counts(sources), "byte-grams")
    short = spark.sparkContext.broadcast(short_contexts(grams))
    held = score_grams(frequent_grams(grams), grams, short).toPandas()
    held = GramScores(held["code"].to_numpy(np.int64), held["score"].to_numpy(float))
    shared = spark.sparkContext.broadcast(({bytes(w): c for w, c in common.collect()}, held))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, scores = shared.value
        for batch in batches:
            whole = batch.column(0).to_pylist()
            for start, end in text_slices(whole, SLICE_BYTES):
                texts, rows = [t.lower() for t in whole[start:end]], []
                for text in texts:
                    own = Counter(text.split())
                    seen = np.array([(n, frequent[w]) for w, n in own.items() if w in frequent], float).reshape(-1, 2)
                    rare = {w: n for w, n in own.items() if w not in frequent}
                    rows.append((own.total() + 1, int(seen[:, 0].sum()), float(seen[:, 0] @ np.log10(seen[:, 1] + 1)), list(rare), list(rare.values())))
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
                codes, sizes = text_grams(texts), np.fromiter(map(len, texts), np.int64, len(texts)) + 1
                found, left = scores.find(codes)
                # Text number and gram in one number, so that each pair is sent once.
                bits = 8 * (ORDER + 1)
                pairs, repeats = np.unique(np.repeat(np.arange(len(texts)), sizes)[left] << bits | codes[left], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs >> bits, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(start, end - start) for c in batch.columns[1:]), *map(pa.array, zip(*rows), kinds),
                     np.add.reduceat(found, np.cumsum(sizes) - sizes),
                     *(pa.ListArray.from_arrays(cuts, pa.array(v, pa.int64())) for v in (pairs & (1 << bits) - 1, repeats))],
                    ["doc_id", "row", "n_tokens", "known", "logs", "rare", "times", "score", "grams", "repeats"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    scored = staged(
        as_bytes(docs, F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row")).mapInArrow(
            score, f"doc_id {kind}, row long, n_tokens long, known long, logs double, rare array<binary>, times array<long>, score double, "
            "grams array<long>, repeats array<long>"
        ),
        "scored-texts",
    )
    words_left = (
        scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
        .select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("n"))
        .join(counts, "word")
        .select("row", "n", (F.col("n") * F.log10(F.col("c") + 1)).alias("logs"), F.lit(0.0).alias("score"))
    )
    grams_left = scored.select("row", F.explode(F.arrays_zip("grams", "repeats")).alias("g")).select("row", F.col("g.grams").alias("code"), "g.repeats")
    gram_scores = staged(score_grams(grams_left.select("code").distinct(), grams, short), "gram-scores")
    rare = (
        words_left.union(grams_left.join(gram_scores, "code").select("row", F.lit(0).cast("long"), F.lit(0.0), F.col("repeats") * F.col("score")))
        .groupBy("row")
        .agg(F.sum("n").alias("more"), F.sum("logs").alias("more_logs"), F.sum("score").alias("more_score"))
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    return scored.drop("rare", "times", "grams", "repeats").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from those outside the
    held-out seventh."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training = in_training_share(F.col("doc_id"), 7)
    scores = score_documents(docs, docs.where(training))
    return scores.select("doc_id", (~training).alias("held_out"), *scores.columns[1:])
