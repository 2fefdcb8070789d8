"""Finds passages of a benchmark in documents, edited copies included.

Windows start at every word of a passage, and in documents at words that their
own neighbourhood selects, so a copy of a few words has one too. A random walk through a window
repeats or skips characters in a way that depends on the characters alone;
after an insertion or deletion two walks soon fall into step again, so windows
at a small edit distance become strings at a small Hamming distance. Samples
of a few positions of those strings are compared by hash, often enough to meet
the wanted recall. Each match is then checked by exact edit distance over the
whole passage.

The benchmark is taken in blocks of bounded size, each of which every task
holds in full. Documents are neither shuffled nor collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import text_slices
from skyfact.sources.tables import read_table

# In documents one window starts in every run of this many words, at the word of
# least hash.
ANCHOR_RUN = 4
# Steps of a walk through a window, about two per character, for passages of
# normal length and for those of fewer than so many bytes; sampled positions.
STEPS = 48
SHORT = 80
SHORT_STEPS = 30
SAMPLED = 8
WALKS = 2
# Share of positions at which the walks of a passage and its copy agree when
# the copy has about one edit in thirty characters.
AGREEMENT = 0.85
RECALL = 0.98
# Pairs that share a sample walk on through the whole passage, at most this
# many steps, and are checked exactly if so large a share of positions agrees.
# Unrelated texts agree in about a tenth.
PASSAGE_STEPS = 200
LIKELY = 0.5
# Least edit similarity of a copy: one minus edits over the passage's length.
SIMILARITY = 0.8
# Text of the benchmark that tasks hold at a time.
BLOCK_BYTES = 4_000_000


def normalise(text: str | None) -> bytes:
    """UTF-8 text with A-Z lower-cased and single spaces between words."""
    return b" ".join((text or "").encode().lower().split())


def edits_within(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where
    that part ends. Bit-parallel: one step per character of ``text``."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        equal = at.get(c, 0)
        carry = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(carry | up) & full, up & carry
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        equal |= down
        up, down = fall | ~(equal | carry | rise) & full, rise & (equal | carry)
        best = min(best, (edits, end))
    return best


def _word_starts(joined: np.ndarray) -> np.ndarray:
    return np.flatnonzero(joined[:-PASSAGE_STEPS] == 32) + 1


class PassageIndex:
    """Hashed samples of the walks of a block of benchmark passages."""

    def __init__(self, items: list[tuple[object, str]], similarity: float = SIMILARITY, recall: float = RECALL):
        self.ids = [i for i, _ in items]
        self.texts = [normalise(text) for _, text in items]
        self.similarity = similarity
        rng = np.random.default_rng(11)
        self.moves = rng.integers(0, 2, (WALKS, PASSAGE_STEPS, 256)).astype(np.int64)
        repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED) / WALKS)
        short = np.array([len(t) < SHORT for t in self.texts], bool)
        # Windows fit the passages: short ones need samples of their own.
        kinds = [(steps, kind) for steps, kind in ((STEPS, ~short), (SHORT_STEPS, short)) if kind.any()]
        self.samples = [[(np.sort(rng.choice(steps, SAMPLED, False)), kind) for steps, kind in kinds for _ in range(repeats)] for _ in range(WALKS)]
        joined, starts = self._join(self.texts)
        anchors = _word_starts(joined)[: None if items else 0]
        owner = np.searchsorted(starts, anchors, "right") - 1
        lengths = np.array([len(t) for t in self.texts], np.int64)
        ahead = starts[owner] + lengths[owner] - anchors
        fits = ahead >= np.where(short[owner], SHORT_STEPS, STEPS) // 2
        anchors, owner = anchors[fits], owner[fits]
        self.owner, self.offset = owner, anchors - starts[owner]
        self.ends = starts[owner] + lengths[owner]
        self.anchors, self.joined = anchors, joined
        self.tables = []
        kinds = [kind for samples in self.samples for _, kind in samples]
        for kind, keys in zip(kinds, self._keys(joined, anchors)):
            order = np.flatnonzero(kind[owner])
            order = order[np.argsort(keys[order], kind="stable")]
            keys = keys[order]
            taken = np.zeros(2**20, bool)
            taken[self._slot(keys)] = True
            self.tables.append((taken, keys, order))

    @staticmethod
    def _join(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Texts one after the other, each behind a space, and their starts."""
        joined = np.frombuffer(b" " + b" ".join(texts) + b" " * (PASSAGE_STEPS), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        return joined, np.cumsum(lengths) - lengths + 1

    @staticmethod
    def _anchors(joined: np.ndarray) -> np.ndarray:
        """Word starts whose next eight bytes have the least hash among some
        ``ANCHOR_RUN`` consecutive words."""
        words = _word_starts(joined)
        ahead = np.ndarray(len(joined) - 7, "<u8", joined.tobytes(), strides=(1,))
        hashes = ahead[words] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
        if len(words) < ANCHOR_RUN:
            return words[:0]
        least = np.lib.stride_tricks.sliding_window_view(hashes, ANCHOR_RUN)
        least = reduce(np.minimum, (least[:, i] for i in range(ANCHOR_RUN)))
        chosen = np.zeros(len(words), bool)
        for i in range(ANCHOR_RUN):
            chosen[i : i + len(least)] |= hashes[i : i + len(least)] == least
        return words[chosen]

    def _walk(self, number: int, joined: np.ndarray, anchors: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where a walk from every anchor stands at each step, and what it sees."""
        at = anchors.copy()
        for move in self.moves[number, :steps]:
            seen = joined[at]
            yield at, seen
            at += move[seen]

    def _agreement(self, joined: np.ndarray, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Share of equal positions in the walks of a text and a passage, from
        an anchor of each to the end of the passage."""
        equal, steps = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int32)
        ends = self.ends[rows]
        mine = self._walk(0, self.joined, self.anchors[rows], PASSAGE_STEPS)
        for (at, want), (_, seen) in zip(mine, self._walk(0, joined, anchors, PASSAGE_STEPS)):
            inside = at < ends
            steps += inside
            equal += inside & (seen == want)
        return equal / np.maximum(steps, 1)

    def _keys(self, joined: np.ndarray, anchors: np.ndarray) -> Iterator[np.ndarray]:
        """For every walk and sample, one 64-bit key per anchor."""
        for number, samples in enumerate(self.samples):
            walk = [seen for _, seen in self._walk(number, joined, anchors, STEPS)]
            for sample, _ in samples:
                key = np.zeros((len(anchors), 8), np.uint8)
                for column, step in enumerate(sample):
                    key[:, column] = walk[step]
                yield key.view(np.uint64)[:, 0]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """Passages found: text number, passage number, edits, first and last
        word of the copy. The best place for each text and passage."""
        own = [normalise(t) for t in texts]
        joined, starts = self._join(own)
        anchors = self._anchors(joined)
        pairs = [np.empty(0, np.int64)]
        for (taken, keys, rows), found in zip(self.tables, self._keys(joined, anchors)):
            maybe = np.flatnonzero(taken[self._slot(found)])
            low = np.searchsorted(keys, found[maybe])
            count = np.searchsorted(keys, found[maybe], "right") - low
            row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs.append(np.repeat(maybe, count) << 32 | rows[row])
        pair = np.unique(np.concatenate(pairs))
        anchor, row = anchors[pair >> 32], pair & 0xFFFFFFFF
        likely = self._agreement(joined, anchor, row) >= LIKELY
        anchor, row = anchor[likely], row[likely]
        return self._verified(own, starts, anchor, self.owner[row], self.offset[row])

    def _verified(self, own: list[bytes], starts: np.ndarray, anchor, item, offset) -> list[tuple[int, int, int, int, int]]:
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried: dict[tuple[int, int], list[int]] = {}
        doc = np.searchsorted(starts, anchor, "right") - 1
        for d, i, begin in zip(doc.tolist(), item.tolist(), (anchor - starts[doc] - offset).tolist()):
            passage = self.texts[i]
            slack = int(len(passage) * (1 - self.similarity)) + 1
            before = tried.setdefault((d, i), [])
            if best.get((d, i), (1,))[0] == 0 or any(abs(begin - b) <= slack // 2 for b in before[-4:]):
                continue
            before.append(begin)
            low = max(0, begin - slack)
            region = own[d][low : max(0, begin) + len(passage) + slack]
            at = region.find(passage)
            if at >= 0:
                edits, end = 0, low + at + len(passage)
            else:
                chars = passage.decode()
                text = region.decode(errors="ignore")
                edits, end = edits_within(chars, text)
                if edits > (1 - self.similarity) * len(chars):
                    continue
                end = low + len(text[:end].encode())
            first = own[d].count(b" ", 0, max(0, end - len(passage)))
            found = (edits, first, own[d].count(b" ", 0, end))
            best[d, i] = min(best.get((d, i), found), found)
        return [(d, i, *found) for (d, i), found in best.items()]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    block, held = [], 0
    for item_id, text in benchmark.select(id_col, text_col).toLocalIterator():
        block.append((item_id, text))
        held += len(text or "") + 100
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    yield block


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark passages that occur in documents with an edit similarity of
    0.8 or more.

    Returns one row per document and passage found: ``doc_id``, ``item_id``,
    ``edits``, ``similarity``, and ``first_word`` and ``last_word`` of the
    closest copy (words of the document from 0; about, for edited copies).
    Case of A-Z and the kind and amount of white space are ignored.

    Passages shorter than 40 characters or five words are too short to show a
    leak and never match, nor do missing texts. Equal passages are all
    reported; a repeated document row is reported for each row.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, edits long, similarity double, first_word long, last_word long"
    wanted = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def search(block: list[tuple[object, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(shared.value)
            for batch in batches:
                ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
                for start, end in text_slices([t or "" for t in texts], 1_000_000):
                    found = index.search(texts[start:end])
                    doc, item, edits, first, last = np.array(found, np.int64).reshape(-1, 5).T
                    similarity = [1 - e / len(index.texts[i].decode()) for i, e in zip(item, edits)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(doc + start)),
                            pa.array([index.ids[i] for i in item], item_arrow),
                            *map(pa.array, (edits, np.array(similarity, float), first, last)),
                        ],
                        ["doc_id", "item_id", "edits", "similarity", "first_word", "last_word"],
                    )

        return wanted.mapInArrow(run, schema)

    item_arrow = benchmark.select(item_id_col).limit(0).toArrow().schema.field(0).type
    return reduce(DataFrame.union, map(search, _blocks(benchmark, item_id_col, item_text_col)))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
