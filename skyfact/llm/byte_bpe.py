"""Byte-level BPE encoding and decoding with recursive DuckDB queries.

Spark hands each task batches of documents. A text is cut into the pieces that
the tokenizer's split pattern gives, and the pieces that a task has not met
before become rows of token positions, one per byte. A recursive query joins
neighbouring positions with the merge table and contracts each piece's
leftmost pair of least rank until no pair can merge. Decoding joins token ids
with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import text_slices
from skyfact.sources.tables import read_table

# The split pattern of the vocabulary's public tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space that is followed by anything but white space always begins a piece,
# so texts can be cut there first and the parts remembered.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART_START = re.compile(f" (?=[^{WHITE}])")
INNER_SPACE = re.compile(f" (?:[{WHITE}]|$)")

# Parts that a task remembers before it starts afresh; bounds its memory.
MOST_REMEMBERED = 400_000
# Pieces above this many bytes are encoded in overlapping windows of that size,
# so many at a time.
LONG_PIECE = 64
WINDOWS = 2_000
# Larger windows may merge several equal pairs in one round, and so many of those
# rounds are kept in memory at once.
ROUNDS = 64

# Whether all occurrences of a pair in a piece may be merged at once: merging
# one must not create a pair of lower rank.
MERGE_TABLE = """
CREATE TABLE merge AS
WITH user_ranks AS (SELECT tok, min(t) AS least FROM (SELECT l AS tok, t FROM pair UNION ALL SELECT r, t FROM pair) GROUP BY tok)
SELECT l, r, t, coalesce(least > t, true) AS safe FROM pair LEFT JOIN user_ranks ON tok = t"""

# ``part`` holds one row per token position: piece number, place in the order
# of all positions, token id. Each round merges one pair of every piece;
# finished pieces come out with ``done``.
CONTRACT = """
WITH RECURSIVE step(piece, place, tok, done) AS (
  SELECT piece, place, tok, false FROM part
  UNION ALL (
    WITH pairs AS MATERIALIZED (
      SELECT piece, place, tok, next_place, t::BIGINT << 32 | place AS key
      FROM (SELECT *, lead(tok) OVER o AS next_tok, lead(piece) OVER o AS next_piece, lead(place) OVER o AS next_place
            FROM step WHERE NOT done WINDOW o AS (ORDER BY place)) p
      LEFT JOIN merge m ON m.l = p.tok AND m.r = p.next_tok AND next_piece = piece
    ), least AS (SELECT piece, min(key) AS low, arg_min(next_place, key) AS gone FROM pairs GROUP BY piece)
    SELECT piece, place, CASE WHEN key = low THEN (low >> 32)::INTEGER ELSE tok END, low IS NULL
    FROM pairs JOIN least USING (piece) WHERE place IS DISTINCT FROM gone
  )
)
SELECT piece, place, tok, done FROM step WHERE done ORDER BY place"""

# The same for larger windows: a round merges every second pair of each run of
# the least pair where that is safe, and else the leftmost pair.
CONTRACT_LONG = f"""
WITH RECURSIVE step(round, piece, place, tok, done) AS (
  SELECT 0, piece, place, tok, false FROM part
  UNION ALL (
    WITH pairs AS MATERIALIZED (
      SELECT round, piece, place, row, tok, t, safe
      FROM (SELECT *, lead(tok) OVER o AS next_tok, lead(piece) OVER o AS next_piece, row_number() OVER o AS row
            FROM step WHERE NOT done AND round < {ROUNDS} WINDOW o AS (ORDER BY place)) p
      LEFT JOIN merge m ON m.l = p.tok AND m.r = p.next_tok AND next_piece = piece
    ), least AS (
      SELECT piece, min(t::BIGINT << 32 | row) AS low FROM pairs GROUP BY piece
    ), hits AS (
      SELECT *, coalesce(t = low >> 32 AND (safe OR row = low & 4294967295), false) AS hit FROM pairs JOIN least USING (piece)
    ), chosen AS (
      SELECT *, hit AND (row - coalesce(max(CASE WHEN NOT hit THEN row END) OVER (ORDER BY place), 0)) % 2 = 1 AS merged
      FROM hits
    )
    SELECT round + 1, piece, place, CASE WHEN merged THEN t ELSE tok END, low IS NULL
    FROM (SELECT *, lag(merged, 1, false) OVER (ORDER BY place) AS gone FROM chosen) WHERE NOT gone
  )
)
SELECT piece, place, tok, done FROM step WHERE done OR round = {ROUNDS} ORDER BY place"""

DECODE = """
SELECT doc, array_to_string(list_select((FROM spelling), list(tok + 1 ORDER BY place)), '') AS chars
FROM ids GROUP BY doc"""


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token and id per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Numbered(dict):
    """Numbers its keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BytePairCodec:
    """Encodes and decodes texts in one task. Bytes are held in the database
    as the characters U+0000 to U+00FF."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "chars": [t.decode("latin-1") for t in ranks]})
        halves = ((ranks.get(t[:n]), ranks.get(t[n:]), rank) for t, rank in ranks.items() for n in range(1, len(t)))
        pairs = np.array([h for h in halves if None not in h], np.int32).reshape(-1, 3)
        self._query(MERGE_TABLE, pair=pa.table(dict(zip("lrt", pairs.T.copy()))))
        self._query(
            "CREATE TABLE spelling AS SELECT list(chars ORDER BY i) FROM range((SELECT max(id) + 1 FROM token)) r(i) "
            "LEFT JOIN token ON id = i",
            token=vocabulary,
        )
        self._forget()

    def _forget(self) -> None:
        """Start afresh: numbered parts, and where the tokens of each lie."""
        self.parts = Numbered()
        self.tokens = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def _query(self, sql: str, **tables: pa.Table) -> duckdb.DuckDBPyConnection:
        for name, table in tables.items():
            self.db.register(name, table)
        return self.db.execute(sql)

    def _merge(self, pieces: list[bytes], contract: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in order, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        part = {
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
            "place": np.arange(lengths.sum(), dtype=np.int32),
            "tok": self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)],
        }
        finished = []
        while len(part["piece"]):
            rows = self._query(contract, part=pa.table(part)).fetchnumpy()
            done = rows.pop("done")
            finished.append({k: v[done] for k, v in rows.items()})
            part = {k: v[~done] for k, v in rows.items()}
        piece = np.concatenate([self.byte_ids[:0], *(rows["piece"] for rows in finished)])
        tokens = np.concatenate([self.byte_ids[:0], *(rows["tok"] for rows in finished)])
        return tokens[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))

    def _merge_in_windows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The tokens of long pieces, in time that grows with their length.

        Tokens are right if every two neighbours are what their own bytes give.
        So where two overlapping windows have a token in common, the tokens up to
        it from the first and those after it from the second are right together.
        Windows that share no token are joined to one and encoded again.
        """
        step = LONG_PIECE // 2
        spans = [[(at, min(at + LONG_PIECE, len(p))) for at in range(0, len(p) - step, step)] for p in pieces]
        known: dict[bytes, np.ndarray] = {}
        merged: dict[int, np.ndarray] = {}
        while len(merged) < len(pieces):
            left = [i for i in range(len(pieces)) if i not in merged]
            new = list({pieces[i][a:b] for i in left for a, b in spans[i]} - known.keys())
            for some, contract in (([t for t in new if len(t) <= LONG_PIECE], CONTRACT), ([t for t in new if len(t) > LONG_PIECE], CONTRACT_LONG)):
                for at in range(0, len(some), WINDOWS):
                    tokens, counts = self._merge(some[at : at + WINDOWS], contract)
                    known.update(zip(some[at : at + WINDOWS], np.split(tokens, np.cumsum(counts)[:-1])))
            for i in left:
                joined, tokens = self._join_windows(spans[i], [known[pieces[i][a:b]] for a, b in spans[i]])
                if len(joined) == len(spans[i]):
                    merged[i] = tokens
                spans[i] = joined
        return [merged[i] for i in range(len(pieces))]

    def _join_windows(self, spans: list[tuple[int, int]], windows: list[np.ndarray]) -> tuple[list[tuple[int, int]], np.ndarray]:
        """The spans left after joining neighbours that share no token, and the
        tokens of all windows one after the other, right if none was joined."""
        joined, parts, before, start = [], [], None, -1
        for (begin, end), tokens in zip(spans, windows):
            # Each token's place in the piece, and its id.
            own = begin + np.cumsum(self.sizes[tokens]) - self.sizes[tokens] << 32 | tokens
            if before is not None:
                common = np.intersect1d(before[before >= begin << 32], own, assume_unique=True)
                if not len(common):
                    joined[-1], before = (joined[-1][0], end), None
                    continue
                cut = common[len(common) // 2]
                parts.append(before[(before > start) & (before <= cut)])
                start = cut
            joined.append((begin, end))
            before = own
        if before is not None:
            parts.append(before[before > start])
        return joined, (np.concatenate(parts or [self.starts[:0]]) & 0xFFFFFFFF).astype(np.int32)

    def _learn(self, parts: list[str]) -> None:
        """Remember the tokens of ``parts``, the newest numbered parts."""
        numbers = Numbered()
        cut = [[numbers[p] for p in self.split.findall(p[1:] if p[:1] == " " else " " + p)] for p in parts]
        pieces = [p.encode() for p in numbers]
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int32)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens, starts, lengths = whole, np.arange(len(pieces)), np.ones(len(pieces), np.int64)
        at = np.flatnonzero((whole < 0) & (size <= LONG_PIECE))
        more, lengths[at] = self._merge([pieces[i] for i in at], CONTRACT)
        long = np.flatnonzero((whole < 0) & (size > LONG_PIECE))
        windowed = self._merge_in_windows([pieces[i] for i in long])
        lengths[long] = list(map(len, windowed))
        at = np.concatenate([at, long])
        starts[at] = len(tokens) + np.cumsum(lengths[at]) - lengths[at]
        tokens = np.concatenate([tokens, more, *windowed])
        per_part = np.fromiter(map(len, cut), np.int64, len(cut))
        order = np.fromiter(chain.from_iterable(cut), np.int64, per_part.sum())
        before = np.concatenate([[0], np.cumsum(lengths[order])])
        ends = before[np.cumsum(per_part)]
        begins = np.concatenate([[0], ends[:-1]])
        self.starts = np.concatenate([self.starts, begins + len(self.tokens)])
        self.lengths = np.concatenate([self.lengths, ends - begins])
        self.tokens = np.concatenate([self.tokens, tokens[runs(starts[order], lengths[order])]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text.

        Parts are remembered without the space before them; the first part of
        a text has none and is told apart by one.
        """
        if len(self.parts) > MOST_REMEMBERED:
            self._forget()
        known, numbers = len(self.parts), []
        for text in texts:
            parts = PART_START.split(text) if INNER_SPACE.search(text) else text.split(" ")
            parts[0] = " " + parts[0]
            numbers.append(np.fromiter(map(self.parts.__getitem__, parts), np.int64, len(parts)))
        if len(self.parts) > known:
            self._learn(list(islice(self.parts, known, None)))
        return [self.tokens[runs(self.starts[n], self.lengths[n])] for n in numbers]

    def decode(self, encoded: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of token ids stands for."""
        tokens = np.concatenate([self.byte_ids[:0], *encoded])
        doc = np.repeat(np.arange(len(encoded), dtype=np.int32), [len(e) for e in encoded])
        ids = pa.table({"doc": doc, "place": np.arange(len(tokens), dtype=np.int32), "tok": tokens})
        texts = [b""] * len(encoded)
        for at, chars in self._query(DECODE, ids=ids).fetchall():
            texts[at] = chars.encode("latin-1")
        return texts


def encode_documents(
    docs: DataFrame, ranks_path: str | None = None, text_col: str = "text", batch_chars: int = 1_500_000
) -> DataFrame:
    """``docs`` with the token ids of every text and what they decode to.

    Adds ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers)
    and ``decoded`` (bytes); columns of these names are replaced. The ids are
    those that byte-level BPE with the ranks of ``ranks_path`` gives, without
    special tokens. ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names. A missing text counts as empty and has no
    tokens. A task works on about ``batch_chars`` characters at a time.
    """
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    added = {"n_tokens": "long", "token_ids": "binary", "decoded": "binary"}
    kept = docs.select(*[c for c in docs.columns if c not in added])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            for start, end in text_slices(texts, batch_chars):
                ids = codec.encode(texts[start:end])
                part = batch.slice(start, end - start)
                packed = [i.astype("<u4").tobytes() for i in ids]
                columns = [pa.array(map(len, ids), pa.int64()), pa.array(packed, pa.binary()), pa.array(codec.decode(ids), pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"{k} {v}" for k, v in added.items())])
    return kept.mapInArrow(encode, schema)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and
    of the text that they decode to."""
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
