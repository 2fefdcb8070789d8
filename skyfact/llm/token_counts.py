"""Token counts of the sections of a text.

A text is encoded once as a whole, so counts add up to what a model would see.
Byte-level tokens spell the text without gaps; the running sum of their
lengths gives every token's span, which is joined to the spans of the sections.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from skyfact.llm.byte_bpe import SPLIT, WHITE, load_ranks
from skyfact.llm.common import text_slices
from skyfact.sources.tables import read_table


# The library can't split very long white space. All of it but its last
# character, which goes with the word after it, is one piece.
LONG_SPACE = re.compile(f"[{WHITE}]{{100000,}}")


class Tokenizer:
    """The public library's encoding of whole texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.texts = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        tokens, start = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            tokens += self.texts.encode_ordinary(text[start : space.start()]) + self.pieces.encode_ordinary(text[space.start() : end])
            start = end
        return tokens + self.texts.encode_ordinary(text[start:])


def section_token_counts(
    docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", separator: str = "\n"
) -> DataFrame:
    """Count the tokens of every text by section. A section ends after each
    ``separator`` and at the end of the text.

    Returns one row per input row: ``doc_id``, ``n_tokens``, and for the
    sections in order ``section_chars`` and ``section_tokens``. A token that
    crosses a boundary belongs to the section in which it starts, so the
    sections' counts add up to ``n_tokens``.

    A missing text counts as empty, which is one section without tokens. Other
    columns are ignored. ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken``
    in the folder that TOKENIZER_DIR names.
    """
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def sections(tokenizer: Tokenizer, sizes: np.ndarray, text: str) -> tuple[int, list[int], np.ndarray]:
        parts = text.split(separator)
        parts[:-1] = [p + separator for p in parts[:-1]]
        spans = sizes[tokenizer.encode(text)]
        token_starts = np.cumsum(spans) - spans
        starts = np.cumsum([0] + [len(p.encode()) for p in parts[:-1]])
        found = np.bincount(np.searchsorted(starts, token_starts, "right") - 1, minlength=len(parts))
        return len(spans), [len(p) for p in parts], found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        sizes = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            sizes[rank] = len(token)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in text_slices(texts, 4_000_000):
                total, chars, tokens = zip(*(sections(tokenizer, sizes, t) for t in texts[start:end]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(total), *(pa.array(x, pa.list_(pa.int32())) for x in (chars, tokens))],
                    ["doc_id", "n_tokens", "section_chars", "section_tokens"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"doc_id {kind}, n_tokens long, section_chars array<int>, section_tokens array<int>"
    )


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return section_token_counts(read_table(spark, data_dir, "documents"))
