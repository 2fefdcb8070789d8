"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfact.session import fresh_work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below the shared checkpoint
    folder, and read back. Cuts the lineage, so a lost executor costs one
    step, and tells Spark the real size of the table for its join choice."""
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    ``lower`` is much faster than ``translate`` and does the same unless the
    text holds a capital letter outside A-Z.
    """
    other_capitals = text.rlike(r"[^\x00-\x7F&&[\p{IsUppercase}\p{Lt}]]")
    return F.when(other_capitals, F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def in_training_share(doc_id: Column, modulus: int, held_out: int = 2) -> Column:
    """Whether a document is used for learning: the CRC-32 of its id as text,
    modulo ``modulus``, is not ``held_out``. A missing id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % modulus != held_out


def text_slices(texts: Sequence, size: int) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs (start, end) of about ``size`` characters
    or bytes, so that a task's memory depends on ``size`` and its longest text."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held >= size:
            yield start, end
            start, held = end, 0
    if start < len(texts):
        yield start, len(texts)


def word_lists(text: bytes, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The words of a text whose only white space is the space character, in
    order, in lists of about ``size`` bytes: a very long text is never held as
    one list of words."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
