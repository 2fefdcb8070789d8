"""Prepares a table of documents for language-model training.

Each stage takes the documents that the one before it kept, and all but the
last return them with unchanged columns. ``run`` writes every stage's result
before the next one starts, so a failure costs one stage.

Documents with an id that occurs more than once stay or go together; documents
without an id are never dropped as duplicates or for leaked passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.byte_bpe import encode_documents
from skyfact.llm.common import in_training_share, staged
from skyfact.llm.decontamination import find_passages
from skyfact.llm.exact_dedup import exact_duplicates
from skyfact.llm.language_id import UNKNOWN, fit_languages, with_language
from skyfact.llm.simhash_dedup import near_duplicates
from skyfact.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``, which are written first so that
    Spark knows whether they are few enough to send to every task."""
    return docs.join(staged(dropped.select("doc_id").distinct(), "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without any recognisable language, and name the language of
    those that lack it."""
    model = fit_languages(docs.where(in_training_share(F.col("doc_id"), 4)))
    found = with_language(docs, model).where(F.col("identified.lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "identified.lang_pred")).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest document, by id, of each group with equal texts."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the oldest document, by id, of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return _without(docs, find_passages(docs, read_table(spark, data_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text, and the text that they decode to."""
    return encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
