"""Exact duplicates by content-defined chunk recipes.

Every text is cut into chunks at places that its own content decides. Equal
chunks are reduced to one identifier each, and two texts are equal when their
ordered identifier lists, their recipes, are. Long texts therefore cross the
network at most once, as distinct chunks, however many copies there are; what
is grouped and joined afterwards are short lists of 16-byte identifiers.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import ascii_lower, staged
from skyfact.sources.tables import read_table

# A chunk ends at the first sentence or line end after 255 characters, and
# after 4,096 characters at the latest.
CHUNK = r"(?s).{255}[^.!?\n]{0,3840}[.!?\n]?|.{1,255}"


def _identifier(chunk: Column, salt: int) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(F.lit(f"{salt}:"), chunk), 256)), 1, 16)


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _has_clash(texts: DataFrame, salt: int) -> bool:
    """Whether two different chunks of ``texts`` share an identifier. Distinct
    chunks are found by comparing their full content."""
    distinct = (
        texts.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
        .select(_identifier(F.col("chunk"), salt).alias("id"), "chunk")
        .groupBy("id", "chunk")
        .agg(F.lit(1).alias("one"))
    )
    return not distinct.groupBy("id").agg(F.count("one").alias("n")).where("n > 1").isEmpty()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    the group, which stays), ``group_size``, ``kept`` and ``text_sha256`` (hex
    digest of the text with A-Z lower-cased, in UTF-8).

    A missing text counts as empty, and empty texts are equal to each other.
    Rows that share id and text count separately in ``group_size`` and are
    kept or dropped together. A missing id is smaller than any other; a group
    of missing ids is kept. Other columns are ignored.

    Identifiers are verified over the whole corpus: should two different
    chunks ever share one, all identifiers are made anew with another salt.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text")
    )
    salt = next(s for s in count() if not _has_clash(texts, s))
    recipes = staged(
        texts.select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(_chunks(F.col("text")), lambda c: _identifier(c, salt)).alias("recipe"),
        ),
        "recipes",
    )
    repeated = staged(
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "repeated-recipes",
    )
    found = recipes.join(repeated, "recipe", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, and which of each group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


# Reference SQL (DuckDB): groups of equal texts, compared in full.
EXACT_DUPLICATES_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
), g AS (SELECT t, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY t)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(t) AS text_sha256
FROM d JOIN g USING (t)"""
