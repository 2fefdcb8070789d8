"""The corpus pipeline on the given documents with rows added for the test."""

import pytest

from tests.conftest import data_root

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pipeline_keeps_clean_documents(spark):
    folder = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    passage = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    clean = "une phrase propre et sans copie " + " ".join(f"mot{i}x" for i in range(300))
    added = [
        (-1, None, "fr"), (-2, "12 %", "fr"), (-3, clean, None), (-4, clean.upper(), "fr"), (-5, clean.replace(" ", "  "), "fr"),
        (-6, f"avant {passage} après", "fr"), (None, clean[::-1], "fr"),
    ]
    rows = spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang in added], docs.schema)
    kept, before = docs.union(rows), None
    for _, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns[: len(docs.columns)] == docs.columns
        assert 0.5 * before.count() < kept.count() <= before.count()
    got = {r.doc_id: r for r in kept.where("doc_id < 0 OR doc_id IS NULL").collect()}
    assert set(got) == {-5, None}
    assert all(r.decoded.decode() == r.text and r.lang == "fr" for r in got.values())
