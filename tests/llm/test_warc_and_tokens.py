"""Web archives and section token counts: round trips and odd rows."""

import io
import os

import pytest
import tiktoken

from skyfact.llm import token_counts, warc
from skyfact.llm.byte_bpe import SPLIT, load_ranks
from skyfact.llm.token_counts import section_token_counts
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


def test_page_records(spark):
    for part in ("sf0.01", "odd"):
        got = warc.page_archive_records(spark, f"{data_root()}/{part}")
        want = duck(f"{data_root()}/{part}").sql(warc.PAGE_RECORDS_SQL)
        assert got.columns == want.columns
        assert_same_rows([tuple(r) for r in got.collect()], want.fetchall())


def test_payloads_come_back(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    rows = [(3, page, "http://a/\r\nx y"), (2, page, None), (None, page, "u"), (2, page, None), (5, None, ""), (6, "", ""), (7, "x" * 3_000_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string")
    got = warc.read_archives(warc.write_archives(pages, f"file://{scratch_dir}/warc"), "long").collect()
    assert sorted(((r.page_id or 0), r.record_type, r.refers_to) for r in got) == [
        (0, "response", None), (2, "response", None), (2, "response", None), (3, "revisit", 2),
        (5, "response", None), (6, "response", None), (7, "response", None),
    ]
    stored = {r.page_id: r.payload.decode() for r in got if r.payload is not None}
    assert stored == {None: page, 2: page, 5: "", 6: "", 7: "x" * 3_000_000}
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{scratch_dir}/none")).count() == 0


def test_damage_is_noticed():
    record = warc.write_record(1, "u", b"abc" * 99, None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 2)))) == 2
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(record + record[:-9])))


def test_section_tokens_add_up(spark):
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokenizer = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.read.parquet(f"{data_root()}/odd/documents.parquet")
    odd = spark.createDataFrame([(None, "a\n\n\n  b é\n", "n"), (-1, "\n", "n"), (-1, "語" * 40_000, "n")], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r.text or "" for r in docs.union(odd.select("doc_id", "text", "n_tokens", "n_tokens", "doc_id")).collect()}
    for r in [*section_token_counts(docs).collect(), *section_token_counts(odd).collect()]:
        assert r.n_tokens == sum(r.section_tokens) and len(r.section_chars) == len(r.section_tokens)
        if r.doc_id not in (None, -1):
            text = rows[r.doc_id]
            assert sum(r.section_chars) == len(text) and r.n_tokens == len(tokenizer.encode_ordinary(text))
            ends, spans, at = [], [], 0
            for token in tokenizer.encode_ordinary(text):
                spans.append(text.encode()[:at].count(b"\n"))
                at += len(tokenizer.decode_single_token_bytes(token))
            assert list(r.section_tokens) == [spans.count(i) for i in range(len(r.section_chars))]
    assert section_token_counts(docs.limit(0)).count() == 0


def test_very_long_white_space():
    """Cut at long white space, texts have the same tokens as without a cut."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokenizer = token_counts.Tokenizer(ranks)
    for text in ("a" + " " * 150_000 + "b  c", "\n \t" * 50_000 + "\nx", " " * 120_000, "x" + "\u3000" * 110_000 + "\n\n" + "é"):
        assert tokenizer.encode(text) == tokenizer.texts.encode_ordinary(text)
    assert sum(map(len, map(tokenizer.texts.decode, [tokenizer.encode("a" + " " * 1_500_000 + "b")]))) == 1_500_002
