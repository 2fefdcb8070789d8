"""Byte-level BPE against the public library, and its round trip."""

import os
import random

import numpy as np
import pytest
import tiktoken

from skyfact.llm.byte_bpe import SPLIT, BytePairCodec, encode_documents, load_ranks
from skyfact.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(4)
    alphabet = " \n\t  \x1c\x85\xa0 'sStTlL.,!09½éßЖ語🙂́\x00abcdefg"
    return [
        "",
        " ",
        "x" * 5000,
        "ab" * 3000 + " \n\n  tail  ",
        "".join(rng.choice("etaoinshrdlu") for _ in range(2000)),
        "I'll they're  we've   <|endoftext|> 12345 !!!",
        *("".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(3000)),
    ]


def test_codec_equals_the_library(ranks, library):
    texts, codec = odd_texts(), BytePairCodec(ranks)
    ids = codec.encode(texts)
    for text, got in zip(texts, ids):
        assert got.tolist() == library.encode_ordinary(text), text[:80]
    assert codec.decode(ids) == [t.encode() for t in texts]


def test_long_pieces_equal_the_library(ranks, library):
    """Pieces without a space: random and repeated letters, words run together,
    lines of signs and other scripts, from just above the window size."""
    rng, codec = random.Random(6), BytePairCodec(ranks)
    words = "the of and to in is that for it was on are as with his they at be this have from".split()
    kinds = ["ab", "ACGT", "etaoinshrdlu", words, "漢字の語ж", ["abc"], ["-" * 7, "=" * 40, "*"]]
    texts = ["".join(rng.choice(kinds[i % 7]) for _ in range(rng.randrange(30, 500))) for i in range(350)]
    texts.append("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(50_000)))
    for text, got in zip(texts, codec.encode(texts)):
        assert got.tolist() == library.encode_ordinary(text), text[:80]


def test_documents_keep_their_columns_and_round_trip(spark, library):
    docs = read_table(spark, f"{data_root()}/odd", "documents")
    got = encode_documents(docs.selectExpr("*", "'x' AS decoded"), batch_chars=50_000)
    assert got.columns == [*docs.columns, "n_tokens", "token_ids", "decoded"]
    rows = got.collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = library.encode_ordinary(r.text or "")
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded.decode() == (r.text or "")


def test_no_documents(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
