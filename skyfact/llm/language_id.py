"""Language identification by unigram piece models.

Each language has a probability for every piece of a public subword
vocabulary. A word can be cut into pieces in many ways; its probability in a
language is the sum over all of them, which a forward pass over its characters
gives. A text's score is the product over its words.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import in_training_share, staged
from skyfact.sources.tables import read_table

UNKNOWN = "und"
# Runs of letters; longer runs are scored in parts, so sums stay within range.
WORD = re.compile(r"[^\W\d_]{1,32}")
WORD_START = "▁"
# Probability of a character that no piece covers.
STRAY = 1e-8
# Word scores that a task remembers before it starts afresh.
MOST_REMEMBERED = 400_000
WORDS_AT_ONCE = 10_000
# Labelled documents per language that a model is fitted on, about.
FITTED_PER_LANGUAGE = 1500
FITTING_ROUNDS = 3


def vocabulary(model_path: str | None = None) -> frozenset[str]:
    """Lower-case letter pieces of a SentencePiece model; a piece that starts
    a word begins with ``WORD_START``. The path defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return frozenset(p for p in pieces if p.lower() == p and p.removeprefix(WORD_START).isalpha())


class Lattice:
    """All ways to cut each of some words into pieces, as edges between
    character positions. Sums run over all words at once."""

    def __init__(self, pieces: list[str], words: list[str]):
        finder = ahocorasick.Automaton()
        for number, piece in enumerate(pieces):
            finder.add_word(piece, number)
        finder.make_automaton()
        self.finder, self.sizes = finder, np.array([*map(len, pieces), 1])
        self.load(words)

    def load(self, words: list[str]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        begins = np.cumsum(lengths + 1) - lengths - 1
        found = chain.from_iterable(self.finder.iter("".join(f"{WORD_START}{w} " for w in words)))
        last, piece = np.fromiter(found, np.int64).reshape(-1, 2).T
        alone = np.ones(lengths.sum() + len(words), bool)
        alone[last[self.sizes[piece] == 1]] = False
        alone[begins + lengths] = False
        last, piece = np.concatenate([last, np.flatnonzero(alone)]), np.concatenate([piece, np.full(alone.sum(), len(self.sizes) - 1)])
        word = np.searchsorted(begins, last, "right") - 1
        end = last - begins[word] + 1
        order = np.lexsort((word, end))
        self.word, self.end, self.piece = word[order], end[order], piece[order]
        self.start = self.end - self.sizes[self.piece]
        self.lengths = lengths

    def sums(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """For every word, position and column of ``weights`` (one row per
        piece, the last for a character without one): the total weight of all
        ways from the word's start to there, or from there to its end."""
        total = np.zeros((len(self.lengths), int(self.lengths.max(initial=0)) + 1, weights.shape[1]))
        here, there = (self.start, self.end) if backward else (self.end, self.start)
        total[np.arange(len(self.lengths)), self.lengths if backward else 0] = 1
        order = np.lexsort((self.word, here))
        cuts = np.searchsorted(here[order], np.arange(total.shape[1] + 1))
        steps = range(total.shape[1] - 2, -1, -1) if backward else range(1, total.shape[1])
        for at in steps:
            edges = order[cuts[at] : cuts[at + 1]]
            if len(edges):
                word = self.word[edges]
                first = np.flatnonzero(np.diff(word, prepend=-1))
                ways = total[word, there[edges]] * weights[self.piece[edges]]
                total[word[first], at] = np.add.reduceat(ways, first)
        return total

    def expected(self, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` copies of the words,
        for one column of weights."""
        forward, backward = self.sums(weights)[:, :, 0], self.sums(weights, True)[:, :, 0]
        share = forward[self.word, self.start] * weights[self.piece, 0] * backward[self.word, self.end]
        share *= (counts / forward[np.arange(len(counts)), self.lengths])[self.word]
        return np.bincount(self.piece, share, len(weights))


class PieceModel:
    """Piece probabilities of every language (a row per piece, a column per
    language), and the logarithm of how common each language is."""

    def __init__(self, languages: list[str], pieces: list[str], weights: np.ndarray, prior: np.ndarray):
        self.languages, self.pieces, self.prior = languages, pieces, prior
        self.weights = np.vstack([weights, np.full((1, len(languages)), STRAY)])
        self._forget()
        self.lattice: Lattice | None = None

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word in each language."""
        if self.lattice is None:
            self.lattice = Lattice(self.pieces, words)
        else:
            self.lattice.load(words)
        return np.log(self.lattice.sums(self.weights)[np.arange(len(words)), self.lattice.lengths])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its posterior probability for each text."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        if len(self.numbers) > MOST_REMEMBERED:
            self._forget()
        cut = [WORD.findall((text or "").lower()) for text in texts]
        new = list(set().union(*cut).difference(self.numbers))
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        for at in range(0, len(new), WORDS_AT_ONCE):
            self.scores = np.concatenate([self.scores, self.word_scores(new[at : at + WORDS_AT_ONCE])])
        found = []
        for text, words in zip(texts, cut):
            if not any(map(str.isalpha, text or "")):
                found.append((UNKNOWN, 0.0))
                continue
            rows = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            total = self.scores[rows].sum(axis=0) + self.prior
            best = int(total.argmax())
            found.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found


def fit_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    model_path: str | None = None,
    per_language: int = FITTED_PER_LANGUAGE,
) -> PieceModel:
    """Fit piece probabilities on a random sample of about ``per_language``
    labelled documents of each language, by expectation maximisation. Every
    round's expected counts are summed by Spark; the driver holds one number
    per piece and language. Rows without a language are left out."""
    pieces = sorted(vocabulary(model_path))
    known = labelled.where(F.col(lang_col).isNotNull())
    sizes = dict(sorted(known.groupBy(lang_col).count().collect()))
    if not sizes:
        return PieceModel([], pieces, np.empty((len(pieces), 0)), np.empty(0))
    buckets = 2**20
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(buckets * per_language / n) + 1)])
    drawn = F.pmod(F.xxhash64(id_col), F.lit(buckets)) < share[F.col(lang_col)]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for word in WORD.findall(text.lower()):
                    counts[lang, word] += 1
        yield pa.RecordBatch.from_pylist([{"lang": lang, "word": w, "n": n} for (lang, w), n in counts.items()], word_counts)

    word_counts = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
    sample = known.where(drawn).select(F.col(lang_col).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = staged(
        sample.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )
    weights = {lang: np.full(len(pieces), 1 / len(pieces)) for lang in sizes}
    for _ in range(FITTING_ROUNDS):
        weights = _refit(words, pieces, weights)
    prior = np.log([n / sum(sizes.values()) for n in sizes.values()])
    return PieceModel(list(sizes), pieces, np.column_stack(list(weights.values())), prior)


def _refit(words: DataFrame, pieces: list[str], weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """One round of expectation maximisation, smoothed so that every piece
    keeps a small probability in every language."""
    shared = words.sparkSession.sparkContext.broadcast((pieces, weights))
    layout = pa.schema([("lang", pa.string()), ("piece", pa.int64()), ("n", pa.float64())])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, weights = shared.value
        lattice = Lattice(pieces, [])
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                lattice.load(own.column("word").to_pylist())
                column = np.append(weights[lang], STRAY)[:, None]
                counts = lattice.expected(own.column("n").to_numpy(), column)[:-1]
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), seen, counts[seen]], schema=layout)

    summed = words.mapInArrow(expect, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n"))
    counts = {lang: np.full(len(pieces), 0.01) for lang in weights}
    for lang, piece, n in summed.collect():
        counts[lang][piece] += n
    return {lang: own / own.sum() for lang, own in counts.items()}


def with_language(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``identified`` (lang_pred, score).

    ``lang_pred`` is a language of the model, or ``und`` if the text is missing
    or has no letters; ``score`` is its posterior probability (0 for ``und``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(texts[at : at + 500].tolist()) for at in range(0, len(texts), 500)]
            yield pd.DataFrame([row for part in parts for row in part], columns=["lang_pred", "score"])

    return docs.withColumn("identified", identify.asNondeterministic()(F.col(text_col)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. The model learns from labelled
    documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    training = in_training_share(F.col("doc_id"), 4)
    model = fit_languages(docs.where(training))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (~training).alias("held_out"), "identified.lang_pred", "identified.score"
    )
