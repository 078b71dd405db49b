"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

Every sentence has a probability of its own, from the words in it, and a document is toxic
unless all its sentences are harmless (noisy-or).  A sentence without a telling word has
probability 0, so length alone makes no text toxic; one small base rate for the document covers
what no word explains.  Training only sees the document labels: in a toxic document the blame
goes to the sentences that explain the label best, which in turn teaches the words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.labelled import training_sample
from shelfwise.llm.pieces import PieceEncoder
from shelfwise.llm.staging import bound_batches, staged

SENTENCE_END = r"[.!?\n]+"
_TOKEN = re.compile(rf"({SENTENCE_END})|[^\W\d_]+")
# Documents that training reads at most.
TRAINING_ROWS = 10_000
# Log-likelihood ratio by which a word must be tied to toxic documents to be learnt at all.
# Chance alone brings one word of ten thousand there.
_LEAST_TIE = 15.0
# Words of one stem share its evidence: endings vary more than insults do.
_STEM = 7
_STEPS = 150
# Log-odds of a document without a telling word, however long it is.
_HARMLESS = -9.0
# Blame that a word must earn, in documents, before it has a weight.
_LEAST_BLAME = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known words, and the log-odds of a document without any."""

    words: dict[str, int]
    weights: np.ndarray
    bias: float

    def encoder(self) -> PieceEncoder:
        return _encoder(self.words)

    def sentences(self, encoder: PieceEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every sentence of all texts in order, and the text it belongs to."""
        ids, counts = encoder(texts)
        sentence, owner = _sentences(ids, counts)
        return _caused(self.bias, np.bincount(sentence, self.weights[ids], len(owner))), owner

    def documents(self, sentences: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
        """Probability of each of `count` texts, from those of its sentences and the base rate."""
        harmless = np.bincount(owner, np.log1p(-sentences), count)
        return -np.expm1(harmless + np.log1p(-_probability(self.bias)))


def _probability(odds: np.ndarray) -> np.ndarray:
    """Logistic function, kept away from 1 so that logarithms of the rest stay finite."""
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _caused(bias: float, weight: np.ndarray) -> np.ndarray:
    """Probability that words of this total weight make a text toxic which is not so anyway;
    0 without weight."""
    base = _probability(bias)
    return (_probability(bias + weight) - base) / (1 - base)


def _forms(word: str) -> list[str]:
    """What is learnt about a word: itself and, of a longer one, its stem."""
    word = word.lower()
    return [word, word[:_STEM] + "-"] if len(word) > _STEM else [word]


def _word_ids(piece: str, words: dict[str, int]) -> list[int]:
    """Ids of the known words and stems of a piece of text, and 0 for every end of a sentence."""
    ids = []
    for m in _TOKEN.finditer(piece):
        ids += [0] if m[1] else [words[f] for f in _forms(m[0]) if f in words]
    return ids


def _encoder(words: dict[str, int]) -> PieceEncoder:
    return PieceEncoder(lambda pieces: [_word_ids(p, words) for p in pieces])


def _sentences(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sentence of every id, and the text of every sentence.  A text has one sentence more
    than ends of sentences, so an empty one has one, too."""
    text = np.repeat(np.arange(len(counts)), counts)
    owner = np.sort(np.concatenate([np.arange(len(counts)), text[ids == 0]]))
    return np.cumsum(ids == 0) + text, owner


def telling_words(sample: DataFrame) -> list[str]:
    """Words that toxic documents have more often than chance explains, from rows of `doc_id`,
    `text` and `label`.

    A sentence counts in the first document that has it only, so copies add no evidence."""
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    sentences = sample.select("doc_id", "label", F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
    first = sentences.groupBy("sentence").agg(F.min_by("label", F.struct("doc_id", "label")).alias("label"))
    # Letters and numerals, as _TOKEN has them, and the forms of _forms.
    words = F.transform(F.regexp_extract_all("sentence", F.lit(r"[\p{L}\p{Nl}\p{No}]+"), 0), F.lower)
    stem = lambda w: F.concat(F.substring(w, 1, _STEM), F.lit("-"))
    forms = F.flatten(F.transform(words, lambda w: F.when(F.length(w) > _STEM, F.array(w, stem(w))).otherwise(F.array(w))))
    counts = first.select("label", F.explode(F.array_distinct(forms)).alias("word")).groupBy("word")
    bad, good = F.col("bad"), F.col("good")
    surprise = lambda n, expected: F.when(n > 0, n * F.log(n / (bad + good) / F.lit(expected))).otherwise(0.0)
    tie = F.when(bad > share * (bad + good), 2 * (surprise(bad, share) + surprise(good, 1 - share)))
    found = counts.agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")).filter(tie >= _LEAST_TIE)
    return sorted(r.word for r in found.select("word").collect())


def _telling_ids(text: Column, words: Sequence[str]) -> Column:
    """Ids of the given words in a text, from 1, and 0 where a sentence with any of them ends."""
    numbers = {w: i for i, w in enumerate(words, 1)}

    @F.arrow_udf("array<bigint>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(numbers)
        for texts in batches:
            ids, counts = encoder(texts)
            owner = np.repeat(np.arange(len(counts)), counts)
            used = (ids > 0) | (np.concatenate([[0], ids])[:-1] > 0)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[used], minlength=len(counts)))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[used], pa.int64()))

    return found(text)


def fit(documents: list[list[int]], labels: list[int], words: Sequence[str] = ()) -> ToxicityModel:
    """The model of documents given by the ids of their telling words, 0 between sentences; with
    one label only, it knows no words.

    Weights are never negative: no word makes up for an insult.  They rise along the slope of
    the log-likelihood, less what a word must earn to have one at all."""
    toxic = np.array(labels, float)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel({}, np.zeros(1), -_HARMLESS if len(toxic) and toxic.all() else _HARMLESS)
    weights = np.zeros(len(words) + 1)
    ids = np.array([i for own in documents for i in own], np.int64)
    sentence, owner = _sentences(ids, np.array([len(own) for own in documents]))
    ids, sentence = ids[ids > 0], sentence[ids > 0]
    # Only sentences with such a word can take blame, so long texts teach as much as short ones.
    telling, sentence = np.unique(sentence, return_inverse=True)
    owner = owner[telling]
    spread = np.zeros(len(weights))
    for _ in range(_STEPS):
        p = _probability(_HARMLESS + np.bincount(sentence, weights[ids], len(owner)))
        harmless = np.exp(np.bincount(owner, np.log1p(-p), len(toxic)))
        # A toxic document shares its blame among its sentences, a harmless one holds against them.
        blame = np.where(toxic == 1, harmless / np.maximum(1 - harmless, 1e-9), -1.0)
        slope = np.bincount(ids, (blame[owner] * p)[sentence], len(weights)) - _LEAST_BLAME
        spread += slope**2
        weights = np.maximum(weights + slope / np.sqrt(spread), 0)
    known = [i for i in range(1, len(weights)) if weights[i] > 0]
    return ToxicityModel({words[i - 1]: n for n, i in enumerate(known, 1)}, weights[[0, *known]], _HARMLESS)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of `labels.toxic`, from at most TRAINING_ROWS documents.

    Spark reads their whole texts, as the insult can be anywhere, and finds the telling words.
    Only the places of these words come to Spark's driver."""
    bound_batches(docs.sparkSession)
    sample = staged(training_sample(docs, labels, "toxic", TRAINING_ROWS), "toxicity-sample")
    words = telling_words(sample)
    rows = sorted((r.ids, r.label) for r in sample.select(_telling_ids(F.col("text"), words).alias("ids"), "label").collect())
    return fit([ids for ids, _ in rows], [label for _, label in rows], words)


def toxicity(text: Column, model: ToxicityModel, offence: float = 0.5) -> Column:
    """`score`, the probability that a text is toxic, and `offending`, its sentences whose own
    probability is at least `offence`.  Null counts as empty: it has the base rate only."""

    @F.arrow_udf("struct<score:double,offending:array<string>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = model.encoder()
        for texts in batches:
            p, owner = model.sentences(encoder, texts)
            scores = model.documents(p, owner, len(texts))
            firsts = np.searchsorted(owner, np.arange(len(texts)))
            offending = [[] for _ in range(len(texts))]
            for i in np.flatnonzero(p >= offence):
                offending[owner[i]].append(i - firsts[owner[i]])
            found = [[re.split(SENTENCE_END, t.as_py())[k].strip() for k in own] if own else [] for t, own in zip(texts, offending)]
            yield pa.StructArray.from_arrays([pa.array(scores), pa.array(found, pa.list_(pa.string()))], ["score", "offending"])

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """`docs` with `score` and `offending`; columns of these names are replaced."""
    bound_batches(docs.sparkSession)
    scored = docs.withColumn("score", toxicity(F.col(text_column), model))
    return scored.withColumn("offending", F.col("score.offending")).withColumn("score", F.col("score.score"))
