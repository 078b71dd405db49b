"""A byte-level convolutional network that tells well-written documents from junk.

The text is read as bytes in overlapping chunks.  Each filter responds to patterns of a few
bytes, a chunk keeps the strongest response of every filter, and the mean over all chunks of
their weighted responses gives one probability for the document, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.labelled import training_sample
from shelfwise.llm.staging import bound_batches

FILTERS = 16
WIDTH = 5
# A chunk is two halves; each half is also the second one of the chunk before.
HALF = 128
# Labelled documents that training reads, each as a whole.
TRAINING_ROWS = 3000
# Training takes as many steps whatever the number of documents, so scores do not jump when a
# table grows.
_STEPS = 600
_BATCH = 32
# Bytes that the filters are applied to at once.
_BLOCK = 1 << 15
_CHUNKS_AT_ONCE = 32


def _in_halves(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, and how many half chunks each takes.

    Every text starts with so many zeros that no filter of the text before reaches beyond them."""
    halves = [-(-(len(t) + WIDTH - 1) // HALF) for t in texts]
    joined = b"".join((bytes(WIDTH - 1) + t).ljust(n * HALF, b"\0") for t, n in zip(texts, halves)) + bytes(WIDTH - 1)
    return np.frombuffer(joined, np.uint8), np.array(halves, np.int64)


@dataclass(frozen=True)
class QualityModel:
    """`table` holds each filter's response to every byte at each of its places (WIDTH x 256 x
    FILTERS); `bias`, `weights` and `offset` turn pooled responses into log-odds."""

    table: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def half_responses(self, data: np.ndarray) -> np.ndarray:
        """Strongest response of every filter in each half chunk of `data`, a multiple of HALF
        plus WIDTH - 1 bytes."""
        n = len(data) - WIDTH + 1
        out = np.empty((n // HALF, FILTERS), np.float32)
        for low in range(0, n, _BLOCK):
            high = min(n, low + _BLOCK)
            response = self.table[0].take(data[low:high], axis=0)
            for k in range(1, WIDTH):
                response += self.table[k].take(data[low + k : high + k], axis=0)
            out[low // HALF : high // HALF] = response.reshape(-1, HALF, FILTERS).max(axis=1)
        return out

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each text; all its bytes are read, and zeros follow its end."""
        joined, halves = _in_halves(texts)
        best = self.half_responses(joined)
        text = np.repeat(np.arange(len(texts)), halves)
        # The last half of a text has no successor and makes a chunk only when it is alone.
        ends = np.cumsum(halves) - 1
        chunks = best.copy()
        chunks[:-1] = np.where((text[1:] == text[:-1])[:, None], np.maximum(best[1:], best[:-1]), best[:-1])
        counts = np.ones(len(text), bool)
        counts[ends[halves > 1]] = False
        odds = np.maximum(chunks + self.bias, 0) @ self.weights
        total = np.bincount(text, odds * counts, len(texts)) / np.bincount(text, counts, len(texts))
        return 1 / (1 + np.exp(-(total + self.offset)))


def _strongest(chunks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and size of every filter's strongest response in each chunk."""
    places, sizes = [], []
    for low in range(0, len(chunks), _CHUNKS_AT_ONCE):
        data = chunks[low : low + _CHUNKS_AT_ONCE]
        response = table[0].take(data[:, : 2 * HALF], axis=0)
        for k in range(1, WIDTH):
            response += table[k].take(data[:, k : k + 2 * HALF], axis=0)
        places.append(response.argmax(axis=1))
        sizes.append(response.max(axis=1))
    return np.concatenate(places), np.concatenate(sizes)


def fit(chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Train on chunks (rows of 2 * HALF + WIDTH - 1 bytes) of documents `owner` with 0/1 labels.

    Only the place of a filter's strongest response in a chunk takes part in the gradient, so
    a step updates WIDTH bytes per filter and chunk.  Steps are scaled by Adam."""
    random = np.random.default_rng(seed)
    params = [
        random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        random.normal(0, 0.3, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    order = np.argsort(owner, kind="stable")
    spans = np.split(order, np.cumsum(np.bincount(owner, minlength=len(labels)))[:-1])
    filters = np.arange(FILTERS)
    passes = -(-_STEPS * _BATCH // len(labels))
    shuffled = np.concatenate([random.permutation(len(labels)) for _ in range(passes)])
    for step, batch in enumerate(shuffled[: _STEPS * _BATCH].reshape(_STEPS, _BATCH), 1):
        rows = np.concatenate([spans[d] for d in batch])
        doc = np.repeat(np.arange(len(batch)), [len(spans[d]) for d in batch])
        data = chunks[rows]
        table, bias, weights, offset = params
        place, pooled = _strongest(data, table)
        pooled += bias
        active = np.maximum(pooled, 0)
        share = 1 / np.bincount(doc, minlength=len(batch))
        odds = np.bincount(doc, active @ weights, len(batch)) * share + offset[0]
        error = (1 / (1 + np.exp(-odds)) - labels[batch]) / len(batch)
        back = ((error * share)[doc][:, None] * weights * (pooled > 0)).astype(np.float32)
        slopes = [np.zeros_like(p) for p in params]
        for k in range(WIDTH):
            seen = np.take_along_axis(data, place + k, axis=1)
            np.add.at(slopes[0][k], (seen, filters[None, :]), back)
        slopes[1], slopes[2], slopes[3] = back.sum(axis=0), ((error * share)[doc] @ active).astype(np.float32), np.array([error.sum()], np.float32)
        for i, (slope, (mean, square)) in enumerate(zip(slopes, moments)):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            scaled = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            params[i] = params[i] - np.float32(0.01) * scaled
    return QualityModel(params[0], params[1], params[2], float(params[3][0]))


def cut_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping chunks of the texts, as `fit` takes them, and the text of each."""
    length = 2 * HALF + WIDTH - 1
    joined, halves = _in_halves([t.ljust(HALF + 1, b"\0") for t in texts])
    windows = np.lib.stride_tricks.sliding_window_view(joined, length)[::HALF]
    owner = np.repeat(np.arange(len(texts)), halves)
    # The last half of a text is the second one of its last chunk.
    whole = owner[:-1] == owner[1:]
    return windows[whole[: len(windows)]], owner[:-1][whole]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model of `labels.quality`, from the whole texts of at most TRAINING_ROWS documents.

    Without any labelled document every text has probability 0.5."""
    rows = training_sample(docs, labels, "quality", TRAINING_ROWS).collect()
    rows.sort(key=lambda r: (r.doc_id, r.label, r.text or ""))
    if not rows:
        nothing = np.zeros(FILTERS, np.float32)
        return QualityModel(np.zeros((WIDTH, 256, FILTERS), np.float32), nothing, nothing, 0.0)
    chunks, owner = cut_chunks([(r.text or "").encode() for r in rows])
    return fit(chunks, owner, np.array([r.label for r in rows], np.float32))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that a text is well written; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities([(t or "").encode() for t in texts.to_pylist()]), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """`docs` with `score`; a column of this name is replaced."""
    bound_batches(docs.sparkSession)
    return docs.withColumn("score", quality(F.col(text_column), model))
