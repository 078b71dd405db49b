"""Document fingerprints from improbable features, compared by bit overlap.

A feature is a window of 16 bytes.  Its Shannon entropy says how its bytes are spread, and the
entropies that few windows of the corpus have mark the windows that tell documents apart.  Of
every 16 neighbouring windows the rarest enters the fingerprint: a chain of Bloom filters, each
closed when it holds its share of features.  Windows reach up to 12 bytes before the start of a
text, where zeros stand, so that short texts have features too and keep some when they are edited.

A feature sets 5 of the 16 bits of one word of a filter.  Two fingerprints are as alike as the
set bits that their filters share, counted in words that share a whole feature: single bits meet
by chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import bound_batches

WINDOW = 16
# Zeros before a text; a text shorter than this fills one window with more of them.
LEAD = 12
# Entropies lie in 0 to log2(WINDOW) bits; rarity is ranked over so many equal steps of them.
LEVELS = 1000
FILTER_WORDS = 256
FILTER_FEATURES = 160
FEATURE_BITS = 5

# Fixed-point c * log2(c) for a byte that a window holds c times.
_UNIT = 1 << 20
_COUNT_TERM = np.array([0] + [round(c * np.log2(c) * _UNIT) for c in range(1, WINDOW + 1)], np.int64)
_TERM_STEP = np.diff(_COUNT_TERM)
_MOST = int(_COUNT_TERM[WINDOW])
# Bytes worked on at once, small enough for the processor's cache.
_BLOCK = 1 << 17


def _repeats(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each byte occurs among the WINDOW - 1 after it, and among those before it."""
    n = len(data)
    ahead, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for low in range(0, n, _BLOCK):
        high = min(n, low + _BLOCK)
        for distance in range(1, WINDOW):
            stop = min(high, n - distance)
            if stop > low:
                same = (data[low:stop] == data[low + distance : stop + distance]).view(np.uint8)
                ahead[low:stop] += same
                behind[low + distance : stop + distance] += same
    return ahead, behind


def window_levels(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of each text and the entropy level (0 to LEVELS - 1) of the window at every place.

    Moving a window by one byte changes the counts of two byte values only, so all entropies
    follow from how often each byte repeats nearby.  That is counted for all texts in one go:
    no window of a text needs a count that reaches beyond it.  The bytes of a text include the
    zeros before it; an empty text has none and no levels."""
    encoded = [(t or "").encode() for t in texts.to_pylist()]
    encoded = [t and t.rjust(max(WINDOW, len(t) + LEAD), b"\0") for t in encoded]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    ahead, behind = _repeats(data)
    end = 0
    for text in encoded:
        start, end = end, end + len(text)
        own = data[start:end]
        if not text:
            yield own, np.zeros(0, np.int64)
            continue
        first = int(_COUNT_TERM[np.bincount(own[:WINDOW])].sum())
        steps = _TERM_STEP[behind[start + WINDOW : end]] - _TERM_STEP[ahead[start : end - WINDOW]]
        # entropy = log2(WINDOW) - terms / WINDOW
        spread = _MOST - first - np.concatenate([[0], np.cumsum(steps)])
        yield own, np.minimum(spread * LEVELS // _MOST, LEVELS - 1)


def _least_places(ranks: np.ndarray) -> np.ndarray:
    """For every run of WINDOW neighbours the place of the lowest rank, the first of equals."""
    keys = (ranks.astype(np.int64) << 40) | np.arange(len(ranks))
    width = 1
    while width < min(WINDOW, len(ranks)):
        step = min(width, min(WINDOW, len(ranks)) - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return keys & ((1 << 40) - 1)


def feature_places(levels: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Places of the selected windows; `rarity` ranks the entropy levels, the rarest lowest."""
    places = _least_places(rarity[levels])
    # Places never go back from one run to the next, so equal ones are neighbours.
    return places[np.append(True, places[1:] != places[:-1])]


_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, WINDOW + 1)], np.uint64)
# All ways to set FEATURE_BITS bits of a word.
_MASKS = np.array([sum(1 << b for b in bits) for bits in combinations(range(16), FEATURE_BITS)], np.uint16)


def _feature_bits(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word of a filter and its bits for windows given as rows of bytes."""
    with np.errstate(over="ignore"):
        h = ((windows.astype(np.uint64) + np.uint64(1)) * _POWERS).sum(axis=1, dtype=np.uint64)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
    return (h % np.uint64(FILTER_WORDS)).astype(np.int64), _MASKS[(h >> np.uint64(16)) % np.uint64(len(_MASKS))]


def digest(data: np.ndarray, levels: np.ndarray, rarity: np.ndarray) -> bytes:
    """The chained filters of a text, 2 * FILTER_WORDS bytes each; an empty text has none."""
    if not len(data):
        return b""
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[feature_places(levels, rarity)]
    filters = np.zeros((-(-len(windows) // FILTER_FEATURES), FILTER_WORDS), "<u2")
    words, masks = _feature_bits(windows)
    np.bitwise_or.at(filters, (np.arange(len(windows)) // FILTER_FEATURES, words), masks)
    return filters.tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """How alike two digests are, 0 to 1.

    Every filter of the digest with fewer filters is matched with its best partner in the
    other: the bits they share in words that share a whole feature, as a part of the bits of the
    emptier one.  Digests of empty texts equal each other only."""
    if not a or not b or a == b:
        return float(a == b)
    one, other = (np.frombuffer(x, "<u2").reshape(-1, FILTER_WORDS) for x in sorted((a, b), key=len))
    filled, others = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (one, other))
    best = np.empty(len(one))
    for i, own in enumerate(one):
        shared = np.bitwise_count(own & other)
        bits = np.where(shared >= FEATURE_BITS, shared, 0).sum(axis=1, dtype=np.int64)
        best[i] = (bits / np.minimum(filled[i], others)).max()
    return float(np.average(best, weights=filled))


def learn_rarity(docs: DataFrame, text_column: str = "text") -> list[int]:
    """Rank of every entropy level by its number of windows in all of `docs`, the rarest first.

    Levels without windows share the first ranks in their order, so an empty table works too.
    Each task sends one count per level."""
    bound_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, levels in window_levels(batch.column(0)):
                totals += np.bincount(levels, minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(totals)], ["level", "windows"])

    counted = docs.select(text_column).mapInArrow(count, "level bigint, windows bigint")
    totals = {r[0]: r[1] for r in counted.groupBy("level").agg(F.sum("windows")).collect()}
    order = sorted(range(LEVELS), key=lambda level: (totals.get(level, 0), level))
    ranks = [0] * LEVELS
    for rank, level in enumerate(order):
        ranks[level] = rank
    return ranks


def fingerprint(text: Column, rarity: list[int]) -> Column:
    """Base64 digest of a text column; null counts as empty, whose digest is ''."""
    ranks = np.array(rarity)

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(digest(*own, ranks)).decode() for own in window_levels(texts)], pa.string())

    return digests(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Likeness of two columns of fingerprints, 0 to 1."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array([likeness(base64.b64decode(x or ""), base64.b64decode(y or "")) for x, y in pairs], pa.float64())

    return compare(a, b)
