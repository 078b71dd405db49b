"""Texts cut into short pieces that a tokenizer treats alone, each different piece encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# ASCII white space and separators, and the first bytes of all other white space in UTF-8.
_SPACES = np.zeros(256, bool)
_SPACES[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
_SPACE_LEADS = np.zeros(256, bool)
_SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
# What a dictionary needs for one entry besides the characters of its key and the ids.
_ENTRY_BYTES = 200


def cut(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts in order, as a dictionary array, and the number of pieces of each.

    A text is cut before every single space between two characters that are not white space.
    Tokenizers that take a space with the word after it never join characters across such a
    cut.  The pieces of a text make up the text; null and empty texts have none."""
    texts = texts.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    at = np.flatnonzero(data == 0x20)
    at = at[(at >= 3) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    wide = _SPACE_LEADS[data[at - 2]] | _SPACE_LEADS[data[at - 3]]
    at = at[~(_SPACES[before] | wide & (before >= 0x80) | _SPACES[after] | _SPACE_LEADS[after])]
    marks = np.zeros(len(data) + 1, bool)
    marks[at] = True
    marks[offsets] = True
    starts = np.flatnonzero(marks).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces.dictionary_encode(), np.diff(np.searchsorted(starts, offsets))


def joinable(pieces: pa.StringArray) -> np.ndarray:
    """Which pieces start with a space and have no other white space around them: these stay
    apart when they follow each other in one text.  Pieces are not empty."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.concatenate([np.frombuffer(pieces.buffers()[2] or b"", np.uint8), np.zeros(1, np.uint8)])
    starts, ends = offsets[:-1], offsets[1:]
    second, last = data[starts + 1], data[ends - 1]
    wide = _SPACE_LEADS[data[ends - 2]] | _SPACE_LEADS[data[ends - 3]]
    open_end = _SPACES[last] | wide & (last >= 0x80)
    return (data[starts] == 0x20) & (ends - starts > 1) & ~(_SPACES[second] | _SPACE_LEADS[second] | open_end)


def ids_of_texts(
    pieces: pa.DictionaryArray, counts: np.ndarray, ids: np.ndarray, firsts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts that `cut` has cut, in order, and the number of ids of each text.

    The ids of the different pieces lie in `ids`, those of each from its place in `firsts` on."""
    index = pieces.indices.to_numpy(zero_copy_only=False)
    of_piece = lengths[index] if len(index) else np.zeros(0, np.int64)
    ends = np.cumsum(of_piece)
    shift = firsts[index] - (ends - of_piece) if len(index) else of_piece
    out = ids[np.repeat(shift, of_piece) + np.arange(of_piece.sum())]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    return out, np.diff(bounds)


class PieceEncoder:
    """Encodes texts piece by piece and remembers pieces between batches.

    `encode` turns pieces in alphabetical order into lists of ids.  The memory holds about `remembered` bytes
    in two halves: when the newer one is full it becomes the older one, and what the older one
    held is forgotten unless it has been used since."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], remembered: int = 96 << 20):
        self.encode, self.remembered = encode, remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts in order, and the number of ids of each text."""
        pieces, counts = cut(texts)
        distinct = pieces.dictionary.to_pylist()
        if self.size > self.remembered // 2:
            self.known, self.older, self.size = {}, self.known, 0
        unseen = [p for p in distinct if p not in self.known]
        new = sorted(p for p in unseen if p not in self.older)
        encoded = {p: array("I", ids).tobytes() for p, ids in zip(new, self.encode(new))}
        for piece in unseen:
            self.known[piece] = ids = encoded[piece] if piece in encoded else self.older[piece]
            self.size += 2 * len(piece) + len(ids) + _ENTRY_BYTES
        found = [self.known[p] for p in distinct]
        ids = np.frombuffer(b"".join(found), np.uint32)
        lengths = np.array([len(f) // 4 for f in found], np.int64)
        return ids_of_texts(pieces, counts, ids, np.cumsum(lengths) - lengths, lengths)
