"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of the model.  One pass over a text reports at every position
the pieces that end there, by its output links, and each of them may improve what is known
about the text up to that position (Viterbi).  What counts as better depends on the model:

* unigram models: the highest sum of piece scores;
* merge models (BPE): the last piece of the text so far.  Merging always ends in pieces whose
  neighbours would stay apart if merged alone, and for every position exactly one piece that
  ends there stands so beside the last piece of the text before it.

Ids therefore equal those of the sentencepiece library for both kinds of model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shelfwise.llm.pieces import PieceEncoder

SPACE = "▁"
_UNKNOWN = -1e9


def _stand_alone(text: str, last: list[str | None], upto: int) -> range:
    """Where no piece ends, up to a position, the character before it stands alone; returns
    the positions settled so."""
    start = upto
    while last[start] is None:
        last[start] = text[start - 1]
        start -= 1
    return range(start + 1, upto + 1)


class PieceModel:
    """Pieces and scores of a serialized SentencePiece model."""

    def __init__(self, serialized: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        kinds = proto.SentencePiece.Type
        self.by_merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.scores = {p: proto.pieces[i].score for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces of several words; texts cannot be cut into words")
        named_bytes = {f"<0x{b:02X}>": bytes([b]) for b in range(256)}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.byte_ids = {named_bytes[p.piece][0]: i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        decoded = [
            named_bytes[p.piece] if p.type == kinds.BYTE else b"" if p.type == kinds.CONTROL else p.piece.encode()
            for p in proto.pieces
        ]
        decoded[self.unknown] = f"{SPACE}⁇{SPACE}".encode()
        self.decoded = pa.array(decoded, pa.binary())
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.apart = lru_cache(1 << 18)(self._apart)

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbours alone ends in just these two."""
        parts, score_of = list(left + right), self.scores.get
        scores = [score_of(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score_of(parts[i - 1] + parts[i], -np.inf)
            if i < len(scores):
                scores[i] = score_of(parts[i] + parts[i + 1], -np.inf)
        return parts == ([left, right] if left else [right])

    def segment(self, text: str, last: list[str | None] | None = None) -> list[str]:
        """The pieces of a normalized text; characters that no piece covers stand alone.

        `last` may hold what is known of the text's beginning: the last piece up to each position."""
        last = last or [""]
        settled = len(last)
        last += [None] * (len(text) + 1 - settled)
        if self.by_merges:
            self._keep_apart(text, last, settled)
        else:
            self._keep_best(text, last)
        _stand_alone(text, last, len(text))
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def _keep_apart(self, text: str, last: list[str | None], settled: int) -> None:
        """Find the last piece up to every position from `settled` on for a merge model."""
        apart = self.apart
        for end, (piece, length) in self.automaton.iter(text):
            end += 1
            if end >= settled and last[end] is None:
                start = end - length
                if last[start] is None:
                    _stand_alone(text, last, start)
                if apart(last[start], piece):
                    last[end] = piece

    def _keep_best(self, text: str, last: list[str | None]) -> None:
        """Find the last piece of the best sum of scores up to every position."""
        best = [0.0] + [-np.inf] * len(text)
        for end, (piece, length) in self.automaton.iter(text):
            start = end + 1 - length
            for i in _stand_alone(text, last, start):
                best[i] = best[i - 1] + _UNKNOWN
            if best[start] + self.scores[piece] > best[end + 1]:
                last[end + 1], best[end + 1] = piece, best[start] + self.scores[piece]

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of words that carry their leading space.

        What a merge model finds up to a position depends on the text before it alone, so each
        word takes over what the one before has settled for their common beginning.  Words in
        alphabetical order have the longest ones."""
        before, last, known = "", [""], self.ids.get
        for word in words:
            text = word.replace(" ", SPACE)
            common = 0
            if self.by_merges:
                for a, b in zip(before, text):
                    if a != b:
                        break
                    common += 1
            before, last = text, last[: common + 1]
            pieces = self.segment(text, last)
            ids = [known(p) for p in pieces]
            yield self._spelled(pieces) if None in ids else ids

    def _spelled(self, pieces: list[str]) -> list[int]:
        """Ids of pieces some of which the model lacks: their bytes, or the id of unknown pieces."""
        out = []
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]
        return out

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts of lists of ids."""
        parts = self.decoded.take(ids.flatten())
        offsets, data = np.frombuffer(parts.buffers()[1], np.int32), parts.buffers()[2]
        bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0))])
        ends = offsets[bounds].tolist() if len(parts) else [0] * len(bounds)
        texts = (data[a:b].to_pybytes() if b > a else b"" for a, b in zip(ends, ends[1:]))
        return [t.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ") for t in texts]


@lru_cache(1)
def _codec(serialized: bytes) -> tuple[PieceModel, PieceEncoder]:
    """A model and its encoder, kept by a Python worker from task to task with the words known."""
    model = PieceModel(serialized)
    return model, PieceEncoder(model.encode_words)


def _encoded(model: PieceModel, encoder: PieceEncoder, texts: pa.Array) -> pa.ListArray:
    spaced = [model.processor.normalize(t or "").replace(SPACE, " ") for t in texts.to_pylist()]
    ids, counts = encoder(pa.array(spaced, pa.string()))
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))


def encode_pieces(text: Column, model_file: str) -> Column:
    """`pieces` (array of int) of a text column, and whether decoding them gives the text again
    (`restored`), as a struct; null and empty texts have no pieces.

    One function does both, so that a task needs one Python worker with one model."""
    serialized = Path(model_file).read_bytes()

    @F.arrow_udf("struct<pieces: array<int>, restored: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, encoder = _codec(serialized)
        for texts in batches:
            pieces = _encoded(model, encoder, texts)
            restored = [text == (given or "") for text, given in zip(model.decode(pieces), texts.to_pylist())]
            yield pa.StructArray.from_arrays([pieces, pa.array(restored, pa.bool_())], ["pieces", "restored"])

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Text of a column of piece ids; null counts as empty.

    Restores the encoded text as its model normalizes it, except that the character U+2581,
    which the format itself uses, comes back as a space."""
    serialized = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, _ = _codec(serialized)
        for lists in batches:
            yield pa.array(model.decode(lists), pa.string())

    return decode(ids)
