"""Token counts that follow edits without encoding whole documents again.

Every document keeps a segment tree.  Its leaves are runs of pre-tokens of some hundred
characters, parted where no token can reach across, and every node holds the characters and
tokens below it.  An edit finds its leaves by going down the character sums, encodes again
only these leaves and those whose boundary it touches, and updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF_CHARS = 400
_REMEMBERED = 200_000
# How byte-level BPE vocabularies part a text before merging.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between two characters other than white space always starts a pre-token.
_CUT = re.compile(r" (?<=\S )(?=\S)")

TREE_TYPE = "struct<chars:array<int>,tokens:array<int>>"
EDIT_TYPE = "array<struct<start:int,removed:int,inserted:string>>"


def leaf_texts(text: str) -> list[str]:
    """`text` in leaves of at least LEAF_CHARS characters, but for the last."""
    out, start = [], 0
    while start < len(text):
        cut = _CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        out.append(text[start:end])
        start = end
    return out


class TokenTree:
    """A segment tree over leaves; node 1 is the root, and node i has the children 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        """The tree over leaves of (characters, tokens)."""
        width = 1 << max(0, (len(leaves) - 1).bit_length())
        padded = leaves + [(0, 0)] * (width - len(leaves))
        tree = cls([0] * width + [c for c, _ in padded], [0] * width + [t for _, t in padded])
        for node in range(width - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at `place`, and the place where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, text: str, start: int, removed: int, inserted: str, count: Callable[[list[str]], list[int]]) -> tuple[TokenTree, str, int]:
        """The tree and text after `removed` characters at `start` gave way to `inserted`, and
        the number of characters encoded again.

        A boundary holds as long as the space behind it and the characters around that stay, so
        the leaves of the two characters before the edit and of the one after it are counted
        again with those between."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        edited = text[:start] + inserted + text[end:]
        if not text:
            return TokenTree.over([(len(x), n) for x, n in zip(leaf_texts(edited), count(leaf_texts(edited)))]), edited, len(edited)
        first, region_start = self.leaf_at(max(start - 2, 0))
        last, last_start = self.leaf_at(min(end, len(text) - 1))
        region_end = last_start + self.chars[self.width + last] + len(edited) - len(text)
        parts = leaf_texts(edited[region_start:region_end])
        new = [(len(x), n) for x, n in zip(parts, count(parts))]
        if len(new) > last - first + 1:
            # More leaves than places: the tree is built anew from known counts.
            leaves = list(zip(self.chars[self.width :], self.tokens[self.width :]))
            leaves[first : last + 1] = new
            return TokenTree.over([x for x in leaves if x[0]]), edited, region_end - region_start
        for leaf, (c, t) in zip(range(first, last + 1), new + [(0, 0)] * (last - first + 1 - len(new))):
            self.chars[self.width + leaf], self.tokens[self.width + leaf] = c, t
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2
        return self, edited, region_end - region_start


def _counter(ranks: str, special: Mapping[str, int] = {}) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts, remembering those of up to _REMEMBERED pieces."""
    by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=_PRE_TOKENS, mergeable_ranks=by_bytes, special_tokens=dict(special))
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        pieces = []
        for text in texts:
            first, *rest = _CUT.split(text)
            pieces.append([first, *(" " + piece for piece in rest)])
        if len(known) > _REMEMBERED:
            known.clear()
        new = list({piece for own in pieces for piece in own if piece not in known})
        known.update((piece, len(encoding.encode(piece, allowed_special="all"))) for piece in new)
        return [sum(map(known.__getitem__, own)) for own in pieces]

    return count


def count_tokens(text: Column, ranks_file: str, special: Mapping[str, int] = {}) -> Column:
    """The token tree of a text column; `tokens[1]` is the text's number of tokens.

    `ranks_file` is a vocabulary in the rank format of tiktoken.  `special` has the ids of strings
    that are one token wherever they stand in a text; they hold no white space.
    Null and empty texts have a tree of one empty leaf."""
    ranks = Path(ranks_file).read_text(encoding="ascii")

    @F.arrow_udf(TREE_TYPE)
    def trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(ranks, special)
        for texts in batches:
            leaves = [leaf_texts(t or "") for t in texts.to_pylist()]
            counts = iter(count([leaf for own in leaves for leaf in own]))
            built = [TokenTree.over([(len(leaf), next(counts)) for leaf in own]) for own in leaves]
            yield _packed(built)

    return trees(text)


def _packed(trees: list[TokenTree]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(t.chars) for t in trees])]).astype(np.int32)
    columns = [pa.array([x for t in trees for x in values(t)], pa.int32()) for values in (lambda t: t.chars, lambda t: t.tokens)]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, c) for c in columns], ["chars", "tokens"])


def recount_tokens(text: Column, tree: Column, edits: Column, ranks_file: str, special: Mapping[str, int] = {}) -> Column:
    """`tree`, `text` and `encoded` (characters encoded again) after the edits of each document.

    An edit replaces `removed` characters at `start` by `inserted`, in the text that the edits
    before it have left.  Places beyond the text mean its end; null edits, or null fields of
    one, change nothing."""
    ranks = Path(ranks_file).read_text(encoding="ascii")

    @F.arrow_udf(f"struct<tree:{TREE_TYPE},text:string,encoded:bigint>")
    def recount(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        count = _counter(ranks, special)
        for texts, trees, edits_of in batches:
            new_trees, new_texts, encoded = [], [], []
            for body, packed, changes in zip(texts.to_pylist(), trees.to_pylist(), edits_of.to_pylist()):
                body, own, again = body or "", TokenTree(packed["chars"], packed["tokens"]), 0
                for change in changes or []:
                    if change is None or None in change.values():
                        continue
                    own, body, n = own.edit(body, change["start"], change["removed"], change["inserted"], count)
                    again += n
                new_trees.append(own)
                new_texts.append(body)
                encoded.append(again)
            yield pa.StructArray.from_arrays(
                [_packed(new_trees), pa.array(new_texts, pa.string()), pa.array(encoded, pa.int64())], ["tree", "text", "encoded"]
            )

    return recount(text, tree, edits)
