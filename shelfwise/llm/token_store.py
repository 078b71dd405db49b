"""Token ids on disk, with access by document key in constant time.

A store is a Parquet folder with one row per shard.  `ids` holds the raw ids of the shard's
documents one after the other, in ascending order of their keys, as little-endian unsigned
integers of `id_bytes` bytes.  A minimal perfect hash gives every key of the shard a slot of
its own without storing the keys: `seeds` are its parameters, and at the slot lie the key's
`fingerprints` entry, by which foreign keys are told, and the place of its ids (`places`).
`keys` serves full reads.

Spark writes the files, so a store can lie wherever Spark writes, and a task that runs twice
leaves one result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.pieces import cut, ids_of_texts, joinable
from shelfwise.llm.staging import bound_batches

# Ids per shard; a longer document has a shard of its own.
SHARD_IDS = 4_000_000
# Pieces that the tokenizer gets as one text.
_TOGETHER = 256
# Keys per bucket of the hash, on average.
_BUCKET_KEYS = 4
_SHARD = pa.schema(
    [
        ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
        ("keys", pa.binary()), ("seeds", pa.binary()), ("fingerprints", pa.binary()), ("places", pa.binary()), ("ids", pa.binary()),
    ]
)
_SHARD_DDL = (
    "first_key bigint, last_key bigint, n_ids bigint, id_bytes int, "
    "keys binary, seeds binary, fingerprints binary, places binary, ids binary"
)


def _mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each key under a seed (the finalizer of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + (np.asarray(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash over distinct integer keys: n keys take the slots 0 to n - 1.

    Keys fall into small buckets, and each bucket has a seed under which all its keys hit free
    slots.  Buckets of one key, placed last, hold their slot itself, as a negative number."""

    def __init__(self, seeds: np.ndarray, size: int):
        self.seeds, self.size = seeds, size

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        size = len(keys)
        seeds = np.zeros(size // _BUCKET_KEYS + 1, np.int32)
        bucket = (_mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        buckets = np.split(order, np.cumsum(np.bincount(bucket, minlength=len(seeds)))[:-1])
        taken = np.zeros(size, bool)
        by_size = sorted((b for b in range(len(seeds)) if len(buckets[b])), key=lambda b: -len(buckets[b]))
        several = [b for b in by_size if len(buckets[b]) > 1]
        for b in several:
            members, seed = keys[buckets[b]], 1
            while True:
                trial = np.arange(seed, seed + 16)
                slots = _mixed(members[None, :], trial[:, None]) % np.uint64(size)
                ordered = np.sort(slots, axis=1)
                fits = ~taken[slots.astype(np.int64)].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    chosen = int(fits.argmax())
                    break
                seed += 16
            taken[slots[chosen].astype(np.int64)] = True
            seeds[b] = trial[chosen]
        for b, slot in zip(by_size[len(several) :], np.flatnonzero(~taken)):
            seeds[b] = -slot - 1
        return cls(seeds, size)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets the slot of another."""
        seed = self.seeds[(_mixed(keys, 0) % np.uint64(len(self.seeds))).astype(np.int64)].astype(np.int64)
        by_seed = (_mixed(keys, np.maximum(seed, 0)) % np.uint64(self.size)).astype(np.int64)
        return np.where(seed < 0, -seed - 1, by_seed)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32)


def _shard_row(keys: list[int], lengths: list[int], ids: list[np.ndarray], id_type: np.dtype) -> pa.RecordBatch:
    key = np.array(keys, np.int64)
    places = np.zeros((len(key), 2), "<i8")
    places[:, 1] = lengths
    places[:, 0] = np.cumsum(places[:, 1]) - places[:, 1]
    index = PerfectHash.build(key)
    slots = index.slots(key)
    prints, by_slot = np.zeros(len(key), "<u4"), np.zeros_like(places)
    prints[slots], by_slot[slots] = _fingerprints(key), places
    payload = np.concatenate(ids).astype(id_type)
    values = [
        key[0], key[-1], len(payload), id_type.itemsize,
        key.astype("<i8").tobytes(), index.seeds.astype("<i4").tobytes(), prints.tobytes(), by_slot.tobytes(), payload.tobytes(),
    ]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _SHARD.types)], schema=_SHARD)


def _lookup(shard: dict, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(key, place in the shard, ids) of those keys that the shard holds."""
    if not len(keys):
        return
    prints = np.frombuffer(shard["fingerprints"], "<u4")
    places = np.frombuffer(shard["places"], "<i8").reshape(-1, 2)
    ids = np.frombuffer(shard["ids"], f"<u{shard['id_bytes']}")
    slots = PerfectHash(np.frombuffer(shard["seeds"], "<i4"), len(prints)).slots(keys)
    for key, slot, known in zip(keys.tolist(), slots.tolist(), prints[slots] == _fingerprints(keys)):
        if known:
            place, n = places[slot]
            yield key, int(place), ids[place : place + n]


class TextEncoder:
    """Encodes batches of texts, each different piece once.

    The tokenizer gets many pieces as one text.  Byte-level vocabularies write one character a
    byte, so the characters of the tokens tell where a piece ends."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that may follow each other, and the number of ids of each."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
        data, ends = memoryview(pieces.buffers()[2]), offsets[1:] - offsets[0]
        cuts = [*offsets[:-1:_TOGETHER].tolist(), int(offsets[-1])]
        ids = np.concatenate(self._encode([str(data[a:b], "utf-8") for a, b in zip(cuts, cuts[1:])]))
        reached = np.cumsum(self.widths[ids])
        stops = np.searchsorted(reached, ends) + 1
        if stops[-1] > len(ids) or (reached[stops - 1] != ends).any():
            raise ValueError("the tokenizer's vocabulary is not byte-level")
        return ids, np.diff(stops, prepend=0)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts in order, and the number of ids of each text."""
        pieces, counts = cut(texts)
        different = pieces.dictionary
        if not len(different):
            return np.zeros(0, np.uint32), counts
        follows = joinable(different)
        alone = self._encode(different.filter(pa.array(~follows)).to_pylist())
        ids, lengths = np.concatenate([np.zeros(0, np.uint32), *alone]), np.zeros(len(different), np.int64)
        lengths[~follows] = [len(a) for a in alone]
        firsts = np.zeros_like(lengths)
        firsts[~follows] = np.cumsum(lengths[~follows]) - lengths[~follows]
        if follows.any():
            joined, lengths[follows] = self._encode_joined(different.filter(pa.array(follows)))
            firsts[follows] = len(ids) + np.cumsum(lengths[follows]) - lengths[follows]
            ids = np.concatenate([ids, joined])
        return ids_of_texts(pieces, counts, ids, firsts, lengths)


@lru_cache(1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """An encoder that a Python worker keeps from task to task."""
    # Spark runs a task on each core, so the tokenizer needs no threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text with the byte-level tokenizer of `tokenizer_file` and write a store to `folder`.

    Every document ends with `end_id`; null and empty texts are that id alone.  Rows that repeat
    a key are stored one after the other as one document.  Rows without a key could not be found
    again and are left out.  An empty table gives an empty store; other columns are ignored."""
    bound_batches(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        id_type = np.dtype("<u2" if max(len(encode.widths), end_id + 1) <= 1 << 16 else "<u4")
        keys, lengths, ids, held = [], [], [], 0
        for batch in batches:
            flat, counts = encode(batch.column(1))
            start = 0
            for key, n in zip(batch.column(0).to_pylist(), counts.tolist()):
                if held >= SHARD_IDS and key != keys[-1]:
                    yield _shard_row(keys, lengths, ids, id_type)
                    keys, lengths, ids, held = [], [], [], 0
                if keys and key == keys[-1]:
                    lengths[-1] += n + 1
                else:
                    keys.append(key)
                    lengths.append(n + 1)
                ids += [flat[start : start + n].astype(id_type), np.array([end_id], id_type)]
                start += n
                held += n + 1
        if keys:
            yield _shard_row(keys, lengths, ids, id_type)

    rows = docs.select(F.col(id_column).cast("bigint").alias("key"), F.col(text_column).alias("text")).filter("key is not null")
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(pack, _SHARD_DDL).write.mode("error").option("parquet.block.size", 64 << 20).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a store: `key`, `start` (ids of all documents before it) and `ids`
    (little-endian unsigned 32-bit integers), each fetched through the index of its shard."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                rows = [(k, p, i.astype("<u4").tobytes()) for k, p, i in _lookup(shard, np.frombuffer(shard["keys"], "<i8"))]
                keys, places, ids = zip(*rows)
                first = pa.array([shard["first_key"]] * len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([first, pa.array(keys, pa.int64()), pa.array(places, pa.int64()), pa.array(ids, pa.binary())], ["first_key", "key", "place", "ids"])

    shards = spark.read.schema(_SHARD_DDL).parquet(folder)
    found = shards.mapInArrow(unpack, "first_key bigint, key bigint, place bigint, ids binary")
    # One narrow row per shard of millions of ids.
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("first_key", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_start"))
    return found.join(starts, "first_key").select("key", (F.col("_start") + F.col("place")).alias("start"), "ids")


def fetch_tokens(spark: SparkSession, folder: str, keys: list[int]) -> dict[int, list[int]]:
    """Ids of the given documents; unknown keys are absent.

    Reads only shards whose range of keys holds one of `keys`, and hashes once per key there."""
    if not keys:
        return {}
    wanted = np.unique(np.array(keys, np.int64))
    ranges = F.exists(F.array(*[F.lit(int(k)) for k in wanted]), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    near = F.col("last_key").__ge__(int(wanted[0])) & F.col("first_key").__le__(int(wanted[-1]))
    shards = spark.read.schema(_SHARD_DDL).parquet(folder).filter(near & ranges).drop("keys")
    out = {}
    for row in shards.toLocalIterator():
        held = wanted[(wanted >= row.first_key) & (wanted <= row.last_key)]
        out |= {key: ids.tolist() for key, _, ids in _lookup(row.asDict(), held)}
    return out
