"""Moving documents between shards at the lowest cost in bytes.

Documents move in blocks: the documents of a shard are dealt to a fixed number of blocks by
their ids.  From the sizes of the old shards and the capacities of the new ones a minimum-cost
flow settles how many bytes each shard sends to each other one, blocks are chosen to match,
and only shards whose content changes are written again.

The driver sees one row per block, at most `_BLOCKS` plus one per shard in all; documents are
only ever joined with that bounded table.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir

# Blocks over all shards together.
_BLOCKS = 1 << 16
# Bytes of a document's record besides its text.
RECORD_BYTES = 16
# Text bytes per written file.
FILE_BYTES = 128 * 1024 * 1024


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus those of the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("bigint")


def cheapest_transfers(supply: list[int], capacity: list[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes that each old shard (row) gives to each new one (column) at the lowest total cost.

    `cost` is the price per byte, by default 0 for staying in the shard of the same number and
    1 for any move.  Successive shortest paths: as long as bytes are unplaced, they take the
    cheapest way to free capacity, which may push bytes placed before to other shards."""
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    if left.sum() > room.sum():
        raise ValueError("the new shards cannot hold all documents")
    if cost is None:
        cost = 1.0 - np.eye(len(left), len(room))
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        to_old, from_new = np.where(left > 0, 0.0, np.inf), np.full(len(left), -1)
        to_new, from_old = np.full(len(room), np.inf), np.full(len(room), -1)
        # Only a truly shorter way replaces a known one, so the ways never form a circle.
        while True:
            onward = to_old[:, None] + cost
            nearer = onward.min(axis=0) < to_new - 1e-9
            to_new[nearer], from_old[nearer] = onward.min(axis=0)[nearer], onward.argmin(axis=0)[nearer]
            back = np.where(flow > 0, to_new[None, :] - cost, np.inf)
            shorter = back.min(axis=1) < to_old - 1e-9
            if not shorter.any():
                break
            to_old[shorter], from_new[shorter] = back.min(axis=1)[shorter], back.argmin(axis=1)[shorter]
        end = int(np.where(room > 0, to_new, np.inf).argmin())
        path, new = [], end
        while new >= 0:
            old = int(from_old[new])
            path.append((old, new, int(from_new[old])))
            new = int(from_new[old])
        amount = min(left[path[-1][0]], room[end], *[flow[old, via] for old, _, via in path if via >= 0])
        for old, new, via in path:
            flow[old, new] += amount
            if via >= 0:
                flow[old, via] -= amount
        left[path[-1][0]] -= amount
        room[end] -= amount
    return flow


def assign_blocks(blocks: list[tuple[int, int, int]], flow: np.ndarray) -> dict[tuple[int, int], int]:
    """New shard of every (old shard, block), from (old shard, block, bytes) and the flow.

    Large blocks go first, each to the shard that still lacks most of its bytes, so what the
    whole blocks miss of the flow is about the size of the smallest ones.  The difference is
    carried to the next old shard that sends to the same new one."""
    owed = np.zeros(flow.shape[1], np.int64)
    by_shard: dict[int, list[tuple[int, int]]] = {}
    for old, block, size in blocks:
        by_shard.setdefault(old, []).append((size, block))
    placed = {}
    # Shards with few receivers first: the last ones can even out the most.
    for old in sorted(by_shard, key=lambda i: (np.count_nonzero(flow[i]), i)):
        receivers = np.flatnonzero(flow[old])
        wants = [(-int(flow[old, new] + owed[new]), int(new)) for new in receivers]
        heapq.heapify(wants)
        for size, block in sorted(by_shard[old], reverse=True):
            lacks, new = wants[0]
            heapq.heapreplace(wants, (lacks + size, new))
            placed[old, block] = new
        for lacks, new in wants:
            owed[new] = -lacks
    return placed


def reshard(
    docs: DataFrame, old_shard: Column, old_shards: int, new_shards: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`docs` over shards 0 to `new_shards` - 1 of near equal bytes, moving as few as possible.

    `old_shard` gives each row's present shard, 0 to `old_shards` - 1.  Returns the columns of
    `docs` in a struct `document`, `shard`, `slot` (the row's place in its shard, from 0 without
    gaps) and `moved`.  Shards that gain or lose documents are written anew, one Parquet folder
    each, and read back; the rows of all others are returned from `docs`.

    Null and empty texts count with their record alone.  Rows that repeat an id fall into one
    block.  Equal texts are not kept together.  An empty table gives an empty one."""
    spark = docs.sparkSession
    per_shard = max(1, _BLOCKS // max(old_shards, 1))
    rows = docs.select(
        F.struct("*").alias("document"),
        old_shard.cast("int").alias("old"),
        F.pmod(F.xxhash64(id_column), F.lit(per_shard)).cast("int").alias("block"),
        document_size(F.col(text_column)).alias("size"),
    )
    blocks = [tuple(r) for r in rows.groupBy("old", "block").agg(F.sum("size"), F.count("*")).collect()]
    supply = [0] * old_shards
    for old, _, size, _ in blocks:
        supply[old] += size
    share, rest = divmod(sum(supply), new_shards)
    flow = cheapest_transfers(supply, [share + (i < rest) for i in range(new_shards)])
    placed = assign_blocks([b[:3] for b in blocks], flow)
    changed = {x for (old, _), new in placed.items() if old != new for x in (old, new)}
    # Blocks lie in their shard one after the other; a file holds as many as fill it.
    first_slot, first_byte, layout = [0] * new_shards, [0] * new_shards, []
    for old, block, size, count in sorted(blocks):
        new = placed[old, block]
        layout.append((old, block, new, first_byte[new] // FILE_BYTES, first_slot[new], new in changed))
        first_slot[new] += count
        first_byte[new] += size
    schema = "old int, block int, shard int, file bigint, first_slot bigint, changed boolean"
    located = rows.join(F.broadcast(spark.createDataFrame(layout, schema)), ["old", "block"])
    inside = Window.partitionBy("shard", "file", "old", "block").orderBy("id")
    slot = F.col("first_slot") + F.row_number().over(inside) - 1
    located = located.withColumn("id", F.col(f"document.{id_column}")).repartition("shard", "file")
    located = located.select("document", slot.alias("slot"), (F.col("old") != F.col("shard")).alias("moved"), "shard", "changed")
    folder = new_work_dir(spark, "shards")
    files = located.filter("changed").drop("changed")
    files.write.mode("error").partitionBy("shard").parquet(folder)
    out = spark.read.schema(files.schema).parquet(folder)
    if len(changed) < new_shards:
        out = out.unionByName(located.filter("not changed").drop("changed"))
    return out
