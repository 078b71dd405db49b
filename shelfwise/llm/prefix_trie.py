"""Conversations as a trie of their common beginnings.

Every different sequence of first turns is a node; its parent lacks the last of them.  A node is
named by its smallest conversation and its depth.  What a subtree holds (leaves, text that its
conversations share) follows from an Euler tour: each node has an arc that enters it and one that
leaves it, and every arc knows the next one.  The list of arcs is ranked by pointer jumping: in
each pass an arc takes over the sum of the arc it points to and that arc's own pointer, so about
log n joins give every arc the sum of all arcs after it, and a subtree's total is the difference
of its two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.running_total import running_total
from shelfwise.session import remove_work_dir, staged

# Turns of one conversation, and children of one node, that a task orders at once.
_RANGE_BITS = 13

NODE = ["conv_id", "depth"]


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes`: conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_bytes.  `ends`: conv_id and depth of the node where each conversation
    `member` ends."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with a key for its conversation's turns so far (`key`) and before it (`parent_key`).

    A key is the sum of hashes of about 95 bits of (place, role, text), so long conversations
    are summed in parts."""
    place, role, text = F.col("place"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    wide = F.xxhash64(place, role, text).cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.hash(place, role, text)
    own = turns.select("conv_id", place.cast("bigint").alias("depth"), F.octet_length(text).cast("bigint").alias("bytes"), wide.cast("decimal(38,0)").alias("_own"))
    own = own.withColumn("_range", F.expr(f"shiftright(depth, {_RANGE_BITS})"))
    summed = running_total(own, ["conv_id"], "_range", ["depth"], "_own", "parent_key")
    return summed.select("conv_id", "depth", "bytes", "parent_key", (F.col("parent_key") + F.col("_own")).cast("decimal(38,0)").alias("key"))


def _next_sibling(nodes: DataFrame) -> DataFrame:
    """`nodes` with `next_conv_id`, the next larger child of the same parent.

    Children are ordered within ranges of ids, and the ranges among each other."""
    ranged = nodes.withColumn("_range", F.expr(f"shiftright(conv_id, {_RANGE_BITS})"))
    parent = ["depth", "parent_conv_id"]
    firsts = ranged.groupBy(*parent, "_range").agg(F.min("conv_id").alias("_first"))
    firsts = firsts.withColumn("_after", F.lead("_first").over(Window.partitionBy(*parent).orderBy("_range"))).drop("_first")
    inside = F.lead("conv_id").over(Window.partitionBy(*parent, "_range").orderBy("conv_id"))
    linked = ranged.withColumn("_inside", inside).join(firsts, [*parent, "_range"], "left")
    return linked.withColumn("next_conv_id", F.coalesce("_inside", "_after")).drop("_inside", "_after", "_range")


def tour_arcs(nodes: DataFrame) -> DataFrame:
    """The enter arc (`arc` = 2 * depth) and the exit arc (2 * depth + 1) of every node, with the arc that follows."""

    def arc(conv_id: str, number: Column) -> Column:
        return F.struct(F.col(conv_id).alias("conv_id"), number.alias("arc"))

    into, out_of = 2 * F.col("depth"), 2 * F.col("depth") + 1
    enter = F.when(F.col("first_child").isNotNull(), arc("first_child", into + 2)).otherwise(arc("conv_id", out_of))
    leave = F.when(F.col("next_conv_id").isNotNull(), arc("next_conv_id", into)).when(
        F.col("parent_conv_id").isNotNull(), arc("parent_conv_id", out_of - 2)
    )
    nothing = F.lit(0).cast("bigint")
    arcs = F.array(
        F.struct(into.alias("arc"), enter.alias("next"), F.col("leaf").alias("leaves"), F.col("saved")),
        F.struct(out_of.alias("arc"), leave.alias("next"), nothing.alias("leaves"), nothing.alias("saved")),
    )
    out = nodes.select("conv_id", F.explode(arcs).alias("_arc")).select("conv_id", "_arc.*")
    return out.select("conv_id", "arc", F.col("next.conv_id").alias("next_conv"), F.col("next.arc").alias("next_arc"), "leaves", "saved")


def rank_tour(arcs: DataFrame) -> DataFrame:
    """`arcs` with `leaves` and `saved` summed from each arc to the end of the tour."""
    now, folder = staged(arcs, "tour")
    while not now.filter("next_conv is not null").isEmpty():
        ahead = now.select(
            F.col("conv_id").alias("next_conv"), F.col("arc").alias("next_arc"), F.col("next_conv").alias("_conv"),
            F.col("next_arc").alias("_arc"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"),
        )
        jumped = now.filter("next_conv is not null").join(ahead, ["next_conv", "next_arc"]).select(
            "conv_id", "arc", F.col("_conv").alias("next_conv"), F.col("_arc").alias("next_arc"),
            (F.col("leaves") + F.col("_leaves")).alias("leaves"), (F.col("saved") + F.col("_saved")).alias("saved"),
        )
        done = folder
        now, folder = staged(jumped.unionByName(now.filter("next_conv is null")), "tour")
        remove_work_dir(now.sparkSession, done)
    return now


def build_trie(turns: DataFrame, conversations: DataFrame) -> PrefixTrie:
    """The trie of `turns` (conv_id, place from 1 without gaps, role, text) of all `conversations` (conv_id).

    Null role and text count as empty; rows without conv_id are left out, and so are other
    columns.  Conversations without turns are members of the root.  `saved_bytes` counts, over a
    subtree, the last text of every node once for each member but one.  Without conversations
    there is no node."""
    members = conversations.filter("conv_id is not null").select("conv_id").distinct()
    prefixes, _ = staged(_prefixes(turns.filter("conv_id is not null")), "prefixes")
    nodes = prefixes.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("parent_key").alias("parent_key"), F.max("bytes").alias("bytes")
    )
    zero = F.lit(0).cast("decimal(38,0)")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.select(F.lit(0).cast("bigint").alias("depth"), zero.alias("key"), "conv_id", "n_convs", F.lit(None).cast("decimal(38,0)").alias("parent_key"), F.lit(0).cast("bigint").alias("bytes"))
    keyed, _ = staged(nodes.unionByName(root), "trie-keys")

    above = keyed.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    tree, _ = staged(keyed.join(above, ["depth", "parent_key"], "left").select(*NODE, "parent_conv_id", "n_convs", "bytes"), "trie")
    children = tree.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.count("*").alias("n_children"), F.min("conv_id").alias("first_child")
    )
    linked = _next_sibling(tree).join(children, NODE, "left").withColumns(
        {"leaf": F.col("first_child").isNull().cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}
    )
    ranked = rank_tour(tour_arcs(linked))
    entered = F.col("arc") % 2 == 0
    subtrees = ranked.groupBy("conv_id", F.floor(F.col("arc") / 2).alias("depth")).agg(
        *[F.sum(F.when(entered, F.col(c)).otherwise(-F.col(c))).alias(name) for c, name in (("leaves", "n_leaves"), ("saved", "saved_bytes"))]
    )
    nodes = tree.drop("bytes").join(children.drop("first_child"), NODE, "left").join(subtrees, NODE).fillna(0, ["n_children"])

    last = prefixes.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct("depth", "key")).alias("_end")).select("member", "_end.*")
    ends = members.withColumnRenamed("conv_id", "member").join(last, "member", "left").select("member", F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("key", zero).alias("key"))
    return PrefixTrie(nodes, ends.join(keyed.select(*NODE, "key"), ["depth", "key"]).select(*NODE, "member"))


def member_digests(ends: DataFrame) -> DataFrame:
    """`ends_sha256` of every node where conversations end: SHA-256 of their ids in ascending
    order, joined by commas.

    Ids are first joined in ranges; a node's few long pieces then pass through one hash in order."""
    pieces = ends.groupBy(*NODE, F.expr("shiftright(member, 16)").alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda m: m.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done: list[tuple[int, int, str]] = []
        for batch in batches:
            for conv_id, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (conv_id, depth) != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield _digest_batch(done)
            done = []
        if node is not None:
            yield _digest_batch([(*node, state.hexdigest())])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")


def _digest_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends_sha256"])
