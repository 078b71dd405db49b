"""Mixing sources of documents to target weights by weighted fair queueing.

Every source serves its shuffled documents in turn, again from the start when all are used.
A document's virtual finish time is the number of words its source has served by then,
divided by the source's target.  Sorted by that time, the sources advance together in
proportion to their targets, and the mix is what comes before the total budget is spent.

Everything runs on narrow rows (id, source, size) in built-in SQL functions.  Sources and
the mix as a whole may be of any size: running totals are taken bucket by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.running_total import running_total
from shelfwise.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
# Documents per bucket of a running total.
_BUCKET_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: list[int], budget_share: float, max_passes: int) -> DataFrame:
    """`source`, `source_no`, `documents`, `source_size`, `target`, `budget`, one row a source.

    Sources in order of their names, null last, take the weights in turn and share the budget,
    `budget_share` of all words, by weight.  No target exceeds `max_passes` times its source's
    size; what a source cannot take is shared by the others in the same way.

    Sources fill up in the order of capacity per weight.  The share per weight that is left
    for each source, once all before it are full, peaks at the level where nobody else fills
    up, so that peak settles every target at once."""
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(w) for w in weights])
    ranked = (
        sources.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("_weight", F.element_at(turns, (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("_most", F.col("source_size") * max_passes)
        .withColumn("budget", F.floor(F.sum("source_size").over(everything) * F.lit(budget_share)))
    )
    fullest = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("_most").over(earlier), F.lit(0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0))
    )
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * F.max("_level").over(everything))
    return ranked.withColumn("_level", level).select(
        "source", "source_no", "documents", "source_size", target.alias("target"), "budget"
    )


def mix_sources(
    docs: DataFrame,
    weights: list[int],
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: `id_column`, `source_column`, `size` in words, `source_size`,
    `target` of the source, `copies` in the mix, `taken` words (copies times size) and
    `first_at`, the words of the mix before its first copy (null when it is not taken).

    Null texts have size 0, and a document without words is taken once, at no cost.  A null
    source is a source of its own.  Rows that repeat an id within a source are one document
    of their joint size.  An empty table gives an empty one; other columns are ignored.
    The order depends on `seed` and the ids alone, so runs agree."""
    sized = staged(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
        )
        .groupBy("id", "source")
        .agg(F.sum("size").alias("size")),
        "sized-documents",
    )
    targets = staged(source_targets(sized, weights, budget_share, max_passes), "source-targets")
    place = F.xxhash64("id", F.lit(seed))
    queued = (
        sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_place", place)
        .withColumn("_bucket", F.pmod(F.shiftright("_place", 16), F.ceil(F.col("documents") / _BUCKET_ROWS)))
    )
    served = staged(running_total(queued, ["source_no"], "_bucket", ["_place", "id"], "size", "_served"), "served-documents")
    passes = F.explode(F.expr(f"sequence(0L, {max_passes - 1}L)"))
    finish = (F.col("_pass") * F.col("source_size") + F.col("_served") + F.col("size")) / F.col("target")
    # Virtual time runs at the same pace everywhere: its equal slices hold about equal words.
    n_slices = sized.agg(F.ceil(F.count("*") / _BUCKET_ROWS)).scalar()
    copies = (
        served.filter("size > 0")
        .withColumn("_pass", passes)
        .withColumn("_finish", finish)
        .withColumn("_slice", F.floor(F.col("_finish") * n_slices))
    )
    mixed = running_total(copies, [], "_slice", ["_finish", "source_no", "_pass", "_place", "id"], "size", "_at")
    mixed = mixed.filter(F.col("_at") + F.col("size") <= F.col("budget"))
    taken = mixed.groupBy("id", "source_no").agg(F.count("*").alias("copies"), F.min("_at").alias("first_at"))
    out = served.join(taken, ["id", "source_no"], "left")
    n = F.when(F.col("size") == 0, 1).otherwise(F.coalesce("copies", F.lit(0))).cast("int")
    return out.select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        n.alias("copies"),
        (n * F.col("size")).alias("taken"),
        "first_at",
    )


def take_mix(docs: DataFrame, weights: list[int], **options) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as mix_sources takes it.

    Columns are those of `docs`; options are those of mix_sources."""
    id_column, source_column = options.get("id_column", "doc_id"), options.get("source_column", "source")
    plan = mix_sources(docs, weights, **options).filter("copies > 0")
    plan = plan.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), "copies")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col(f"row.{id_column}").eqNullSafe(F.col("id")) & F.col(f"row.{source_column}").eqNullSafe(F.col("source"))
    return rows.join(plan, same).select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
