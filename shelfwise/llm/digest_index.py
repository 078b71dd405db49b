"""Exact duplicates, found through a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row for each text ever kept.  New
documents are first reduced to one row per digest, whatever the number of copies, then
matched with the index in a sort-merge join that only moves the new side, and what the index
lacks is appended.  Only built-in SQL functions run.

What a batch appends carries the batch's name.  A batch that is given again, because a step
after it failed, finds its own entries as new and adds none twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

_INDEX_SCHEMA = "digest binary, keep_id bigint, batch string"


def normalized(text: Column) -> Column:
    """Text without ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), F.lit(""))


class DigestIndex:
    """The digest index stored as the catalog table `table`, created when absent.

    `buckets` is fixed when the table is created; one bucket should hold what a task can sort,
    some ten million digests."""

    def __init__(self, spark: SparkSession, table: str, buckets: int):
        self.spark, self.table, self.buckets = spark, table, buckets
        if not spark.catalog.tableExists(table):
            self._write(spark.createDataFrame([], _INDEX_SCHEMA), "error")

    def _write(self, rows: DataFrame, mode: str) -> None:
        by_bucket = rows.repartition(self.buckets, "digest")
        by_bucket.write.mode(mode).bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None) -> DataFrame:
        """Enter `docs` and return one row per row of it: `id_column`, `n_chars`, `digest`,
        `keep_id`, `group_size` (its copies in `docs`) and `kept`.  Give the same `batch` when
        the same documents are entered again after a failure; without it, each call is its own.

        Texts are equal when they are identical without ASCII white space.  A text known from
        an earlier call keeps its earlier document, so none of `docs` is kept for it; else the
        row with the most code points, then the smallest id stays.  Null counts as empty, and
        empty texts equal each other.  Rows that repeat id and text are told apart by nothing:
        if they win, all are marked.  An empty table gives an empty one; other columns are
        ignored."""
        text = F.coalesce(F.col(text_column), F.lit(""))
        own = staged(
            docs.select(
                F.col(id_column).alias("id"),
                F.length(text).cast("bigint").alias("n_chars"),
                F.unhex(F.sha2(normalized(text), 256)).alias("digest"),
            ),
            "digests",
        )
        best = F.struct((-F.col("n_chars")).alias("less"), F.col("id").isNull().alias("nameless"), "id")
        groups = staged(
            own.groupBy("digest").agg(F.min(best)["id"].alias("best_id"), F.count("*").alias("group_size")), "digest-groups"
        )
        batch = batch or uuid.uuid4().hex
        index = self.spark.table(self.table)
        known = index.filter(F.col("batch") != batch).drop("batch")
        fresh = groups.join(known.hint("merge"), "digest", "left_anti")
        fresh = staged(fresh.select("digest", F.col("best_id").alias("keep_id")), "new-digests")
        earlier = groups.join(known.hint("merge"), "digest").select("digest", "keep_id", "group_size", F.lit(False).alias("_new"))
        now = groups.join(fresh, "digest").select("digest", "keep_id", "group_size", F.lit(True).alias("_new"))
        verdicts = staged(earlier.unionByName(now), "digest-verdicts")
        entered = index.filter(F.col("batch") == batch)
        if entered.isEmpty():
            self._write(fresh.withColumn("batch", F.lit(batch)), "append")
        kept = F.col("_new") & F.col("id").eqNullSafe(F.col("keep_id"))
        # Both sides come from files: adaptive execution can split the partition of a digest
        # that a large part of all documents shares.
        return own.join(verdicts, "digest").select(
            F.col("id").alias(id_column), "n_chars", "digest", "keep_id", "group_size", kept.alias("kept")
        )

    def new_documents(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None) -> DataFrame:
        """Enter `docs` and return the rows that stay, with the columns of `docs`; `batch` as for `add`.

        Of rows that repeat both id and text, one stays."""
        text = F.coalesce(F.col(text_column), F.lit(""))
        digest, n_chars = F.unhex(F.sha2(normalized(text), 256)), F.length(text).cast("bigint")
        rows = docs.select(F.struct("*").alias("row"), digest.alias("digest"), F.xxhash64(id_column, n_chars).alias("key"))
        keep = self.add(docs, id_column, text_column, batch).filter("kept")
        keep = keep.select("digest", F.xxhash64(id_column, "n_chars").alias("key")).distinct()
        return rows.join(keep, ["digest", "key"]).dropDuplicates(["digest", "key"]).select("row.*")
