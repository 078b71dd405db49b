"""Upsert of new snapshot rows into the stored history.

Semantics of a sequential upsert keyed by (period, item_code): new keys are
inserted, matched keys take every column of the new row (NULLs included) and
keep their id, keys missing from the new rows stay untouched.  Where both sides
know when a row's upload arrived, the later arrival wins, so the history doesn't
depend on the order in which reports are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.schema import KEY_COLUMNS, STORED_COLUMNS


def new_ids(first_upload: Column, span: Column, base_id: Column) -> Column:
    """Ids for new keys, unique and above `base_id`: the row's place among all
    (upload_id, row_num) pairs, with `first_upload` the smallest upload id and
    `span` the largest row number.  Computed per row from scalars of small
    tables, so no global sort or single task is needed, and a recomputed
    partition gets the same ids."""
    return (
        F.coalesce(base_id, F.lit(0)).cast("bigint")
        + (F.col("upload_id") - first_upload) * span
        + F.col("row_num")
    )


def assign_ids(old: DataFrame, new_rows: DataFrame, first_upload: Column, span: Column) -> DataFrame:
    """Surrogate ids for (period, item_code) keys: old keys keep theirs."""
    keys = new_rows.select(*KEY_COLUMNS, "upload_id", "row_num")
    old_keys = old.select(*KEY_COLUMNS, F.col("id").alias("_old_id"))
    base = old.agg(F.max("id")).scalar()
    joined = keys.join(old_keys, KEY_COLUMNS, "full_outer")
    return joined.select(
        *KEY_COLUMNS, F.coalesce(F.col("_old_id"), new_ids(first_upload, span, base)).alias("id")
    )


def merge_reports(
    old: DataFrame, new_rows: DataFrame, first_upload: Column, span: Column, base_id: Column, parts: int = 1
) -> DataFrame:
    """As merge_snapshots, for all rows of several reports at once: of a repeated key the row written
    last counts.  Both sides have `arrival`; the rows of the result lie by day.

    Every row is shuffled once.  The rows of a day meet in `parts` partitions, and windows over the
    keys tell there which rows stay and whose id a new row takes."""
    columns = [*STORED_COLUMNS, "arrival", "row_num", "_new"]
    new = new_rows.withColumns({"id": new_ids(first_upload, span, base_id), "_new": F.lit(True)}).select(*columns)
    both = new.unionByName(old.withColumns({"row_num": F.lit(None).cast("bigint"), "_new": F.lit(False)}).select(*columns))
    both = both.withColumns({"day": F.to_date("period"), "_part": F.pmod(F.hash("item_code"), F.lit(parts))}).repartition("day", "_part")
    key = Window.partitionBy("day", "_part", *KEY_COLUMNS)
    last_first = key.orderBy(F.desc("_new"), F.desc("arrival"), F.desc("row_num"))
    rows = both.withColumn("_place", F.row_number().over(last_first)).filter("not _new or _place = 1")
    rows = rows.withColumns({"_reported": F.max("_new").over(key), "_newest": F.max(F.when(F.col("_new"), F.col("arrival"))).over(key)})
    replaced = ~F.col("_new") & F.col("_reported") & F.coalesce(F.col("arrival") <= F.col("_newest"), F.lit(True))
    rows = rows.withColumn("_replaced", replaced)
    # A new row stands in for every stored row that it replaces.
    taken = F.collect_list(F.when(F.col("_replaced"), F.struct(F.col("id").alias("_id")))).over(key)
    rows = rows.withColumns({"_taken": taken, "_stored": F.count_if(~F.col("_new")).over(key)}).filter("not _replaced")
    own = F.array(F.struct(F.lit(None).cast("bigint").alias("_id")))
    ids = F.when(F.col("_new") & (F.col("_stored") > 0), F.col("_taken")).otherwise(own)
    out = rows.select("*", F.inline(ids)).withColumn("id", F.coalesce("_id", "id"))
    return out.select(*STORED_COLUMNS, "arrival")


def merge_snapshots(
    old: DataFrame, new_rows: DataFrame, first_upload: Column, span: Column, base_id: Column | None = None
) -> DataFrame:
    """The history after upserting `new_rows` (one row per key, stored columns
    without id, plus upload_id and row_num) into `old` (stored columns).  New ids
    start above `base_id`, by default the largest id of `old`.  With `arrival` on both
    sides it is part of the result, and rows that arrived after the new one stay."""
    base = old.agg(F.max("id")).scalar() if base_id is None else base_id
    ids = new_ids(first_upload, span, base)
    columns = [*STORED_COLUMNS, *[c for c in ("arrival",) if c in old.columns and c in new_rows.columns]]
    n = new_rows.select(
        *KEY_COLUMNS,
        ids.alias("_new_id"),
        *[F.col(c).alias(f"_n_{c}") for c in columns if c not in ("id", *KEY_COLUMNS)],
        F.lit(True).alias("_in_new"),
    )
    joined = old.join(n, KEY_COLUMNS, "full_outer")
    from_new = F.coalesce(F.col("_in_new"), F.lit(False))
    if "arrival" in columns:
        from_new &= F.coalesce(F.col("arrival") <= F.col("_n_arrival"), F.lit(True))
    out = []
    for c in columns:
        if c == "id":
            out.append(F.coalesce(F.col("id"), F.col("_new_id")).alias("id"))
        elif c in KEY_COLUMNS:
            out.append(F.col(c))
        else:
            out.append(F.when(from_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*out)
