"""Labelled documents for training: which rows a model may learn from, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Rows that no model learns from: those whose CRC-32 of the id as text leaves 1 by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """`text` and `label` of at most `rows` labelled documents outside the held-out third.

    The sample is drawn by a hash of the ids, so runs agree; it is small enough to broadcast."""
    own = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label is not null")
    own = own.filter(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(own), "doc_id").select("doc_id", "text", "label")
