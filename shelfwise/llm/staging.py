"""Cutting long plans: results written to shared storage and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_work_dir

# Bytes of text that one Arrow batch carries into a Python worker.  Documents differ in
# length by orders of magnitude, so a limit in rows alone does not bound memory.
BATCH_BYTES = 8 * 1024 * 1024


def bound_batches(spark: SparkSession) -> None:
    """Limit what Python workers get at once by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def staged(table: DataFrame, purpose: str) -> DataFrame:
    """`table` written as Parquet below the shared work folder and read back.

    Later steps start from the files: nothing above is computed twice, and a lost executor
    costs a read instead of the whole plan."""
    spark = table.sparkSession
    folder = new_work_dir(spark, purpose)
    table.write.mode("error").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
