"""Continuous ingest: uploads arriving in a landing folder are loaded batch by
batch into the snapshot store.

Each file in the landing folder is one decoded upload: its upload columns and,
for a readable sheet, one record per sheet row (row_num, cells); an upload
without rows has a single record with NULL row_num.  The file source processes
files oldest first by modification time, which is the arrival time.

Every micro-batch runs the batch load (admission, column check, cleaning,
last-row-wins, upsert) against the table left by earlier batches.  There is no
watermark: a week of any age is merged, and of two reports with the same key the
one that arrived later counts, however the files fall into batches.  Progress
lives in the checkpoint, the
only other state is the store, so a restart resumes after the last committed
batch and never loads an upload twice.  Each batch's outputs (store days,
replies, refreshed metrics) are written idempotently, so a batch replayed after
a failure gives the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import metrics as M
from shelfwise.operators.reports import ReportBatch
from shelfwise.operators.sheets import Contract
from shelfwise.plans.stored_load import load_batch
from shelfwise.session import at_once
from shelfwise.sources.snapshot_store import SnapshotStore

CELL = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landing_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("sender_id", T.LongType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("read_error", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)
UPLOAD_FIELDS = [f.name for f in LANDING_SCHEMA.fields if f.name not in ("row_num", "cells")]


def decoded_uploads(batch: DataFrame, contract: Contract) -> ReportBatch:
    """One micro-batch of landing files as a batch of reports."""
    # Equal rows are combined by hash first; only a row or so for each upload is left to sort.
    uploads = batch.select(*UPLOAD_FIELDS).distinct().dropDuplicates(["upload_id"])
    rows = batch.filter(F.col("row_num").isNotNull()).select("upload_id", "row_num", "cells")
    return ReportBatch(uploads, rows, contract)


def literal_path(file_path: str) -> str:
    """The path that reads exactly the file whose `_metadata.file_path` is given."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file_path))


class ContinuousIngest:
    """Wiring of the landing folder, the store and the batch outputs.

    `decode` turns a micro-batch of landing files, read with `schema`, into a batch of reports."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        store: SnapshotStore,
        contract: Contract,
        replies_dir: str,
        metrics_dir: str | None = None,
        clock=lambda: datetime.now(timezone.utc),
        schema: T.StructType = LANDING_SCHEMA,
        decode: Callable[[DataFrame, Contract], ReportBatch] = decoded_uploads,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.store = store
        self.contract = contract
        self.replies_dir = replies_dir
        self.metrics_dir = metrics_dir
        self.clock = clock
        self.schema = schema
        self.decode = decode

    def process(self, arrived: DataFrame, batch_id: int) -> None:
        """Load the landing files that `arrived` names in `file_path`.

        They are read as a plain table: each step of the load then scans only the columns that it
        needs, while every use of a micro-batch's own rows would decode them whole."""
        spark = arrived.sparkSession
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        files = [literal_path(r.file_path) for r in arrived.select("file_path").distinct().collect()]
        if not files:
            return
        reports = self.decode(spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*files), self.contract)
        reports.parse_once()
        replies = reports.summary().withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        days, _ = at_once(
            spark,
            lambda: load_batch(self.store, reports, self.clock()),
            lambda: self._overwrite_days(replies, self.replies_dir, "batch_id"),
        )
        if self.metrics_dir and days:
            metrics = M.group_metrics(self.store.read(days)).withColumn("period_date", F.to_date("period"))
            self._overwrite_days(metrics, self.metrics_dir, "period_date")
        reports.discard()

    def _overwrite_days(self, df: DataFrame, path: str, partition: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)

    def start(
        self, checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
    ) -> StreamingQuery:
        """Load what has arrived, or go on loading.  A batch is limited by files or by bytes; each has
        a cost of its own, so many small uploads should be limited by bytes."""
        # Old files are still new uploads: this age reaches back before 1970, so none is skipped.
        reader = (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", "36500d")
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        stream = reader.parquet(self.landing_dir).select("_metadata.file_path")
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def seed(self, history: DataFrame) -> None:
        """Start from an existing history: store it and its weekly metrics."""
        jobs = [lambda: self.store.write_all(history)]
        if self.metrics_dir:
            metrics = M.group_metrics(history).withColumn("period_date", F.to_date("period"))
            jobs.append(lambda: metrics.write.mode("overwrite").partitionBy("period_date").parquet(self.metrics_dir))
        at_once(self.spark, *jobs)

    def replies(self) -> DataFrame:
        """Every upload's reply, from the batch that processed it."""
        return self.spark.read.parquet(self.replies_dir).drop("batch_id")

    def weekly_metrics(self, min_stock_cost: float = 100000) -> DataFrame:
        """The weekly segment metrics kept current by the stream, material groups only."""
        m = self.spark.read.parquet(self.metrics_dir).drop("period_date")
        return m.filter(F.col("stock_cost_sum") >= F.lit(min_stock_cost))
