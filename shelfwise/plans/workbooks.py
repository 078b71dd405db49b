"""From report workbooks, as spreadsheet programs write them, to the stored history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.operators.reports import ReportBatch
from shelfwise.operators.sheets import Contract
from shelfwise.plans.ingest import now_utc
from shelfwise.plans.stored_load import load_batch, seeded_store, write_outcome
from shelfwise.session import new_work_dir, staged, use_utc
from shelfwise.sources.snapshot_store import SnapshotStore
from shelfwise.sources.tables import read_table
from shelfwise.sources.workbook import decode_workbooks
from shelfwise.streaming.ingest import ContinuousIngest


def workbook_batch(files: DataFrame, contract: Contract) -> ReportBatch:
    """Workbooks (file_id, file_name, landing_path, received_ts, content) as a batch of
    uploads.  Each is decoded once; the sheet rows are staged for the steps of the load."""
    rows, folder = staged(decode_workbooks(files, "file_id").withColumnRenamed("file_id", "upload_id"), "sheet-rows")
    errors = rows.filter("error is not null").select("upload_id", F.col("error").alias("read_error"))
    uploads = files.select(
        F.col("file_id").alias("upload_id"), "file_name", "landing_path", "received_ts", F.lit(None).cast("bigint").alias("sender_id")
    )
    return ReportBatch(uploads.join(errors, "upload_id", "left"), rows.filter("error is null").drop("error"), contract, [folder])


def load_workbooks(store: SnapshotStore, files: DataFrame, contract: Contract, outcome_dir: str, load_ts: datetime) -> None:
    """Load workbooks into the store; replies and rejected rows go to `outcome_dir`."""
    batch = workbook_batch(files, contract)
    load_batch(store, batch, load_ts)
    write_outcome(batch, outcome_dir)
    batch.discard()


def workbook_folder_load(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    """The whole history after loading every workbook of `report_files`."""
    use_utc(spark)
    folder = new_work_dir(spark, "workbook-load")
    store = seeded_store(read_table(spark, tables_dir, "stock_history"), f"{folder}/history")
    contract = Contract.from_table(read_table(spark, tables_dir, "column_contract"))
    load_workbooks(store, read_table(spark, tables_dir, "report_files"), contract, folder, load_ts or now_utc())
    return store.read()


def workbook_feed(spark: SparkSession, landing: str, schema: StructType, contract: Contract, folder: str) -> ContinuousIngest:
    """A feed of workbooks that arrive in `landing` as Parquet files of file rows.

    The history, the reply to every file and the weekly metrics are kept in `folder`, with the
    progress in `folder`/progress: a feed started again on the same folder goes on where the last
    one stopped."""
    store = SnapshotStore(spark, f"{folder}/history")
    return ContinuousIngest(spark, landing, store, contract, f"{folder}/replies", f"{folder}/metrics", schema=schema, decode=workbook_batch)


def workbook_feed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly segment metrics after `report_files` has come in as a stream."""
    use_utc(spark)
    folder = new_work_dir(spark, "workbook-feed")
    contract = Contract.from_table(read_table(spark, tables_dir, "column_contract"))
    schema = read_table(spark, tables_dir, "report_files").schema
    feed = workbook_feed(spark, f"{tables_dir}/report_files.parquet*", schema, contract, folder)
    feed.seed(read_table(spark, tables_dir, "stock_history"))
    feed.start(f"{folder}/progress").awaitTermination()
    return feed.weekly_metrics()
