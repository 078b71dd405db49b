"""Jobs over the history's earlier states: what was known when, and what each report changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.metric_changes import metric_changes
from shelfwise.plans.ingest import report_batch
from shelfwise.session import new_work_dir
from shelfwise.sources.history_log import HistoryLog
from shelfwise.sources.tables import read_table


def logged_history(spark: SparkSession, tables_dir: str) -> HistoryLog:
    """stock_history as version 0 and one version for every admitted upload after it."""
    batch = report_batch(spark, tables_dir)
    log = HistoryLog(spark, new_work_dir(spark, "history-log"))
    log.seed(read_table(spark, tables_dir, "stock_history"))
    # The log takes every row once, so parsed rows go to it without being written in between.
    batch.admit_once()
    log.load(batch)
    batch.discard()
    return log


def history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every key, with the versions between which it held."""
    return logged_history(spark, tables_dir).states()


def metric_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly figures that each upload changed, before and after it."""
    states = logged_history(spark, tables_dir).states()
    uploads = states.filter("from_version > 0").select(F.col("from_version").alias("version"), "upload_id").distinct()
    changes = metric_changes(states)
    return changes.join(uploads, "version").select("upload_id", *changes.columns[1:])
