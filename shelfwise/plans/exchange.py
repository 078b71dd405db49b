"""Jobs that move the history in and out: CSV exchange, per-metric exports,
table setup and period correction."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import corrections as C
from shelfwise.operators import metrics as M
from shelfwise.plans.stored_load import seeded_store
from shelfwise.schema import STORED_COLUMNS, STORED_SCHEMA
from shelfwise.session import new_work_dir, remove_work_dir, staged, use_utc
from shelfwise.sources.csv_exchange import read_csv, write_csv
from shelfwise.sources.snapshot_store import PARTITION_COLUMN, SnapshotStore, duplicate_keys
from shelfwise.sources.tables import read_table

METRIC_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("period", T.TimestampType()),
        T.StructField("pg", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("metric", T.StringType()),
    ]
)


def csv_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stock_history as CSV files with a header line into a new work folder
    and return the rows read back with the table's own schema."""
    use_utc(spark)
    history = read_table(spark, tables_dir, "stock_history").select(*STORED_COLUMNS)
    folder = new_work_dir(spark, "csv-exchange")
    write_csv(history, folder)
    return read_csv(spark, folder, STORED_SCHEMA)


def metric_rows(metrics: DataFrame) -> DataFrame:
    """The weekly metrics unpivoted: one row per metric and group, value as double."""
    doubled = metrics.select(
        "period", "pg", "segment", *[F.col(m).cast("double").alias(m) for m in M.METRIC_COLUMNS]
    )
    return doubled.unpivot(["period", "pg", "segment"], M.METRIC_COLUMNS, "metric", "value")


def export_metrics(metrics: DataFrame, folder: str) -> None:
    """One CSV output folder per metric (metric=<name>), each with its rows only."""
    write_csv(metric_rows(metrics), folder, partition_by=["metric"])


def metric_sheet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly segment metrics exported one output per metric and read back."""
    use_utc(spark)
    metrics = M.weekly_segment_metrics(read_table(spark, tables_dir, "stock_history"))
    folder = new_work_dir(spark, "metric-export")
    export_metrics(metrics, folder)
    back = read_csv(spark, folder, METRIC_EXPORT_SCHEMA)
    return back.select("metric", "period", "pg", "segment", "value")


def table_status(table_name: str, table: DataFrame) -> DataFrame:
    """One row: the table's name, present, its column count and row count."""
    n_cols = len([c for c in table.columns if c != PARTITION_COLUMN])
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(True).alias("present"),
        F.lit(n_cols).cast("int").alias("column_count"),
        "row_count",
    )


def setup_store(spark: SparkSession, path: str, table_name: str, migration_ts: datetime | None = None) -> DataFrame:
    """Create the snapshot store at `path` when absent, bring it to the stored
    columns, audit key uniqueness and return its status row."""
    use_utc(spark)
    store = SnapshotStore(spark, path)
    table = store.setup(migration_ts or datetime.now(timezone.utc))
    dup = duplicate_keys(table).limit(1).collect()
    if dup:
        raise ValueError(f"{table_name}: key ({dup[0]['period']}, {dup[0]['item_code']!r}) is stored twice")
    return table_status(table_name, table)


def snapshot_table_setup(spark: SparkSession, tables_dir: str, table_name: str = "stock_history") -> DataFrame:
    """Status of the stored table `table_name` of `tables_dir` after setup: created when
    absent, brought to the stored columns when it lacks some, else left as it is."""
    return setup_store(spark, f"{tables_dir}/{table_name}.parquet", table_name)


def period_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stock_history, kept in a snapshot store in a new work folder, after rows of wrong
    periods have moved to the right ones listed in period_fixes."""
    use_utc(spark)
    store = seeded_store(read_table(spark, tables_dir, "stock_history"), new_work_dir(spark, "corrected-history"))
    correct_store(store, read_table(spark, tables_dir, "period_fixes"))
    return store.read()


def correct_store(store: SnapshotStore, fixes: DataFrame) -> None:
    """Period correction applied to a snapshot store: only the days of wrong and
    right periods are read and rewritten, and days left empty are removed.  Fails,
    changing nothing, on a key clash."""
    known = C.fix_map(fixes).collect()
    days = sorted({p.date() for r in known for p in (r["wrong_period"], r["right_period"])})
    corrected, folder = staged(C.correct_periods(store.read(days), fixes), "period-correction")
    remaining = {r[0] for r in corrected.select(F.to_date("period")).distinct().collect()}
    store.publish(corrected, emptied=[d for d in days if d not in remaining])
    remove_work_dir(store.spark, folder)
