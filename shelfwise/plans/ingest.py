"""Jobs over uploaded reports: header checks, cell cleaning, key filter, payload,
last-row-wins and the per-file replies."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.cells import clean_flag, clean_number, clean_text, clean_timestamp
from shelfwise.functions.text import snake_key
from shelfwise.operators import rows as R
from shelfwise.operators.reports import ReportBatch
from shelfwise.operators.sheets import Contract
from shelfwise.schema import MEASURE_COLUMNS, PERIOD_ALIAS, TEXT_COLUMNS
from shelfwise.session import use_utc
from shelfwise.sources.tables import read_table


def report_batch(spark: SparkSession, tables_dir: str) -> ReportBatch:
    """The uploads, sheet rows and contract stored in `tables_dir`."""
    use_utc(spark)
    return ReportBatch(
        read_table(spark, tables_dir, "report_uploads"),
        read_table(spark, tables_dir, "report_rows"),
        Contract.from_table(read_table(spark, tables_dir, "column_contract")),
    )


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


# --- headers ---------------------------------------------------------------


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell with its normalized text."""
    return report_batch(spark, tables_dir).headers


def contract_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell with its stored column name."""
    return report_batch(spark, tables_dir).renamed.select("upload_id", "position", "column_name")


def contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet: renamed columns, missing contract columns, passed."""
    return report_batch(spark, tables_dir).layout.select("upload_id", "columns", "missing", "passed")


def file_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: loaded, or the first reason it may not load."""
    return report_batch(spark, tables_dir).admission.select("upload_id", "status", "missing")


def snake_case_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload key of every distinct renamed column name."""
    names = report_batch(spark, tables_dir).renamed.select("column_name").distinct()
    return names.withColumn("key", snake_key(F.col("column_name")))


def unknown_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header cells outside the contract: columns kept only in the payload."""
    batch = report_batch(spark, tables_dir)
    r = batch.renamed
    alias_as_period = (F.col("normalized") == PERIOD_ALIAS) & (F.col("column_name") == "period")
    extra = r.filter(~F.col("normalized").isin(batch.contract.headers) & ~alias_as_period)
    return extra.select("upload_id", "position", "header", snake_key(F.col("column_name")).alias("key"))


# --- cells -----------------------------------------------------------------


def _present(columns: list[str], value_of) -> DataFrame:
    """array of struct(column_name, ...) for the columns present in the row's sheet."""
    items = [
        F.when(F.col(f"pos_{c}").isNotNull(), F.struct(F.lit(c).alias("column_name"), *value_of(c)))
        for c in columns
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def clean_text_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve text columns of every data row, missing markers as NULL."""
    rows = report_batch(spark, tables_dir).all_rows

    def value(c):
        cl = R.cell_of(c)
        return [clean_text(cl["kind"], cl["value"]).alias("value")]

    e = rows.select("upload_id", "row_num", F.explode(_present(TEXT_COLUMNS, value)).alias("_c"))
    return e.select("upload_id", "row_num", "_c.column_name", "_c.value")


def clean_flag_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-stock flag of every data row of sheets that have it."""
    rows = report_batch(spark, tables_dir).all_rows.filter(F.col("pos_nonliq").isNotNull())
    c = R.cell_of("nonliq")
    return rows.select("upload_id", "row_num", c["value"].alias("raw"), clean_flag(c["kind"], c["value"]).alias("nonliq"))


def clean_number_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure cell of every data row, as an exact decimal; repeated
    headers give one row per position."""
    rows = report_batch(spark, tables_dir).all_rows
    e = rows.select("upload_id", "row_num", "cells", F.explode("measure_cells").alias("_m"))
    c = R.cell(F.col("_m.position"))
    return e.select(
        "upload_id",
        "row_num",
        F.col("_m.position").cast("int").alias("position"),
        F.col("_m.column_name").alias("column_name"),
        c["value"].alias("raw"),
        clean_number(c["kind"], c["value"]).alias("value"),
    )


def clean_timestamp_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period cell of every data row of sheets that have one."""
    rows = report_batch(spark, tables_dir).all_rows.filter(F.col("pos_period").isNotNull())
    c = R.cell_of("period")
    return rows.select("upload_id", "row_num", c["value"].alias("raw"), clean_timestamp(c["kind"], c["value"]).alias("period"))


# --- rows ------------------------------------------------------------------


def valid_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of admitted uploads with a parsed period and a non-empty code."""
    return report_batch(spark, tables_dir).valid_keys.select("upload_id", "row_num", "period", "item_code")


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows as the 29 typed contract columns."""
    return report_batch(spark, tables_dir).typed.drop("received_ts", "landing_path", "file_name", "payload")


def row_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with the whole sheet row as a JSON object."""
    return report_batch(spark, tables_dir).typed.select("upload_id", "row_num", "payload")


def load_lineage(spark: SparkSession, tables_dir: str, load_ts: datetime | None = None) -> DataFrame:
    """Valid rows stamped with their file name and one load time."""
    keys = report_batch(spark, tables_dir).valid_keys
    stamped = R.stamp_lineage(keys, load_ts or now_utc())
    return stamped.select("upload_id", "row_num", "source_file", "loaded_ts")


def last_row_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot key, the valid row written last."""
    winners = R.last_row_wins(report_batch(spark, tables_dir).valid_keys)
    return winners.select("period", "item_code", "upload_id", "row_num")


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet passing the contract check: rows read, rows with a valid key, columns."""
    batch = report_batch(spark, tables_dir)
    attempts = batch.valid_keys.groupBy("upload_id").agg(F.count(F.lit(1)).alias("attempt_rows"))
    passed = batch.layout.filter("passed").select("upload_id", F.col("n_cols").alias("column_count"))
    out = passed.join(batch.counts, "upload_id", "left").join(attempts, "upload_id", "left")
    return out.select(
        "upload_id",
        F.coalesce(F.col("data_rows"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.col("attempt_rows"), F.lit(0)).alias("attempt_rows"),
        "column_count",
    )


def upload_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loader's answer to every upload: outcome and counts."""
    return report_batch(spark, tables_dir).summary()


def rejected_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of admitted uploads that the load drops, with the reason."""
    return R.quarantine(report_batch(spark, tables_dir).parsed)


def bad_cell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admitted upload and parsed column: filled cells and those that clean to NULL.

    Counted wide per upload first (a partial aggregate, one row per upload), then
    unpivoted, so no row is multiplied by the number of columns."""
    rows = report_batch(spark, tables_dir).loaded_rows
    checked = ["nonliq", "period", *MEASURE_COLUMNS]
    cleaners = {"nonliq": clean_flag, "period": clean_timestamp}
    aggs = []
    for c in checked:
        cl = R.cell_of(c)
        filled = (cl["kind"] != "blank") & cl["value"].isNotNull() & (cl["value"] != "")
        bad = filled & cleaners.get(c, clean_number)(cl["kind"], cl["value"]).isNull()
        aggs += [
            F.max(F.col(f"pos_{c}")).alias(f"p_{c}"),
            F.count_if(filled).alias(f"f_{c}"),
            F.count_if(bad).alias(f"b_{c}"),
        ]
    wide = rows.groupBy("upload_id").agg(*aggs)
    long = wide.select(
        "upload_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"p_{c}").alias("p"),
                        F.col(f"f_{c}").alias("filled"),
                        F.col(f"b_{c}").alias("bad"),
                    )
                    for c in checked
                ]
            )
        ).alias("_c"),
    )
    return long.filter(F.col("_c.p").isNotNull()).select(
        "upload_id", "_c.column_name", "_c.filled", "_c.bad"
    )


def control_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total rows of admitted reports against the sums of their rows."""
    return R.control_totals(report_batch(spark, tables_dir).loaded_rows)
