"""Jobs that check reports and history for wrong values, and look ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import data_quality as Q
from shelfwise.operators import history as H
from shelfwise.operators import items as I
from shelfwise.operators import metrics as M
from shelfwise.plans.ingest import report_batch
from shelfwise.session import new_work_dir, use_utc, write_file
from shelfwise.sources.tables import read_table
from shelfwise.sources.workbook import read_sheets
from shelfwise.sources.workbook_writer import workbook_bytes


def load_value_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every row of the admitted uploads, and of its stock at cost."""
    batch = report_batch(spark, tables_dir)
    batch.parse_once()
    return Q.row_fates(batch.parsed)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that each item is expected to sell in the next four weeks, and in the last four as a test."""
    use_utc(spark)
    columns = ["item_code", "period", "sales_qty"]
    sales = read_table(spark, tables_dir, "stock_history").select(columns).unionByName(read_table(spark, tables_dir, "sales_archive").select(columns))
    fixes = read_table(spark, tables_dir, "period_fixes").groupBy(F.col("wrong_period").alias("period")).agg(F.max("right_period").alias("_right"))
    fixed = sales.join(fixes, "period", "left").select("item_code", F.coalesce("_right", "period").alias("period"), "sales_qty")
    return I.demand_forecast(I.weekly_sales(fixed))


def write_customer_workbook(metrics: DataFrame, path: str) -> None:
    """The weekly metrics as a workbook: one sheet per metric, a row per group (the largest stock
    first), a column per period."""
    periods = [r[0] for r in metrics.select("period").distinct().orderBy("period").collect()]
    order = H.latest_week_order(metrics).select("pos", F.col("pg").alias("_pg"), F.col("segment").alias("_segment"))
    joined = metrics.join(order, F.col("pg").eqNullSafe(F.col("_pg")) & F.col("segment").eqNullSafe(F.col("_segment")))
    cells = F.map_from_entries(F.collect_list(F.struct("period", F.struct(*M.METRIC_COLUMNS)))).alias("cells")
    groups = joined.groupBy("pos", "pg", "segment").agg(cells).orderBy("pos")

    def rows(metric: str):
        yield ["pg", "segment", *periods]
        for group in groups.toLocalIterator():
            yield [group.pg, group.segment, *[group.cells[p][metric] if p in group.cells else None for p in periods]]

    write_file(metrics.sparkSession, path, workbook_bytes({m: rows(m) for m in M.METRIC_COLUMNS}))


def read_customer_workbook(spark: SparkSession, path: str) -> DataFrame:
    """One row per sheet, group and period column of a workbook of the weekly metrics."""
    cells = read_sheets(spark, path, M.METRIC_COLUMNS)
    heads = cells.filter("row_num = 1").select("sheet", F.slice("cells", 3, F.size("cells")).alias("periods"))
    rows = cells.filter("row_num > 1").join(heads, "sheet")
    text = lambda i: F.get("cells", F.lit(i))["value"]
    values = F.transform("periods", lambda p, i: F.struct(p["value"].cast("timestamp").alias("period"), F.get("cells", i + 2)["value"].cast("double").alias("value")))
    return rows.select("sheet", F.col("row_num").cast("int").alias("sheet_row"), text(0).alias("pg"), text(1).alias("segment"), F.inline(values))


def customer_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer's weekly report, written as a workbook and read back."""
    use_utc(spark)
    path = f"{new_work_dir(spark, 'customer-workbook')}/weekly_report.xlsx"
    write_customer_workbook(M.weekly_segment_metrics(read_table(spark, tables_dir, "stock_history")), path)
    return read_customer_workbook(spark, path)
