"""Reports over the stored history table `stock_history`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import history as H
from shelfwise.operators import metrics as M
from shelfwise.operators import stock_control
from shelfwise.session import use_utc
from shelfwise.sources.tables import read_table

WEEKLY_VIEW = "v_pg_segment_week_metrics"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "stock_history")


def publish_weekly_view(
    spark: SparkSession,
    history: DataFrame,
    view_name: str = WEEKLY_VIEW,
    min_stock_cost: float = 100000,
    slow_below: float = 2,
) -> DataFrame:
    """Publish the flagship metrics as a SQL view for SQL users and return it."""
    source = f"{view_name}__history"
    history.createOrReplaceTempView(source)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS "
        + M.weekly_segment_metrics_sql(source, min_stock_cost, slow_below)
    )
    return spark.table(view_name)


def weekly_segment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock at cost, turnover ratio and slow stock per week, parent group and
    segment, material groups only; published as a SQL view."""
    return publish_weekly_view(spark, _history(spark, tables_dir))


def rows_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rows_per_period(_history(spark, tables_dir))


def stock_cost_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.stock_cost_by_group(_history(spark, tables_dir))


def turnover_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.turnover_ratio_by_group(_history(spark, tables_dir))


def slow_stock_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.slow_stock_by_group(_history(spark, tables_dir))


def material_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.material_groups(_history(spark, tables_dir))


def weekly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.weekly_pivot(M.weekly_segment_metrics(_history(spark, tables_dir)))


def latest_week_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_week_order(M.weekly_segment_metrics(_history(spark, tables_dir)))


def current_stock_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.current_stock_state(_history(spark, tables_dir))


def dead_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dead_stock_report(_history(spark, tables_dir))


def weekly_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.weekly_dynamics(_history(spark, tables_dir))


def item_week_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.item_week_movement(_history(spark, tables_dir))


def item_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.item_churn(_history(spark, tables_dir))


def top_dead_stock_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_dead_stock_items(_history(spark, tables_dir))


def dead_stock_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dead_stock_streaks(_history(spark, tables_dir))


def reserve_share_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.reserve_share_by_group(_history(spark, tables_dir))


def rank_level_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rank_level_breakdown(_history(spark, tables_dir))


def supplier_dead_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.supplier_dead_stock(_history(spark, tables_dir))


def turnover_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.turnover_by_dimension(_history(spark, tables_dir))


def segment_rollup_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.segment_rollup_metrics(_history(spark, tables_dir))


def missing_week_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.missing_week_check(_history(spark, tables_dir))


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.unique_key_check(_history(spark, tables_dir))


def payload_field_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.payload_field_extract(_history(spark, tables_dir))


def stock_cover_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks of stock cover per week, parent group and segment."""
    return H.stock_cover_weeks(_history(spark, tables_dir))


def aging_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock at cost by how many weeks in a row its items have not sold."""
    history = _history(spark, tables_dir)
    return stock_control.aging_buckets(history, read_table(spark, tables_dir, "sales_archive"))


def abc_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's items as A, B or C by their part in revenue."""
    return stock_control.abc_classification(_history(spark, tables_dir))


def dead_stock_decision_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the stock under each decision on dead stock has gone since."""
    return stock_control.dead_stock_decision_outcome(_history(spark, tables_dir))
