"""Inventory metrics over the stored history.

Stock measures are balances at a point in time: they add up across items of one
period, never across periods.  Every grouping therefore keeps the exact stored
period.  NULL labels form their own groups.  Sums skip NULLs and are NULL when
nothing is summed.  All aggregates are partial/final hash aggregates, so a hot
group is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ratio import rounded_ratio, rounded_ratio_sql
from shelfwise.schema import MATERIAL_STOCK_COST, SLOW_TURNS_BELOW, SUM_TYPE

WEEK_GROUP = ["period", "pg", "segment"]
METRIC_COLUMNS = ["stock_cost_sum", "ob_rub", "stock_cost_turns_lt_2"]


def stock_cost_sum() -> Column:
    """Closing stock at cost."""
    return F.sum("curr_stock_cost").cast(SUM_TYPE)


def slow_stock_cost(slow_below: float = SLOW_TURNS_BELOW) -> Column:
    """Stock at cost of items turning strictly below `slow_below`; NULL turns are
    left out and no such item gives NULL, not 0."""
    return F.sum(F.when(F.col("turns_rub") < F.lit(slow_below), F.col("curr_stock_cost"))).cast(SUM_TYPE)


def metric_aggregates(slow_below: float = SLOW_TURNS_BELOW) -> list[Column]:
    """Aggregates behind the three weekly metrics; finish with finish_metrics."""
    return [
        stock_cost_sum().alias("stock_cost_sum"),
        F.sum("sales_cost").alias("_sales_cost_sum"),
        F.sum("av_stock_cost").alias("_av_stock_cost_sum"),
        slow_stock_cost(slow_below).alias("stock_cost_turns_lt_2"),
    ]


def finish_metrics(df: DataFrame) -> DataFrame:
    """Turn the two helper sums into ob_rub, a ratio of sums rounded exactly."""
    return df.withColumn("ob_rub", rounded_ratio("_sales_cost_sum", "_av_stock_cost_sum")).drop(
        "_sales_cost_sum", "_av_stock_cost_sum"
    )


def group_metrics(
    history: DataFrame, keys: Sequence[str] = WEEK_GROUP, slow_below: float = SLOW_TURNS_BELOW
) -> DataFrame:
    """stock_cost_sum, ob_rub and stock_cost_turns_lt_2 per group of `keys`, uncut."""
    out = finish_metrics(history.groupBy(*keys).agg(*metric_aggregates(slow_below)))
    return out.select(*keys, *METRIC_COLUMNS)


def weekly_segment_metrics(
    history: DataFrame,
    min_stock_cost: float = MATERIAL_STOCK_COST,
    slow_below: float = SLOW_TURNS_BELOW,
) -> DataFrame:
    """The flagship view: metrics per (period, pg, segment), keeping groups whose
    stock at cost reaches `min_stock_cost`.  Judged per period."""
    return group_metrics(history, WEEK_GROUP, slow_below).filter(
        F.col("stock_cost_sum") >= F.lit(min_stock_cost)
    )


def weekly_segment_metrics_sql(
    source: str,
    min_stock_cost: float = MATERIAL_STOCK_COST,
    slow_below: float = SLOW_TURNS_BELOW,
) -> str:
    """Spark SQL text of the flagship view over the table or view `source`."""
    ratio = rounded_ratio_sql("sum(sales_cost)", "sum(av_stock_cost)")
    return f"""
SELECT period, pg, segment,
       CAST(sum(curr_stock_cost) AS DECIMAL(38,10)) AS stock_cost_sum,
       {ratio} AS ob_rub,
       CAST(sum(curr_stock_cost) FILTER (WHERE turns_rub < {slow_below}) AS DECIMAL(38,10))
         AS stock_cost_turns_lt_2
FROM {source}
GROUP BY period, pg, segment
HAVING sum(curr_stock_cost) >= {min_stock_cost}
"""


def material_groups(history: DataFrame, min_stock_cost: float = MATERIAL_STOCK_COST) -> DataFrame:
    """(period, pg, segment) groups holding at least `min_stock_cost` at cost."""
    return (
        history.groupBy(*WEEK_GROUP)
        .agg(stock_cost_sum().alias("stock_cost_sum"))
        .filter(F.col("stock_cost_sum") >= F.lit(min_stock_cost))
    )


def safe_share(part: str, whole: str) -> Column:
    """part / whole as a double; NULL when either is NULL or whole is 0."""
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))
