"""How the weekly figures change from version to version, without counting a week anew.

The sums behind the figures take in every new state of an item and give back the state that it
replaces.  Only groups that an upload touches have a change in that version, and a running sum over
a group's changes gives its figures at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.metrics import METRIC_COLUMNS, WEEK_GROUP, finish_metrics
from shelfwise.schema import MATERIAL_STOCK_COST, SLOW_TURNS_BELOW, SUM_TYPE


def _measures(slow_below: float) -> dict[str, Column]:
    """What the figures sum; a sum of nothing is null, so values are counted as well."""
    slow = F.when(F.col("turns_rub") < F.lit(slow_below), F.col("curr_stock_cost"))
    return {"stock": F.col("curr_stock_cost"), "sales": F.col("sales_cost"), "average": F.col("av_stock_cost"), "slow": slow}


def sum_changes(states: DataFrame, slow_below: float = SLOW_TURNS_BELOW) -> DataFrame:
    """Per version and week group the change of every sum and count.

    `states` are rows of the history with `from_version` and `to_version`."""
    measures = _measures(slow_below)
    ends = F.array(F.struct(F.col("from_version").alias("version"), F.lit(1).alias("sign")), F.struct(F.col("to_version").alias("version"), F.lit(-1).alias("sign")))
    signed = states.select(*WEEK_GROUP, *[m.alias(name) for name, m in measures.items()], F.inline(ends)).filter("version is not null")
    return signed.groupBy(*WEEK_GROUP, "version").agg(
        *[F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col(m)).otherwise(-F.col(m))), F.lit(0)).cast(SUM_TYPE).alias(m) for m in measures],
        *[F.sum(F.when(F.col(m).isNotNull(), F.col("sign")).otherwise(0)).alias(f"n_{m}") for m in measures],
    )


def metric_changes(states: DataFrame, min_stock_cost: float = MATERIAL_STOCK_COST, slow_below: float = SLOW_TURNS_BELOW) -> DataFrame:
    """`version`, week group, and the published figures before (`old_`) and after it (`new_`).

    One row for every version but the first (0) and group where a figure differs.  Groups below
    `min_stock_cost` are not published: all their figures are null."""
    so_far = Window.partitionBy(*WEEK_GROUP).orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    names = list(_measures(slow_below))

    def total(name: str) -> Column:
        return F.when(F.sum(f"n_{name}").over(so_far) > 0, F.sum(name).over(so_far).cast(SUM_TYPE))

    sums = sum_changes(states, slow_below).select(*WEEK_GROUP, "version", *[total(n).alias(n) for n in names])
    figures = finish_metrics(
        sums.withColumnsRenamed({"stock": "stock_cost_sum", "sales": "_sales_cost_sum", "average": "_av_stock_cost_sum", "slow": "stock_cost_turns_lt_2"})
    )
    published = F.col("stock_cost_sum") >= F.lit(min_stock_cost)
    figures = figures.select(*WEEK_GROUP, "version", F.when(published, F.struct(*METRIC_COLUMNS)).alias("new"))
    before = F.lag("new").over(Window.partitionBy(*WEEK_GROUP).orderBy("version"))
    changed = figures.withColumn("old", before).filter(~F.col("old").eqNullSafe(F.col("new")) & (F.col("version") > 0))
    return changed.select("version", *WEEK_GROUP, *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for side in ("old", "new") for m in METRIC_COLUMNS])
