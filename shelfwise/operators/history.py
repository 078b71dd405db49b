"""Reports over the stored history (one row per period and item_code)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ratio import exact_difference, rounded_ratio
from shelfwise.operators.metrics import (
    METRIC_COLUMNS,
    WEEK_GROUP,
    group_metrics,
    metric_aggregates,
    finish_metrics,
    safe_share,
    stock_cost_sum,
    weekly_segment_metrics,
)
from shelfwise.schema import SUM_TYPE

DIMENSIONS = ["manager", "supplier", "guz", "gau"]


def period_sequence(history: DataFrame) -> DataFrame:
    """Distinct periods with the one before each (prev_period) and a 1-based index.

    One row per distinct period: the table is as small as the calendar, so the
    single ordered window below stays tiny whatever the history holds."""
    w = Window.orderBy("period")
    return (
        history.select("period").distinct()
        .withColumn("prev_period", F.lag("period").over(w))
        .withColumn("period_idx", F.row_number().over(w))
    )


def rows_per_period(history: DataFrame) -> DataFrame:
    """Rows per exact period, newest first, with a gap-free 1-based position."""
    counts = history.groupBy("period").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pos", F.row_number().over(Window.orderBy(F.desc("period"))).cast("int"))


def stock_cost_by_group(history: DataFrame) -> DataFrame:
    return history.groupBy(*WEEK_GROUP).agg(stock_cost_sum().alias("stock_cost_sum"))


def turnover_ratio_by_group(history: DataFrame) -> DataFrame:
    return group_metrics(history).select(*WEEK_GROUP, "ob_rub")


def slow_stock_by_group(history: DataFrame, slow_below: float = 2) -> DataFrame:
    return group_metrics(history, WEEK_GROUP, slow_below).select(*WEEK_GROUP, "stock_cost_turns_lt_2")


def latest_week_order(metrics: DataFrame) -> DataFrame:
    """Groups of the metrics view ordered by their stock at cost in the latest
    period of the view, largest first; pos is a permutation of 1..n."""
    latest = metrics.agg(F.max("period").alias("latest_period"))
    groups = metrics.groupBy("pg", "segment").agg(
        F.max_by(F.col("stock_cost_sum"), F.col("period")).alias("_cost_at_max"),
        F.max("period").alias("_last_period"),
    )
    # One-row side of an equi-join on a constant key: a broadcast, not a cross product.
    ranked = groups.join(F.broadcast(latest), groups["_last_period"] == latest["latest_period"], "left")
    ranked = ranked.withColumn(
        "latest_stock_cost_sum",
        F.when(F.col("latest_period").isNotNull(), F.col("_cost_at_max")).cast(SUM_TYPE),
    )
    order = Window.orderBy(
        F.desc_nulls_last("latest_stock_cost_sum"), F.asc_nulls_last("pg"), F.asc_nulls_last("segment")
    )
    return ranked.select(
        "pg", "segment", "latest_stock_cost_sum", F.row_number().over(order).cast("int").alias("pos")
    )


def current_stock_state(history: DataFrame) -> DataFrame:
    """Stock, free stock, reserves and dead stock per (pg, segment) on the latest
    calendar date of any period, whatever the time of day."""
    dated = history.withColumn("_day", F.to_date("period"))
    latest = dated.agg(F.max("_day").alias("_latest_day"))
    snap = dated.join(F.broadcast(latest), dated["_day"] == latest["_latest_day"], "left_semi")
    return snap.groupBy("pg", "segment").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("curr_stock_qty").cast(SUM_TYPE).alias("stock_qty"),
        F.sum("curr_stock_cost").cast(SUM_TYPE).alias("stock_cost"),
        F.sum("free_stock_cost").cast(SUM_TYPE).alias("free_cost"),
        F.sum("rezerv_cost").cast(SUM_TYPE).alias("reserved_cost"),
        F.sum(F.when(F.col("nonliq"), F.col("curr_stock_cost"))).cast(SUM_TYPE).alias("dead_cost"),
    )


def dead_stock_report(history: DataFrame) -> DataFrame:
    """Dead items, their cost and their share of stock at cost per week group."""
    g = history.groupBy(*WEEK_GROUP).agg(
        F.count_if(F.coalesce(F.col("nonliq"), F.lit(False))).alias("dead_items"),
        F.coalesce(
            F.sum(F.when(F.col("nonliq"), F.col("curr_stock_cost"))), F.lit(0)
        ).cast(SUM_TYPE).alias("dead_cost"),
        stock_cost_sum().alias("stock_cost"),
    )
    return g.withColumn("dead_share", safe_share("dead_cost", "stock_cost"))


def weekly_dynamics(history: DataFrame) -> DataFrame:
    """Metrics per week group beside their change against the same group in the
    previous period of the whole table (NULL when the group was absent there)."""
    cur = group_metrics(history)
    seq = period_sequence(history).select("period", "prev_period")
    cur = cur.join(seq, "period", "left")
    prev = cur.select(
        F.col("period").alias("_p_period"),
        F.col("pg").alias("_p_pg"),
        F.col("segment").alias("_p_segment"),
        *[F.col(m).alias(f"_p_{m}") for m in METRIC_COLUMNS],
    )
    joined = cur.join(
        prev,
        (cur["prev_period"] == prev["_p_period"])
        & cur["pg"].eqNullSafe(prev["_p_pg"])
        & cur["segment"].eqNullSafe(prev["_p_segment"]),
        "left",
    )
    return joined.select(
        *WEEK_GROUP,
        *METRIC_COLUMNS,
        "prev_period",
        exact_difference("stock_cost_sum", "_p_stock_cost_sum").alias("d_stock_cost_sum"),
        (F.col("ob_rub") - F.col("_p_ob_rub")).cast("decimal(18,2)").alias("d_ob_rub"),
        exact_difference("stock_cost_turns_lt_2", "_p_stock_cost_turns_lt_2").alias("d_stock_cost_turns_lt_2"),
    )


def weekly_pivot(metrics: DataFrame, periods: Sequence | None = None) -> DataFrame:
    """Rows (pg, segment), one column per period and metric, named
    `<period>_<metric>` with the full period.  The period list is the pivot's column list; it
    is read from the data when not given (one row per period, calendar-bounded)."""
    labelled = metrics.withColumn("_label", F.col("period").cast("string"))
    if periods is None:
        periods = [r[0] for r in labelled.select("_label").distinct().orderBy("_label").collect()]
    return labelled.groupBy("pg", "segment").pivot("_label", list(periods)).agg(
        F.first("stock_cost_sum").alias("stock_cost_sum"),
        F.first("ob_rub").alias("ob_rub"),
        F.first("stock_cost_turns_lt_2").alias("stock_cost_turns_lt_2"),
    )


def item_week_movement(history: DataFrame) -> DataFrame:
    """Per item, change of closing stock against its previous snapshot."""
    w = Window.partitionBy("item_code").orderBy("period")
    moved = history.select(
        "item_code",
        "period",
        F.lag("period").over(w).alias("prev_period"),
        F.lag("curr_stock_qty").over(w).alias("_prev_qty"),
        F.lag("curr_stock_cost").over(w).alias("_prev_cost"),
        "curr_stock_qty",
        "curr_stock_cost",
    )
    return moved.filter(F.col("prev_period").isNotNull()).select(
        "item_code",
        "period",
        "prev_period",
        (F.col("curr_stock_qty") - F.col("_prev_qty")).cast("decimal(29,10)").alias("d_qty"),
        (F.col("curr_stock_cost") - F.col("_prev_cost")).cast("decimal(29,10)").alias("d_cost"),
    )


def item_churn(history: DataFrame) -> DataFrame:
    """New, gone and kept item codes between consecutive distinct periods.

    Each (item, period) pair is placed on the global period index; one window per
    item tells whether the item was also present in the neighbouring period."""
    seq = period_sequence(history)
    pairs = history.select("period", "item_code").distinct()
    pairs = pairs.join(seq.select("period", "period_idx"), "period")
    w = Window.partitionBy("item_code").orderBy("period_idx")
    marked = pairs.select(
        "period_idx",
        (F.lag("period_idx").over(w) == F.col("period_idx") - 1).alias("_had_prev"),
        (F.lead("period_idx").over(w) == F.col("period_idx") + 1).alias("_has_next"),
    )
    here = marked.groupBy("period_idx").agg(
        F.count_if(F.coalesce("_had_prev", F.lit(False))).alias("kept_items"),
        F.count_if(~F.coalesce("_had_prev", F.lit(False))).alias("new_items"),
    )
    gone = (
        marked.filter(~F.coalesce("_has_next", F.lit(False)))
        .groupBy((F.col("period_idx") + 1).alias("period_idx"))
        .agg(F.count(F.lit(1)).alias("gone_items"))
    )
    out = (
        seq
        .filter(F.col("prev_period").isNotNull())
        .join(here, "period_idx", "left")
        .join(gone, "period_idx", "left")
    )
    return out.select(
        "period",
        "prev_period",
        F.coalesce("new_items", F.lit(0)).alias("new_items"),
        F.coalesce("gone_items", F.lit(0)).alias("gone_items"),
        F.coalesce("kept_items", F.lit(0)).alias("kept_items"),
    )


def top_dead_stock_items(history: DataFrame, k: int = 20) -> DataFrame:
    """Per period, the k dead-stock rows with the most stock at cost (ties by code).

    The row_number filter is planned as a partial per-partition top-k before the
    shuffle, so a period holding most rows still moves at most k rows per task."""
    w = Window.partitionBy("period").orderBy(F.desc("curr_stock_cost"), F.asc("item_code"))
    dead = history.filter(F.col("nonliq") & F.col("curr_stock_cost").isNotNull())
    ranked = dead.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("period", F.col("rank").cast("int"), "item_code", "item", "curr_stock_cost")


def dead_stock_streaks(history: DataFrame) -> DataFrame:
    """Per item, the number of its latest consecutive rows flagged dead stock."""
    w = Window.partitionBy("item_code")
    last_break = F.max(F.when(~F.coalesce(F.col("nonliq"), F.lit(False)), F.col("period"))).over(w)
    tail = history.select("item_code", "period", last_break.alias("_last_break")).filter(
        F.col("_last_break").isNull() | (F.col("period") > F.col("_last_break"))
    )
    return tail.groupBy("item_code").agg(
        F.count(F.lit(1)).cast("int").alias("streak"),
        F.min("period").alias("since_period"),
        F.max("period").alias("last_period"),
    )


def reserve_share_by_group(history: DataFrame) -> DataFrame:
    g = history.groupBy(*WEEK_GROUP).agg(
        stock_cost_sum().alias("stock_cost"),
        F.sum("rezerv_cost").cast(SUM_TYPE).alias("reserved_cost"),
        F.sum("free_stock_cost").cast(SUM_TYPE).alias("free_cost"),
    )
    return g.withColumn("reserved_share", safe_share("reserved_cost", "stock_cost"))


def rank_level_breakdown(history: DataFrame) -> DataFrame:
    keys = ["period", "rank_turns", "level_turns"]
    g = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("items"), *metric_aggregates())
    return finish_metrics(g).select(*keys, "items", "stock_cost_sum", "ob_rub")


def supplier_dead_stock(history: DataFrame) -> DataFrame:
    return (
        history.filter(F.col("nonliq"))
        .groupBy("period", "supplier")
        .agg(
            F.count(F.lit(1)).alias("dead_items"),
            F.sum("curr_stock_cost").cast(SUM_TYPE).alias("dead_cost"),
            F.sum("curr_stock_qty").cast(SUM_TYPE).alias("dead_qty"),
        )
    )


def turnover_by_dimension(history: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The three metrics per period and value of each dimension, in one pass:
    grouping sets expand every row once per dimension before one aggregate."""
    sets = [["period", d] for d in dimensions]
    g = history.groupingSets(sets, "period", *dimensions).agg(
        F.grouping_id("period", *dimensions).alias("_gid"), *metric_aggregates()
    )
    n = len(dimensions)
    dim_name = None
    value = None
    for i, d in enumerate(dimensions):
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        dim_name = (F.when(F.col("_gid") == gid, F.lit(d)) if dim_name is None
                    else dim_name.when(F.col("_gid") == gid, F.lit(d)))
        value = (F.when(F.col("_gid") == gid, F.col(d)) if value is None
                 else value.when(F.col("_gid") == gid, F.col(d)))
    g = finish_metrics(g)
    return g.select("period", dim_name.alias("dimension"), value.alias("value"), *METRIC_COLUMNS)


def segment_rollup_metrics(history: DataFrame) -> DataFrame:
    """Metrics per (period, pg, segment), subtotals per (period, pg) and a total
    per period, in one grouping-sets aggregate; `level` tells a subtotal from a
    NULL label."""
    g = history.groupingSets(
        [["period", "pg", "segment"], ["period", "pg"], ["period"]], "period", "pg", "segment"
    ).agg(F.grouping_id("period", "pg", "segment").alias("_gid"), *metric_aggregates())
    level = F.when(F.col("_gid") == 0, "segment").when(F.col("_gid") == 1, "pg").otherwise("total")
    return finish_metrics(g).select("period", level.alias("level"), "pg", "segment", *METRIC_COLUMNS)


def missing_week_check(history: DataFrame) -> DataFrame:
    """Weeks (periods at midnight) strictly inside an item's first..last week at
    which it has no row.  Each item's gap weeks are generated from the global
    week index and anti-joined with its rows; no pairs are formed."""
    weeks_src = history.filter(F.date_trunc("day", "period") == F.col("period"))
    weeks = weeks_src.select("period").distinct().withColumn(
        "week_idx", F.row_number().over(Window.orderBy("period"))
    )
    item_weeks = weeks_src.select("item_code", "period").distinct().join(weeks, "period")
    spans = item_weeks.groupBy("item_code").agg(
        F.min("week_idx").alias("_first"), F.max("week_idx").alias("_last"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_last") - F.col("_first") + 1 > F.col("_n"))
    inner = spans.select(
        "item_code", F.explode(F.sequence(F.col("_first") + 1, F.col("_last") - 1)).alias("week_idx")
    ).filter(F.col("week_idx").isNotNull())
    gaps = inner.join(item_weeks.select("item_code", "week_idx"), ["item_code", "week_idx"], "left_anti")
    return gaps.join(weeks, "week_idx").select(
        "item_code", F.col("period").alias("missing_period")
    )


def unique_key_check(history: DataFrame) -> DataFrame:
    """(period, item_code) keys held by more than one row; empty when unique."""
    return (
        history.groupBy("period", "item_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def payload_field_extract(history: DataFrame, field: str = "склад") -> DataFrame:
    """A field only the row payload keeps, as text, and the number of fields."""
    parsed = F.try_parse_json("payload")
    value = F.try_variant_get(parsed, f"$['{field}']", "string")
    n_fields = F.when(F.col("payload").isNotNull(), F.size(F.json_object_keys("payload")))
    return history.select("id", value.alias("warehouse"), n_fields.cast("int").alias("n_fields"))



def stock_cover_weeks(history: DataFrame) -> DataFrame:
    """Weeks of cover per week group: closing stock at cost divided by the cost of
    sales of the period (one week per report), rounded once to 2 decimals; NULL
    when nothing was sold at cost."""
    g = history.groupBy(*WEEK_GROUP).agg(
        stock_cost_sum().alias("stock_cost_sum"),
        F.sum("sales_cost").cast(SUM_TYPE).alias("sales_cost_sum"),
    )
    return g.withColumn("cover_weeks", rounded_ratio("stock_cost_sum", "sales_cost_sum"))
