"""Items over time: new codes for old items, and what they will sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_ws

# Labels that tell items of like names apart, the most telling first.
LABELS = ["article", "supplier", "segment", "pg", "manager"]
MOST_EDITS = 2
# How much of the newest week enters an item's level.  Little: items pause for weeks and then sell
# as before.
WEIGHT = 0.05
HORIZON_WEEKS = 4


def _one_name(rows: DataFrame, newest: bool) -> DataFrame:
    """One row per item code, its newest or oldest; names that several codes share are left out."""
    pick = F.max_by if newest else F.min_by
    own = rows.groupBy("item_code").agg(pick(F.struct("item", *LABELS), F.struct("period", "id")).alias("_row")).select("item_code", "_row.*")
    named = own.withColumn("name", F.lower(strip_ws(F.col("item")))).filter("name <> ''")
    alone = named.groupBy("name").count().filter("count = 1").select("name")
    return named.join(alone, "name")


def _spellings(name: str) -> Column:
    """Hashes of a name and of all that it becomes without one of its characters."""
    lacking = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.length(name))))
    return F.array_distinct(F.transform(F.array_append(lacking, F.col(name)), lambda s: F.xxhash64(s)))


def recoded_items(history: DataFrame, cut: Column) -> DataFrame:
    """`old_code` and `new_code` of items that got a new code at `cut`.

    Old codes have rows before `cut` only, new ones from then on only.  Names that differ in at most
    two characters have a spelling in common once each may lose one, so equal spellings find all
    pairs that are worth comparing.  Each code goes to its best partner, if that partner
    prefers it as well: the nearest name, then the most labels in common."""
    late = F.col("period") >= cut
    seen = history.groupBy("item_code").agg(F.max(late).alias("_late"), F.min(late).alias("_always"))
    rows = history.join(seen.filter("item_code is not null and _late = _always"), "item_code")
    old, new = _one_name(rows.filter("not _late"), newest=True), _one_name(rows.filter("_late"), newest=False)
    left = old.select(*[F.col(c).alias(f"_{c}") for c in ("item_code", "name", *LABELS)], F.explode(_spellings("name")).alias("_spelling"))
    right = new.select("item_code", "name", *LABELS, F.explode(_spellings("name")).alias("_spelling"))
    away = F.levenshtein("name", "_name")
    pairs = left.join(right, "_spelling").drop("_spelling").distinct().withColumn("_away", away).filter(F.col("_away") <= MOST_EDITS)
    shared = sum((F.coalesce((F.col(c) == F.col(f"_{c}")).cast("int"), F.lit(0)) * 2 ** (len(LABELS) - i) for i, c in enumerate(LABELS)), F.lit(0))
    pairs = pairs.withColumn("_shared", shared)

    def best(code: str, other: str) -> Column:
        return F.row_number().over(Window.partitionBy(code).orderBy("_away", F.desc("_shared"), other)) == 1

    # Ties go by name, not by code, so that codes play no part.
    matched = pairs.withColumns({"_a": best("_item_code", "name"), "_b": best("item_code", "_name")}).filter("_a and _b")
    return matched.select(F.col("_item_code").alias("old_code"), F.col("item_code").alias("new_code"))


def weekly_sales(sales: DataFrame) -> DataFrame:
    """item_code, week (its Monday) and units sold, from rows of item_code, period and sales_qty.

    A week's latest row counts, of equal periods the one with the greatest quantity; null
    quantities are skipped and negative ones count as 0."""
    known = sales.filter("item_code is not null and sales_qty is not null and period is not null")
    week = F.to_date(F.date_trunc("week", "period")).alias("week")
    latest = F.max(F.struct("period", "sales_qty"))["sales_qty"]
    return known.groupBy("item_code", week).agg(F.greatest(latest, F.lit(0)).cast("decimal(28,10)").alias("actual"))


def smoothed_level(quantities: Column, weight: float = WEIGHT) -> Column:
    """The expected next value of an array of doubles, the oldest first; null for an empty one.

    Exponential smoothing: the level starts at the first value and moves towards each later one
    by `weight` of the distance."""
    return F.aggregate(quantities, F.get(quantities, F.lit(0)), lambda level, value: level + F.lit(weight) * (value - level))


def demand_forecast(sales: DataFrame, horizon: int = HORIZON_WEEKS, weight: float = WEIGHT) -> DataFrame:
    """`item_code`, `week`, `actual` and `forecast` of the last `horizon` known weeks and the next ones.

    The known weeks are a test: their forecasts use the weeks before them only.  An item needs
    sales before the test weeks.  `sales` are weekly_sales; an item's weeks are as few as the
    calendar's, so each item is one ordered fold."""
    last = sales.agg(F.max("week").alias("last"))
    test = F.date_sub("last", 7 * (horizon - 1))
    # One row meets all: its key is constant.
    dated = sales.join(F.broadcast(last), F.lit(True)).withColumn("_tested", F.col("week") >= test)

    def ordered(rows: Column) -> Column:
        pairs = F.array_sort(F.collect_list(F.when(rows, F.struct("week", F.col("actual").cast("double").alias("qty")))))
        return F.transform(pairs, lambda p: p["qty"])

    items = dated.groupBy("item_code", "last").agg(
        ordered(~F.col("_tested")).alias("_before"), ordered(F.lit(True)).alias("_all"),
        F.map_from_entries(F.collect_list(F.when(F.col("_tested"), F.struct("week", "actual")))).alias("_actual"),
    ).filter(F.size("_before") > 0)
    levels = items.select("item_code", "last", "_actual", smoothed_level(F.col("_before"), weight).alias("_then"), smoothed_level(F.col("_all"), weight).alias("_now"))
    weeks = F.explode(F.sequence(F.lit(1 - horizon), F.lit(horizon))).alias("_ahead")
    out = levels.select("*", weeks).withColumn("week", F.date_add("last", 7 * F.col("_ahead")))
    return out.select("item_code", "week", F.try_element_at("_actual", F.col("week")).alias("actual"), F.when(F.col("_ahead") <= 0, F.col("_then")).otherwise(F.col("_now")).alias("forecast"))
