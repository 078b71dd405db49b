"""Checks of dates, headers, unit costs and item codes, forecasts and workbooks, on made-up rows."""

import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import items
from shelfwise.operators.metrics import METRIC_COLUMNS
from shelfwise.operators.sheets import Contract
from shelfwise.plans import quality
from shelfwise.sources.tables import read_table
from tests.test_stored_load import history

WEEK = datetime(2025, 9, 1)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_recoded_items(spark):
    """Names may lose a character or change case; items that stay, share a name or have no partner are left out."""
    old = [("1", "Hose green 20 m"), ("2", "Hose green 25 m"), ("3", "Paint white"), ("4", "Same name"), ("5", "Same name"), ("6", "Stays"), ("7", "Gone")]
    new = [("91", "HOSE GREEN 20M"), ("92", "HOSE GREEN 25M"), ("93", "paint whte"), ("94", "Same name"), ("6", "Stays"), ("95", "Brand new"), (None, "Gone")]
    rows = [(i, WEEK, code, name) for i, (code, name) in enumerate(old)] + [(100 + i, WEEK + timedelta(7), code, name) for i, (code, name) in enumerate(new)]
    table = history(spark, *[(i, period, code, 1.0) for i, period, code, _ in rows])
    names = spark.createDataFrame([(i, name) for i, _, _, name in rows], "id bigint, item string")
    found = items.recoded_items(table.drop("item").join(names, "id"), F.lit(WEEK + timedelta(1)))
    assert sorted(map(tuple, found.collect())) == [("1", "91"), ("2", "92"), ("3", "93")]


def test_forecast_equals_plain_smoothing(spark):
    monday = date(2025, 9, 1)
    sold = {"a": [4, 8, None, -2, 6, 6, 7, 9], "late": [None] * 6 + [5, 5], "gap": [3, None, None, None, None, None, None, None]}
    rows = [(code, datetime(2025, 9, 1 + 0) + timedelta(7 * i + 2), q) for code, qs in sold.items() for i, q in enumerate(qs)]
    rows += [("a", datetime(2025, 9, 1), 100), (None, datetime(2025, 9, 1), 1)]  # an earlier row of the same week, and no code
    sales = items.weekly_sales(spark.createDataFrame(rows, "item_code string, period timestamp, sales_qty int"))
    found = {(r.item_code, r.week): (r.actual and float(r.actual), r.forecast) for r in items.demand_forecast(sales).collect()}
    for code in ("a", "gap"):
        level, then = None, None
        for i, q in enumerate(sold[code]):
            then = level if i == 4 else then
            if q is not None:
                level = max(q, 0) if level is None else level + items.WEIGHT * (max(q, 0) - level)
        for i in range(4, 12):
            actual, forecast = found.pop((code, monday + timedelta(7 * i)))
            assert forecast == pytest.approx(then if i < 8 else level) and actual == (sold[code][i] if i < 8 else None)
    assert not found


def test_forecast_beats_the_last_week(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = quality.demand_forecast(spark, folder)
    assert out.filter("forecast is null or forecast < 0").isEmpty()
    table = read_table(spark, folder, "sales_archive").select("item_code", "period", "sales_qty")
    sales = items.weekly_sales(table.unionByName(read_table(spark, folder, "stock_history").select("item_code", "period", "sales_qty")))
    first = out.agg(F.min("week")).first()[0]
    last = sales.filter(F.col("week") < first).groupBy("item_code").agg(F.max_by("actual", "week").alias("last"))
    ours, naive = out.filter("actual is not null").join(last, "item_code").agg(F.sum((F.col("actual") - F.col("forecast")) ** 2), F.sum((F.col("actual") - F.col("last")) ** 2)).first()
    assert ours < 0.8 * float(naive)


def test_workbook_comes_back(spark, scratch):
    """Odd labels, two times on one day, nulls and a group that one period lacks."""
    later = WEEK + timedelta(hours=10)
    rows = [(WEEK, " P & <b> ", None, 5.5, None, 1.0), (later, " P & <b> ", None, 7.25, 0.5, None), (later, "", "s\r\n\t", 9.0, 2.0, 3.0)]
    metrics = spark.createDataFrame(rows, "period timestamp, pg string, segment string, stock_cost_sum double, ob_rub double, stock_cost_turns_lt_2 double")
    quality.write_customer_workbook(metrics, f"{scratch}/report.xlsx")
    found = {tuple(r) for r in quality.read_customer_workbook(spark, f"{scratch}/report.xlsx").collect()}
    values = {(r[1], r[2], r[0]): r[3:] for r in rows}
    groups = [("", "s\r\n\t"), (" P & <b> ", None)]
    assert found == {
        (sheet, row, *group, period, values.get((*group, period), (None,) * 3)[m])
        for m, sheet in enumerate(METRIC_COLUMNS) for row, group in enumerate(groups, 2) for period in (WEEK, later)
    }
