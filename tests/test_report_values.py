"""The jobs over uploaded reports on six small uploads, with the values worked out by hand.

All uploads are made up: a report with a repeated item and a bad number, the next week's, the first
one sent again, one that lacks a column, one with a year typed wrongly, and a correction."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.sheets import Contract
from shelfwise.plans import ingest, quality
from shelfwise.sources.tables import read_table
from tests.sheets import HEADERS, Uploads, record
from tests.test_stored_load import history

OLD, WEEK, NEXT, TYPO, AHEAD = (datetime(*d) for d in ((2025, 9, 1), (2025, 9, 8), (2025, 9, 15), (2018, 9, 15), (2026, 12, 1)))


def day(n, hour=0):
    return datetime(2025, 9, n, hour)


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    first = [
        [*record(period="08.09.2025", item_code="a", curr_stock_cost=10), "North"],
        [*record(period="08.09.2025", item_code="a", curr_stock_cost=11), None],
        [*record(period="08.09.2025", item_code="B", curr_stock_cost="x1"), None],
        [*record(item="Итого", curr_stock_cost=21), None],
    ]
    up = Uploads().add(1, "w1.xlsx", day(9, 10), [*HEADERS, "Склад"], first, sender=5)
    up.add(2, "w2.xlsx", day(16), HEADERS, [record(period="15.09.2025", item_code="a", curr_stock_cost=12, nonliq="maybe")], sender=5)
    up.add(3, "w1.xlsx", day(17), [*HEADERS, "Склад"], first, sender=6)
    up.add(4, "short.xlsx", day(18), HEADERS[:-1], [record(period="15.09.2025", item_code="q")[:-1]], sender=6)
    up.add(5, "typo.xlsx", day(19), HEADERS, [record(period="15.09.2018", item_code="b ", curr_stock_cost=7)], sender=6)
    up.add(6, "w1 corrected.xlsx", day(20), HEADERS, [record(period="08.09.2025", item_code="a", curr_stock_cost=15)], sender=6)
    stored = history(spark, (1, WEEK, "a", 5.0), (9, OLD, "a", 200000.0), (4, AHEAD, "z", 1.0)).withColumn("loaded_ts", F.lit(day(10)))
    uploads, rows = up.frames(spark)
    fixes = spark.createDataFrame([(1, TYPO, NEXT)], "fix_id bigint, wrong_period timestamp, right_period timestamp")
    out = str(tmp_path_factory.mktemp("tables"))
    tables = {"report_uploads": uploads, "report_rows": rows, "stock_history": stored, "period_fixes": fixes}
    tables["column_contract"] = read_table(spark, f"{data_root}/sf0.001", "column_contract")
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def same(found, *want):
    assert found == sorted(want, key=repr)


def test_headers_and_counts(spark, folder):
    same(rows(ingest.contract_check(spark, folder), "upload_id", "missing", "passed"), *[(i, [], True) for i in (1, 2, 3, 5, 6)], (4, ["prof_stock"], False))
    assert ingest.contract_check(spark, folder).filter("upload_id = 1").first()["columns"][-2:] == ["prof_stock", "Склад"]
    same(rows(ingest.load_summary(spark, folder)), (1, 4, 3, 30), (2, 1, 1, 29), (3, 4, 3, 30), (5, 1, 1, 29), (6, 1, 1, 29))
    same(rows(ingest.unknown_column_report(spark, folder), "upload_id", "position", "header"), (1, 30, "Склад"), (3, 30, "Склад"))
    bad = ingest.bad_cell_report(spark, folder).filter("filled > 0")
    same(
        rows(bad), (1, "period", 3, 0), (1, "curr_stock_cost", 4, 1), (2, "period", 1, 0), (2, "curr_stock_cost", 1, 0), (2, "nonliq", 1, 1),
        (3, "period", 3, 0), (3, "curr_stock_cost", 4, 1), (5, "period", 1, 0), (5, "curr_stock_cost", 1, 0), (6, "period", 1, 0), (6, "curr_stock_cost", 1, 0),
    )
