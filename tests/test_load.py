"""Admission, key filter, last-row-wins and upsert on small made-up uploads."""

from datetime import datetime
from decimal import Decimal
import json

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import rows as R
from shelfwise.operators.reports import ReportBatch
from shelfwise.operators.sheets import Contract
from shelfwise.schema import STORED_SCHEMA
from shelfwise.sources.tables import read_table

from sheets import HEADERS, Uploads, record


@pytest.fixture(scope="module")
def contract(spark, data_root):
    return Contract.from_table(read_table(spark, f"{data_root}/sf0.001", "column_contract"))


def batch(spark, uploads, contract):
    u, r = uploads.frames(spark)
    return ReportBatch(u, r, contract)


def empty_history(spark):
    return spark.createDataFrame([], STORED_SCHEMA)


LOAD_A = datetime(2026, 1, 6, 9, 0)
LOAD_B = datetime(2026, 1, 13, 9, 0)


def test_admission_statuses(spark, contract):
    no_rev = [h if h not in ("Выручка", "Вал.Пр") else "x" + h for h in HEADERS]
    dup = HEADERS + ["Выручка "]
    alias = [h if h != "Period" else "Период" for h in HEADERS]
    spaced = [h if h != "Period" else "Period " for h in HEADERS]
    no_period = [h for h in HEADERS if h != "Period"]
    row = [record(period="05.01.2026", item_code="A", curr_stock_cost=1)]
    t = datetime(2026, 1, 5)
    u = (
        Uploads()
        .add(1, "report.xls", t, HEADERS, row)
        .add(2, "broken.xlsx", t, None, read_error="file is not a zip archive")
        .add(3, "header_only.xlsx", t, HEADERS, [])
        .add(4, "no_period.xlsx", t, no_period, [r[:22] + r[23:] for r in row])
        .add(5, "missing.xlsx", t, no_rev, row)
        .add(6, "dup.xlsx", t, dup, [r + [None] for r in row])
        .add(7, "alias.xlsx", t, alias, row)
        .add(8, "spaced.xlsx", t, spaced, row)
        .add(9, "REPORT.XLSX", t, list(reversed(HEADERS)) + ["Склад"], [list(reversed(r)) + ["Основной"] for r in row])
        .add(10, "nokeys.xlsx", t, HEADERS, [record(period="Итого")])
        .add(11, "empty.xlsx", t, None)
    )
    b = batch(spark, u, contract)
    got = {r.upload_id: (r.status, r.missing) for r in b.admission.collect()}
    assert got == {
        1: ("wrong_extension", None),
        2: ("unreadable", None),
        3: ("empty", None),
        4: ("no_period_column", None),
        5: ("missing_columns", ["margin", "revenue"]),
        6: ("duplicate_columns", None),
        7: ("loaded", None),
        8: ("loaded", None),
        9: ("loaded", None),
        10: ("loaded", None),
        11: ("unreadable", None),
    }
    replies = {r.upload_id: r for r in b.summary().collect()}
    assert replies[10].attempt_rows == 0 and replies[10].total_rows == 1
    typed = {r.upload_id: r for r in b.typed.collect()}
    assert typed[9].curr_stock_cost == Decimal(1) and typed[9].item_code == "A"
    assert json.loads(typed[9].payload)["склад"] == "Основной"
    assert typed[7].period == datetime(2026, 1, 5)


def test_last_row_wins_prefers_later_upload_then_row(spark, contract):
    t1, t2 = datetime(2026, 1, 5, 8), datetime(2026, 1, 5, 9)
    u = (
        Uploads()
        .add(20, "late.xlsx", t2, HEADERS, [record(period="05.01.2026", item_code="K", curr_stock_cost=2)])
        .add(10, "early.xlsx", t1, HEADERS, [
            record(period="05.01.2026", item_code="K", curr_stock_cost=1),
            record(period="05.01.2026", item_code="K", curr_stock_cost=1),
        ])
    )
    w = batch(spark, u, contract).winners.collect()
    assert [(r.upload_id, r.row_num, r.curr_stock_cost) for r in w] == [(20, 2, Decimal(2))]
    u2 = Uploads().add(10, "early.xlsx", t1, HEADERS, [
        record(period="05.01.2026", item_code="K", curr_stock_cost=1),
        record(period="05.01.2026", item_code="K", curr_stock_cost=1),
        record(period="05.01.2026", item_code="K ", curr_stock_cost=3),
    ])
    w2 = sorted((r.item_code, r.row_num) for r in batch(spark, u2, contract).winners.collect())
    assert w2 == [("K", 3), ("K ", 4)]


def test_control_totals_cover_all_data_rows(spark, contract):
    uploads = Uploads().add(1, "a.xlsx", datetime(2026, 1, 5, 12), HEADERS, [
        record(period="05.01.2026", item="Nail", item_code="A", revenue="1 000,50", curr_stock_cost=10),
        record(period="05.01.2026", item="Nail", item_code="A", revenue="1 000,50", curr_stock_cost="12%"),
        record(item="Screw", revenue=-0.5),
        record(item=" ИТОГО ", revenue=2001, curr_stock_cost="10,25", sales_cost=0, turns_rub="-"),
        record(period="05.01.2026", item="Итого", item_code="B", revenue=5),
    ])
    uploads.add(2, "b.xls", datetime(2026, 1, 5, 13), HEADERS, [record(item="Итого", revenue=1)])
    rows = R.control_totals(batch(spark, uploads, contract).loaded_rows).collect()
    assert {(r.upload_id, r.row_num, r.column_name, r.stated, r.summed, r.difference) for r in rows} == {
        (1, 5, "revenue", Decimal(2001), Decimal("2005.5"), Decimal("-4.5")),
        (1, 5, "curr_stock_cost", Decimal("10.25"), Decimal(10), Decimal("0.25")),
        (1, 5, "sales_cost", Decimal(0), Decimal(0), Decimal(0)),
    }
