"""Loads that store their result: touched days, replies, migration, corrections, damaged files.
All sheets and workbooks here are made up for the tests."""

import io
import os
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.cells import clean_timestamp
from shelfwise.functions.ratio import rounded_ratio
from shelfwise.operators.corrections import KeyClashError
from shelfwise.operators.history import weekly_pivot
from shelfwise.operators.merge import merge_reports
from shelfwise.operators.reports import ReportBatch
from shelfwise.operators.sheets import Contract
from shelfwise.plans.exchange import correct_store, setup_store
from shelfwise.plans.stored_load import load_batch, seeded_store, write_outcome
from shelfwise.plans.workbooks import load_workbooks
from shelfwise.schema import STORED_SCHEMA
from shelfwise.sources.csv_exchange import read_csv, write_csv
from shelfwise.sources.snapshot_store import SnapshotStore
from shelfwise.sources.tables import read_table
from tests.sheets import HEADERS, Uploads, record

LOAD = datetime(2026, 1, 1)


@pytest.fixture()
def contract(spark, data_root):
    return Contract.from_table(read_table(spark, os.path.join(data_root, "sf0.001"), "column_contract"))


def history(spark, *rows):
    """Stored rows from (id, period, item_code, curr_stock_cost)."""
    keyed = spark.createDataFrame(rows, "id bigint, period timestamp, item_code string, curr_stock_cost double")
    return keyed.select(*[(F.col(f.name) if f.name in keyed.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in STORED_SCHEMA])


def day_files(store, day):
    return sorted(os.listdir(f"{store.path}/period_date={day}"))


def test_load_rewrites_touched_days_only(spark, contract, scratch):
    day1, day2 = datetime(2025, 9, 1), datetime(2025, 9, 8)
    store = seeded_store(history(spark, (1, day1, "a", 5.0), (2, day2, "a", 6.0), (3, day2, "b", 7.0)), f"{scratch}/store")
    untouched = day_files(store, "2025-09-01")
    up = Uploads().add(10, "w.xlsx", datetime(2025, 9, 9), HEADERS, [
        record(period=day2, item_code="a", curr_stock_cost=60), record(period=day2, item_code="c"), record(period="Итого", item_code="x"),
    ]).add(11, "w.txt", datetime(2025, 9, 9), HEADERS, [])
    batch = ReportBatch(*up.frames(spark), contract)
    assert [str(d) for d in load_batch(store, batch, LOAD)] == ["2025-09-08"]
    write_outcome(batch, f"{scratch}/outcome")
    assert day_files(store, "2025-09-01") == untouched
    got = {(r.period, r.item_code): (r.id, r.curr_stock_cost) for r in store.read().collect()}
    assert len(got) == 4 and got[day2, "a"] == (2, 60) and got[day2, "b"] == (3, 7) and got[day2, "c"][0] > 3
    replies = {r.upload_id: (r.status, r.total_rows, r.attempt_rows) for r in spark.read.parquet(f"{scratch}/outcome/replies").collect()}
    assert replies == {10: ("loaded", 3, 2), 11: ("wrong_extension", None, None)}
    assert [(r.row_num, r.reason, r.raw_period) for r in spark.read.parquet(f"{scratch}/outcome/quarantine").collect()] == [(4, "bad_period", "Итого")]
    before = store.read().drop("loaded_ts").collect()
    load_batch(store, batch, datetime(2026, 2, 1))
    assert sorted(before) == sorted(store.read().drop("loaded_ts").collect())


def test_merging_reports_shuffles_rows_once(spark):
    """Repeated keys, in the store too, a row that arrived later than the report, and a new key."""
    day, arrival = datetime(2025, 9, 1), "named_struct('received_ts', timestamp'2025-09-{:02d}', 'landing_path', 'p')"
    old = history(spark, (1, day, "a", 1.0), (2, day, "a", 2.0), (3, day, "late", 3.0), (4, day, "kept", 4.0))
    old = old.withColumn("arrival", F.expr(f"if(item_code = 'late', {arrival.format(20)}, null)"))
    new = history(spark, (2, day, "a", 10.0), (3, day, "a", 11.0), (4, day, "late", 12.0), (5, day, "new", 13.0))
    new = new.withColumns({"row_num": F.col("id"), "upload_id": F.lit(7).cast("bigint"), "arrival": F.expr(arrival.format(9))}).drop("id")
    merged = merge_reports(old, new, F.lit(7), F.lit(5), F.lit(4), parts=3)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = sorted((r.id, r.item_code, float(r.curr_stock_cost)) for r in merged.collect())
    assert got == [(1, "a", 11), (2, "a", 11), (3, "late", 3), (4, "kept", 4), (9, "new", 13)]


def test_setup_creates_and_migrates(spark, scratch):
    assert setup_store(spark, f"{scratch}/new", "t").collect()[0].asDict() == {"table_name": "t", "present": True, "column_count": 33, "row_count": 0}
    old = history(spark, (1, datetime(2025, 9, 1), "a", 5.0)).drop("loaded_ts", "payload")
    old.write.parquet(f"{scratch}/old")
    for _ in range(2):
        assert setup_store(spark, f"{scratch}/old", "t", LOAD).collect()[0].row_count == 1
        assert SnapshotStore(spark, f"{scratch}/old").read().collect()[0].loaded_ts == LOAD


def test_correction_moves_rows_and_drops_emptied_days(spark, scratch):
    wrong, right, other = datetime(2011, 9, 8), datetime(2025, 9, 8), datetime(2025, 9, 1)
    store = seeded_store(history(spark, (1, wrong, "a", 1.0), (2, right, "b", 2.0), (3, other, "a", 3.0)), f"{scratch}/store")
    fixes = spark.createDataFrame([(wrong, right)], "wrong_period timestamp, right_period timestamp")
    untouched = day_files(store, "2025-09-01")
    correct_store(store, fixes)
    assert sorted((r.id, r.period) for r in store.read().collect()) == [(1, right), (2, right), (3, other)]
    assert day_files(store, "2025-09-01") == untouched
    assert not any(f.endswith(".parquet") for f in (day_files(store, "2011-09-08") if os.path.exists(f"{store.path}/period_date=2011-09-08") else []))


def test_correction_with_a_key_clash_changes_nothing(spark, scratch):
    wrong, right = datetime(2011, 9, 8), datetime(2025, 9, 8)
    store = seeded_store(history(spark, (1, wrong, "a", 1.0), (2, right, "a", 2.0)), f"{scratch}/store")
    before = day_files(store, "2011-09-08"), day_files(store, "2025-09-08")
    with pytest.raises(KeyClashError):
        correct_store(store, spark.createDataFrame([(wrong, right)], "wrong_period timestamp, right_period timestamp"))
    assert before == (day_files(store, "2011-09-08"), day_files(store, "2025-09-08"))


MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(rows, damage=None):
    """A made-up workbook with inline texts and plain numbers."""
    def cell(v):
        return "<c/>" if v is None else f"<c><v>{v}</v></c>" if isinstance(v, (int, float)) else f'<c t="inlineStr"><is><t>{v}</t></is></c>'

    sheet = "".join(f"<row>{''.join(map(cell, r))}</row>" for r in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN}><sheets><sheet name="s" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
    data = out.getvalue()
    if damage == "checksum":
        return data.replace(b"<row>", b"<roW>", 1)
    return data[: len(data) // 2] if damage == "cut" else data


def test_workbooks_load_beside_damaged_ones(spark, contract, scratch):
    good = workbook([HEADERS, record(period="01.09.2025", item_code="a", curr_stock_cost=1869.1500000000001)])
    files = [(1, good), (2, workbook([HEADERS], "checksum")), (3, workbook([HEADERS], "cut")), (4, b""), (5, b"plain text")]
    table = spark.createDataFrame(
        [(i, f"{i}.xlsx", f"landing/{i}", LOAD, bytearray(c)) for i, c in files],
        "file_id bigint, file_name string, landing_path string, received_ts timestamp, content binary",
    )
    store = seeded_store(history(spark), f"{scratch}/store")
    load_workbooks(store, table, contract, f"{scratch}/outcome", LOAD)
    assert [(r.item_code, str(r.curr_stock_cost)) for r in store.read().collect()] == [("a", "1869.1500000000")]
    replies = {r.upload_id: r.status for r in spark.read.parquet(f"{scratch}/outcome/replies").collect()}
    assert replies == {1: "loaded", 2: "unreadable", 3: "unreadable", 4: "unreadable", 5: "unreadable"}


def test_values_beyond_former_limits(spark, scratch):
    serials = spark.createDataFrame([("-1",), ("2958465.5",)], "v string")
    got = serials.select(clean_timestamp(F.lit("number"), F.col("v")).cast("string")).collect()
    assert [r[0] for r in got] == ["1899-12-29 00:00:00", "9999-12-31 12:00:00"]
    ratio = rounded_ratio("cast(a as decimal(38,10))", "cast(b as decimal(38,10))")
    sums = spark.createDataFrame([("124999600000000000000", "1000000000000000000000"), ("10000000", "0.0000000001"), ("1", "0")], "a string, b string")
    assert [r[0] and str(r[0]) for r in sums.select(ratio).collect()] == ["0.12", None, None]
    metrics = spark.createDataFrame(
        [(datetime(2025, 9, 1, 10, 0, s), "p", "s", s, s, s) for s in (0, 30)],
        "period timestamp, pg string, segment string, stock_cost_sum int, ob_rub int, stock_cost_turns_lt_2 int",
    )
    assert len(weekly_pivot(metrics).columns) == 2 + 2 * 3
    texts = spark.createDataFrame([("\\N",), (None,), ("\\\\N",), ("",), (" a ",)], "t string")
    write_csv(texts, f"{scratch}/csv")
    assert sorted(map(str, read_csv(spark, f"{scratch}/csv", texts.schema).collect())) == sorted(map(str, texts.collect()))


def test_large_tables_are_written_to_many_csv_files(spark, scratch):
    """A file with line breaks inside values is read by one task."""
    rows = spark.range(120_000).coalesce(1)
    write_csv(rows, f"{scratch}/csv")
    found = read_csv(spark, f"{scratch}/csv", rows.schema)
    assert len(found.inputFiles()) == 3 and found.distinct().count() == 120_000
