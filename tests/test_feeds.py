"""Feeds and stores that survive restarts, any order of files and loads that stop half-way.

All workbooks and rows here are made up for the tests."""

import glob
import os
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.ratio import exact_difference, rounded_ratio
from shelfwise.operators.metrics import weekly_segment_metrics
from shelfwise.operators.sheets import Contract
from shelfwise.plans.stored_load import seeded_store
from shelfwise.plans.workbooks import workbook_feed
from shelfwise.sources.commits import CommitConflict
from shelfwise.sources.tables import read_table
from tests.sheets import HEADERS, record
from tests.test_stored_load import history, workbook

FIRST = datetime(2025, 9, 1)
FILES = "file_id bigint, file_name string, landing_path string, received_ts timestamp, content binary"


@pytest.fixture()
def contract(spark, data_root):
    return Contract.from_table(read_table(spark, os.path.join(data_root, "sf0.001"), "column_contract"))


def land(spark, files, folder):
    spark.createDataFrame(files, FILES).coalesce(1).write.mode("append").parquet(folder)


def test_feed_is_independent_of_order_and_restarts(spark, contract, scratch):
    """Three reports of one week with common items, a damaged file and a late older week."""
    def report(i, day, **costs):
        rows = [record(period=day, item_code=code, curr_stock_cost=cost) for code, cost in costs.items()]
        return (i, f"{i}.xlsx", f"landing/{i}", FIRST + timedelta(days=i), bytearray(workbook([HEADERS, *rows])))

    files = [report(1, "01.09.2025", a=100000, b=2), report(2, "01.09.2025", a=200000), report(3, "01.09.2025", b=300000, c=4)]
    files += [(4, "4.xlsx", "landing/4", FIRST + timedelta(days=4), bytearray(b"cut off")), report(5, "25.08.2025", a=500000)]
    results = []
    for name, parts in (("whole", [files]), ("backwards", [files[3:], files[1:3], files[:1]])):
        folder, landing = f"{scratch}/{name}", f"{scratch}/{name}-landing"
        schema = spark.createDataFrame([], FILES).schema
        workbook_feed(spark, landing, schema, contract, folder).seed(history(spark, (7, FIRST, "a", 1.0), (8, FIRST, "z", 9.0)))
        for part in parts:
            land(spark, part, landing)
            feed = workbook_feed(spark, landing, schema, contract, folder)  # a new object each time, as after a restart
            feed.start(f"{folder}/progress").awaitTermination()
        rows = {(str(r.period.date()), r.item_code): (float(r.curr_stock_cost), r.source_file) for r in feed.store.read().collect()}
        replies = sorted((r.upload_id, r.status) for r in feed.replies().collect())
        metrics = sorted(map(str, feed.weekly_metrics().collect()))
        assert metrics == sorted(map(str, weekly_segment_metrics(feed.store.read()).collect())) and len(metrics) == 2
        assert {r.id for r in feed.store.read().filter("item_code in ('a', 'z') and period > '2025-08-30'").collect()} == {7, 8}
        results.append((rows, replies, metrics))
    assert results[0] == results[1]
    assert results[0][0] == {
        ("2025-09-01", "a"): (200000, "2.xlsx"), ("2025-09-01", "b"): (300000, "3.xlsx"), ("2025-09-01", "c"): (4, "3.xlsx"),
        ("2025-09-01", "z"): (9, None), ("2025-08-25", "a"): (500000, "5.xlsx"),
    }
    assert results[0][1] == [(1, "loaded"), (2, "loaded"), (3, "loaded"), (4, "unreadable"), (5, "loaded")]


def test_a_batch_reads_only_the_columns_it_needs(spark, contract, scratch):
    """Landing files under names that a URL or a glob pattern would write otherwise."""
    names = ["a b.parquet", "100%20.parquet", "[1]{2}*?.parquet", "отчёт+1.parquet"]
    landing, seen = f"{scratch}/odd-names", []
    os.makedirs(landing)
    for i, name in enumerate(names):
        land(spark, [(i, f"{i}.xlsx", f"landing/{i}", FIRST, bytearray(b"cut off"))], f"{scratch}/odd-{i}")
        shutil.copy(glob.glob(f"{scratch}/odd-{i}/part-*.parquet")[0], f"{landing}/{name}")

    feed = workbook_feed(spark, landing, spark.createDataFrame([], FILES).schema, contract, f"{scratch}/odd-feed")
    decode = feed.decode

    def looked_at(files, contract):
        seen.append((files.count(), files.select("file_id")._jdf.queryExecution().executedPlan().toString()))
        return decode(files, contract)

    feed.decode = looked_at
    feed.seed(history(spark, (7, FIRST, "a", 1.0)))
    feed.start(f"{scratch}/odd-feed/progress").awaitTermination()
    assert [n for n, _ in seen] == [len(names)]
    assert "ReadSchema: struct<file_id:bigint>" in seen[0][1]
    assert sorted(r.upload_id for r in feed.replies().collect()) == [0, 1, 2, 3]


def test_a_load_that_stops_leaves_the_old_history(spark, scratch, monkeypatch):
    store = seeded_store(history(spark, (1, FIRST, "a", 1.0), (2, FIRST + timedelta(7), "b", 2.0)), f"{scratch}/store")
    ids = lambda **how: sorted(r.id for r in store.read(**how).collect())

    def stop(number, content):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(store.commits, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish(history(spark, (3, FIRST, "a", 5.0)))
    assert ids() == [1, 2]
    store.publish(history(spark, (3, FIRST, "a", 5.0)))
    assert ids() == [2, 3] and ids(version=0) == [1, 2] and ids(days=[FIRST.date()]) == [3]
    store.publish(history(spark), emptied=[FIRST.date()])
    assert ids() == [2] and store.versions() == [0, 1, 2]
    with pytest.raises(CommitConflict):
        store.commits.commit(2, {})
    assert ids() == [2]
    store.write_all(history(spark))
    assert ids() == []


def test_exact_sums_and_ratios(spark):
    rows = spark.createDataFrame([("1000000000000000.01", "1"), ("12345678901234567.0000000003", "0.0000000001"), ("-0.125", "1"), ("2", "3")], "a string, b string")
    rows = rows.select(*[F.col(c).cast("decimal(38,10)").alias(c) for c in "ab"])
    ratios = [str(r[0]) for r in rows.select(rounded_ratio("a", "b")).collect()]
    assert ratios == ["1000000000000000.01", "None", "-0.13", "0.67"]
    assert str(rows.select(exact_difference("a", "b")).collect()[1][0]) == "12345678901234567.0000000002"
