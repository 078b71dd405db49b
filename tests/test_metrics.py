"""The weekly metrics on a small hand-computed table."""

from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions import rounded_ratio
from shelfwise.operators import metrics as M

ROWS = [
    ("G1", "boundary", "60000", "30000", "20000", "1.5"),
    ("G1", "boundary", "40000", "80000", "40000", "2"),
    ("G1", "below", "99999.99", "10", "10", "1"),
    ("G1", "zero_avg", "150000", "500", "0", None),
    ("G2", "tie", "200000", "1005", "1000", "1.005"),
    ("G2", "near_tie", "200000", "1249996", "10000000", "0.12"),
    ("G2", "negative", "130000", "-225", "500", "-0.45"),
    ("G2", "negative", "-10000", "100", "500", "0.2"),
    ("G2", "no_cost", None, "10", "10", "1"),
    (None, None, "100000", "300", "100", "3"),
    (None, None, "5", None, "100", None),
]

EXPECTED = {
    ("G1", "boundary"): (Decimal("100000"), Decimal("1.83"), Decimal("60000")),
    ("G1", "zero_avg"): (Decimal("150000"), None, None),
    ("G2", "tie"): (Decimal("200000"), Decimal("1.01"), Decimal("200000")),
    ("G2", "near_tie"): (Decimal("200000"), Decimal("0.12"), Decimal("200000")),
    ("G2", "negative"): (Decimal("120000"), Decimal("-0.13"), Decimal("120000")),
    (None, None): (Decimal("100005"), Decimal("1.50"), None),
}


def history(spark):
    df = spark.createDataFrame(
        ROWS, "pg string, segment string, curr_stock_cost string, sales_cost string, av_stock_cost string, turns_rub string"
    )
    dec = "decimal(28,10)"
    return df.select(
        F.lit("2026-03-09 00:00:00").cast("timestamp").alias("period"),
        "pg",
        "segment",
        *[F.col(c).cast(dec).alias(c) for c in ("curr_stock_cost", "sales_cost", "av_stock_cost", "turns_rub")],
    )


def as_dict(rows):
    return {
        (r["pg"], r["segment"]): (
            r["stock_cost_sum"] and r["stock_cost_sum"].normalize(),
            r["ob_rub"],
            r["stock_cost_turns_lt_2"] and r["stock_cost_turns_lt_2"].normalize(),
        )
        for r in rows
    }


def test_weekly_segment_metrics(spark):
    got = as_dict(M.weekly_segment_metrics(history(spark)).collect())
    assert got == {k: tuple(v and v.normalize() if i != 1 else v for i, v in enumerate(e)) for k, e in EXPECTED.items()}


def test_weekly_view_sql_equals_dataframe(spark):
    h = history(spark)
    h.createOrReplaceTempView("metrics_test_history")
    via_sql = spark.sql(M.weekly_segment_metrics_sql("metrics_test_history"))
    assert sorted(map(tuple, via_sql.collect()), key=str) == sorted(
        map(tuple, M.weekly_segment_metrics(h).collect()), key=str
    )


def test_rounded_ratio_exact(spark):
    pairs = [("1249996", "10000000", "0.12"), ("-225", "1000", "-0.23"), ("225", "-1000", "-0.23"),
             ("-225", "-1000", "0.23"), ("1", "3", "0.33"), ("2", "3", "0.67"), ("5", "0", None),
             (None, "3", None), ("1", None, None), ("0.005", "1", "0.01"), ("0.00499999", "1", "0.00")]
    df = spark.createDataFrame(pairs, "a string, b string, e string").select(
        F.col("a").cast("decimal(38,10)").alias("a"), F.col("b").cast("decimal(38,10)").alias("b"), "e"
    )
    for r in df.select(rounded_ratio("a", "b").alias("r"), "e").collect():
        assert (None if r["r"] is None else str(r["r"])) == r["e"]
