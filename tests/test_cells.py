"""Cell cleaners on hand-written cells, including the awkward ones."""

from decimal import Decimal
from datetime import datetime
import json

from pyspark.sql import functions as F

from shelfwise.functions import (
    clean_flag,
    clean_number,
    clean_text,
    clean_timestamp,
    normalize_header,
    payload_value,
    snake_key,
)


def run(spark, cells, expr):
    df = spark.createDataFrame(cells, "kind string, value string")
    return [r[0] for r in df.select(expr(F.col("kind"), F.col("value"))).collect()]


def test_normalize_header(spark):
    df = spark.createDataFrame(
        [(" Расход,  \n шт ",), (None,), ("a\tb",), ("Рент. %",), ("x y",)], "h string"
    )
    got = [r[0] for r in df.select(normalize_header(F.col("h"))).collect()]
    assert got == ["Расход, шт", "", "a b", "Рент. %", "x y"]
    twice = df.select(normalize_header(normalize_header(F.col("h")))).collect()
    assert [r[0] for r in twice] == got


def test_snake_key(spark):
    names = ["Склад № 1 (осн.)", "A--B/C", "%", "myField", "Unnamed: 29", " a b ", "x\\y,z"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(snake_key(F.col("n"))).collect()]
    assert got == ["склад_1_осн", "a_b_c", "", "myfield", "unnamed:_29", "a_b", "x_y_z"]
    again = df.select(snake_key(snake_key(F.col("n")))).collect()
    assert [r[0] for r in again] == got


def test_clean_text(spark):
    cells = [
        ("text", " A1 "), ("number", "123"), ("text", "N/A"), ("text", ""), ("blank", None),
        ("text", "nan"), ("text", "NA "), ("text", "0"), (None, None), ("bool", "True"),
    ]
    assert run(spark, cells, clean_text) == [" A1 ", "123", None, None, None, None, "NA ", "0", None, "True"]


def test_clean_flag(spark):
    true = ["1", "1.0", "да", "Да", "ДА", "true", "True", "TRUE", "yes", "Yes", "Y", "y", " да ", "нет\u00a0"[:0] + "да\t"]
    false = ["0", "0.0", "нет", "Нет", "НЕТ", "false", "False", "FALSE", "no", "No", "N", "n"]
    null = ["YES", "NO", "tRuE", "t", "2", "1,0", "", "-"]
    cells = [("text", v) for v in true + false + null] + [("bool", "True"), ("bool", "False"), ("blank", None), ("number", "1")]
    got = run(spark, cells, clean_flag)
    assert got == [True] * len(true) + [False] * len(false) + [None] * len(null) + [True, False, None, True]


def test_clean_number(spark):
    cases = {
        "1 234,56": Decimal("1234.56"),
        "1\u00a0234,56": Decimal("1234.56"),
        "1\u202f234.56": Decimal("1234.56"),
        "1,234": Decimal("1.234"),
        "-0,5": Decimal("-0.5"),
        "+5": Decimal("5"),
        ",5": Decimal("0.5"),
        "1e3": Decimal("1000"),
        " 7 ": Decimal("7"),
        "0.00000000005": Decimal("0.0000000001"),
        "-0.00000000005": Decimal("-0.0000000001"),
        "999999999999999999": Decimal("999999999999999999"),
    }
    nulls = ["1,234.56", "1.234,56", "12%", "(5)", "1d", "nan", "NaN", "", "inf", "-inf", "1e30",
             "1_000", "1000000000000000000", "#Н/Д", "-", "Infinity"]
    cells = [("text", k) for k in cases] + [("text", v) for v in nulls]
    cells += [("number", "739.6"), ("number", "12"), ("bool", "True"), ("bool", "False"), ("blank", None), ("date", "2026-03-08T00:00:00")]
    got = run(spark, cells, clean_number)
    expected = list(cases.values()) + [None] * len(nulls) + [Decimal("739.6"), Decimal("12"), Decimal(1), Decimal(0), None, None]
    assert [None if g is None else Decimal(g) for g in got] == expected


def test_clean_timestamp(spark):
    d = datetime
    cases = [
        (("date", "2026-03-08T00:00:00"), d(2026, 3, 8)),
        (("text", "08.03.2026"), d(2026, 3, 8)),
        (("text", "8/3/2026"), d(2026, 3, 8)),
        (("text", "08-03-2026"), d(2026, 3, 8)),
        (("text", "08.03.26"), d(2026, 3, 8)),
        (("text", "08.03.2026 23:59:59"), d(2026, 3, 8, 23, 59, 59)),
        (("text", "08.03.2026 10:00"), d(2026, 3, 8, 10, 0)),
        (("text", "03-08-2026"), d(2026, 8, 3)),
        (("text", "03/25/2026"), d(2026, 3, 25)),
        (("text", "2026-03-08"), d(2026, 3, 8)),
        (("text", " 2026-3-8 10:00 "), d(2026, 3, 8, 10, 0)),
        (("text", "2026.03.08"), d(2026, 3, 8)),
        (("number", "46089"), d(2026, 3, 8)),
        (("number", "46089.5"), d(2026, 3, 8, 12, 0)),
        (("number", "25569"), d(1970, 1, 1)),
        (("text", "31.02.2026"), None),
        (("text", "Итого"), None),
        (("text", ""), None),
        (("blank", None), None),
        (("bool", "True"), None),
        (("text", "46089"), None),
    ]
    got = run(spark, [c for c, _ in cases], clean_timestamp)
    assert got == [e for _, e in cases]


def test_payload_value(spark):
    cells = [("text", " 1 234,56 "), ("number", "5.5"), ("bool", "True"), ("blank", None), ("text", "   "),
             ("date", "2026-03-08T00:00:00"), ("text", "N/A"), ("text", 'q"uote')]
    df = spark.createDataFrame(cells, "kind string, value string")
    wrapped = F.to_json(F.create_map(F.lit("v"), payload_value(F.col("kind"), F.col("value"))))
    got = [json.loads(r[0])["v"] for r in df.select(wrapped).collect()]
    assert got == ["1 234,56", 5.5, True, None, None, "2026-03-08T00:00:00", None, 'q"uote']
