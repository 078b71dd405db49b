"""Payload values that skip the VARIANT, and jobs run side by side."""

import threading

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.cells import payload_json, payload_value
from shelfwise.functions.text import WHITE_SPACE
from shelfwise.session import at_once


def test_payload_json_is_the_text_of_the_variant(spark):
    # Cells made up for this test, odd ones included.
    texts = ["", " ", "a", " a b ", 'say "x"', "back\\slash", "tab\tin", "line\n", "n/a", "None", "é ", "\x7f", "﻿x", "/", "5", "уценка"]
    texts += [f"{w}x" for w in WHITE_SPACE] + [f"x{w}" for w in WHITE_SPACE] + [f"x{w}y" for w in WHITE_SPACE]
    numbers = ["0", "-0", "-0.5", "1.50", "0.25", "007", "1e3", "12345678901234567890", "123456789012345.123456789", "-7", "NaN", ".5", "5.", " 5"]
    cells = [("text", t) for t in texts] + [("date", t) for t in [*texts, "2026-03-02T00:00:00"]] + [("number", n) for n in numbers]
    cells += [("bool", "True"), ("bool", "False"), ("blank", None), ("blank", "x"), ("text", None), (None, "x"), ("other", " x "), ("other", "")]
    table = spark.createDataFrame(cells, "kind string, value string")
    slow = F.to_json(F.create_map(F.lit("v"), payload_value(F.col("kind"), F.col("value"))))
    fast = F.concat(F.lit('{"v":'), payload_json(F.col("kind"), F.col("value")), F.lit("}"))
    assert [r for r in table.select("kind", "value", slow.alias("slow"), fast.alias("fast")).collect() if r.slow != r.fast] == []


def test_jobs_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=60)

    def job(n):
        both.wait()
        return spark.range(n).count()

    assert at_once(spark, lambda: job(3), lambda: job(5)) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        at_once(spark, lambda: 1 / 0, lambda: spark.range(1).count())
