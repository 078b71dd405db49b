"""Moving history rows stored under a wrong period to the right one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schema import STORED_COLUMNS


class KeyClashError(ValueError):
    """A corrected row would share (period, item_code) with another row."""


def fix_map(fixes: DataFrame) -> DataFrame:
    """wrong_period -> right_period, one row per wrong period."""
    return fixes.groupBy("wrong_period").agg(F.max("right_period").alias("right_period"))


def apply_fixes(history: DataFrame, fixes: DataFrame) -> DataFrame:
    """Every row whose period equals a wrong_period takes the right_period; all
    other columns stay.  Adds `_moved`."""
    m = fix_map(fixes)
    joined = history.join(m, history["period"] == m["wrong_period"], "left")
    moved = F.col("right_period").isNotNull()
    out = [F.when(moved, F.col("right_period")).otherwise(F.col("period")).alias("period") if c == "period" else F.col(c)
           for c in STORED_COLUMNS]
    return joined.select(*out, moved.alias("_moved"))


def clashes(corrected: DataFrame, fixes: DataFrame) -> DataFrame:
    """Keys held twice after the correction.  Only right periods can clash, so
    only rows now in a right period are grouped."""
    targets = fix_map(fixes).select(F.col("right_period").alias("period")).distinct()
    scope = corrected.join(targets, "period", "left_semi")
    return scope.groupBy("period", "item_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def correct_periods(history: DataFrame, fixes: DataFrame) -> DataFrame:
    """The whole corrected history; raises KeyClashError, changing nothing, when
    a moved row would collide with a row already there or with another moved row."""
    corrected = apply_fixes(history, fixes)
    clash = clashes(corrected, fixes).limit(1).collect()
    if clash:
        r = clash[0]
        raise KeyClashError(f"period correction would duplicate key ({r['period']}, {r['item_code']!r})")
    return corrected.drop("_moved")
