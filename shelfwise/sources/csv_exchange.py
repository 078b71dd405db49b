"""Lossless CSV exchange of snapshot tables.

Spark's CSV defaults lose information: the writer trims values, and an empty
string reads back as NULL.  The options below keep leading and trailing spaces,
quote RFC-4180 style (a quote inside a value is doubled), write NULL as the
marker \\N and an empty string as "", accept line breaks inside quoted values,
and write timestamps with microseconds.  Reading takes the table's own schema,
so decimals come back exact.  A file with line breaks inside values can only be read by one
task, so large tables are written to many files.  Text that starts with a backslash gets another one in
front, so none is taken for the marker; reading removes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
# Rows of one file at most.
FILE_ROWS = 50_000
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _each_text(df: DataFrame, change: Callable[[Column], Column], but: list[str]) -> DataFrame:
    texts = [c for c, kind in df.dtypes if kind == "string" and c not in but]
    return df.withColumns({c: change(F.col(c)) for c in texts})


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    escaped = _each_text(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c), partition_by or [])
    w = escaped.write.mode("error").option("maxRecordsPerFile", FILE_ROWS)
    for k, v in _COMMON.items():
        w = w.option(k, v)
    w = w.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    r = spark.read.schema(schema)
    for k, v in _COMMON.items():
        r = r.option(k, v)
    rows = r.option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    return _each_text(rows, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c), [])
