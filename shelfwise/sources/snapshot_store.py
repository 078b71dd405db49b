"""The stored snapshot history as a Parquet table partitioned by period date.

One folder per calendar day of `period` (period_date=yyyy-MM-dd), and in it one folder for each
time the day was published.  A load writes new folders for the days it touches; then one commit
names the folder that counts for every day, and readers switch to it.  A load that stops before
that leaves the table as it was, and running it again completes it.  Earlier versions stay
readable; their folders are never deleted here.  Parquet has no constraints, so the uniqueness of
(period, item_code) is audited instead of enforced.  Run one writer at a time: the later of two is
refused.

Beside the stored columns each row keeps when its upload arrived, so that a report loaded late
doesn't replace what came after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schema import KEY_COLUMNS, STORED_COLUMNS, STORED_SCHEMA
from shelfwise.session import matching_paths, path_exists
from shelfwise.sources.commits import CommitLog

PARTITION_COLUMN = "period_date"
# When the upload that wrote a row arrived; null for rows from elsewhere.
ARRIVAL = T.StructField("arrival", T.StructType([T.StructField("received_ts", T.TimestampType()), T.StructField("landing_path", T.StringType())]))


def evolve_schema(table: DataFrame, migration_ts: datetime | Column) -> DataFrame:
    """The table with all stored columns in stored order and types.  Columns it
    lacks are added as NULL, except loaded_ts, which becomes the migration time.
    Present columns keep their values; a complete table is returned unchanged."""
    have = set(table.columns)
    ts = migration_ts if isinstance(migration_ts, Column) else F.lit(migration_ts).cast("timestamp")
    out = []
    for f in STORED_SCHEMA.fields:
        if f.name in have:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "loaded_ts":
            out.append(ts.alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return table.select(*out)


def duplicate_keys(table: DataFrame) -> DataFrame:
    """(period, item_code) keys held by more than one row."""
    return table.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


class SnapshotStore:
    """A snapshot history stored at `path`.  A plain Parquet table there is read as it is."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = CommitLog(spark, f"{self.path}/_commits")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def versions(self) -> list[int]:
        """Numbers of all published versions, the oldest first."""
        return self.commits.numbers()

    def _folders(self, version: int | None = None) -> dict[str, str] | None:
        """{day folder: publish folder} of a version, by default the latest; None for a plain table."""
        numbers = self.versions()
        return self.commits.content(numbers[-1] if version is None else version) if numbers else None

    def read(self, days: list | None = None, version: int | None = None, with_arrival: bool = False) -> DataFrame:
        """The stored rows with the stored columns (and `arrival`); with `days`, only the files
        of those calendar days are read."""
        schema = T.StructType([*STORED_SCHEMA.fields, ARRIVAL, T.StructField(PARTITION_COLUMN, T.DateType()), T.StructField("publish", T.StringType())])
        folders = self._folders(version)
        reader = self.spark.read.schema(schema)
        if folders is None:
            table = reader.parquet(self.path)
            table = table if days is None else table.filter(F.to_date("period").isin(days))
        else:
            wanted = None if days is None else {_day_folder(d) for d in days}
            paths = [f"{self.path}/{day}/{publish}" for day, publish in folders.items() if wanted is None or day in wanted]
            table = reader.option("basePath", self.path).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return table.select(*STORED_COLUMNS, *[ARRIVAL.name] * with_arrival)

    def setup(self, migration_ts: datetime) -> DataFrame:
        """Create the table when absent; bring an existing one to the stored columns (one
        rewrite, only when its files lack some).  Returns the table."""
        if not self.exists():
            self.write_all(self.spark.createDataFrame([], STORED_SCHEMA))
        elif self._folders() is None:
            current = self.spark.read.parquet(self.path)
            if set(STORED_COLUMNS) - set(current.columns):
                self.write_all(evolve_schema(current, migration_ts))
        return self.read()

    def _write(self, rows: DataFrame, by_day: bool = False) -> dict[str, str]:
        """Write rows to new folders below their days, and return these.

        Unless they lie `by_day` already, rows are gathered by day first, so that a day has few
        files; adaptive execution keeps large days split."""
        publish = uuid.uuid4().hex
        arrival = F.col(ARRIVAL.name) if ARRIVAL.name in rows.columns else F.lit(None).cast(ARRIVAL.dataType).alias(ARRIVAL.name)
        rows = rows.select(*STORED_COLUMNS, arrival, F.to_date("period").alias(PARTITION_COLUMN))
        rows = rows if by_day else rows.hint("rebalance", PARTITION_COLUMN)
        write = rows.withColumn("publish", F.lit(publish)).write.mode("append").option("compression", "zstd")
        write.partitionBy(PARTITION_COLUMN, "publish").parquet(self.path)
        found = matching_paths(self.spark, f"{self.path}/{PARTITION_COLUMN}=*/publish={publish}")
        return {path.split("/")[-2]: path.split("/")[-1] for path in found}

    def write_all(self, table: DataFrame) -> None:
        """Replace the whole table (a reload)."""
        self._switch({}, self._write(table))

    def publish(self, touched_rows: DataFrame, emptied: Iterable[date] = (), by_day: bool = False) -> None:
        """Replace exactly the days present in `touched_rows`, which must hold every row of those
        days, and remove the `emptied` ones, in one step.  With `by_day` the rows of a day lie in
        few partitions already."""
        known = self._folders()
        if known is None:
            raise ValueError(f"{self.path} is no snapshot store yet; write_all makes it one")
        gone = {_day_folder(d) for d in emptied}
        self._switch({day: folder for day, folder in known.items() if day not in gone}, self._write(touched_rows, by_day))

    def _switch(self, kept: dict[str, str], written: dict[str, str]) -> None:
        self.commits.commit(max(self.versions(), default=-1) + 1, kept | written)


def _day_folder(day: date | None) -> str:
    return f"{PARTITION_COLUMN}={'__HIVE_DEFAULT_PARTITION__' if day is None else day.isoformat()}"
