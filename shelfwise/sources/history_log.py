"""Every state that the stored history has had.

Each upload makes one version.  A state of a key is a row with the version that wrote it; it holds
until the next state of the same key, so any version can be read back.  States are only ever added:
a load writes the new ones to a folder of its own, and one commit makes them count.  A load that
stops before that changes nothing, and running it again adds what is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.merge import new_ids
from shelfwise.operators.reports import ReportBatch
from shelfwise.schema import KEY_COLUMNS, STORED_COLUMNS, STORED_SCHEMA
from shelfwise.session import remove_work_dir, staged
from shelfwise.sources.commits import CommitLog
from shelfwise.sources.snapshot_store import duplicate_keys

# `to_version` is the version of the same load that replaced a state; `load_version` the load's last.
STATE_SCHEMA = T.StructType([*[T.StructField(c, T.LongType()) for c in ("from_version", "to_version", "load_version", "upload_id")], *STORED_SCHEMA.fields])


class HistoryLog:
    """The states stored at `path`.  Uploads must come in arrival order, in batches of any size."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.commits = CommitLog(spark, f"{self.path}/_commits")

    def _latest(self) -> dict:
        numbers = self.commits.numbers()
        return self.commits.content(numbers[-1]) if numbers else {"loads": [], "version": -1}

    def _add(self, states: DataFrame, version: int) -> None:
        """Write states and make them count, up to `version`."""
        latest, load = self._latest(), uuid.uuid4().hex
        states = states.withColumn("load_version", F.lit(version).cast("bigint")).select(*STATE_SCHEMA.names)
        states.write.mode("error").option("compression", "zstd").parquet(f"{self.path}/{load}")
        self.commits.commit(len(latest["loads"]), {"loads": [*latest["loads"], load], "version": version})

    def _written(self) -> DataFrame:
        folders = [f"{self.path}/{load}" for load in self._latest()["loads"]]
        return self.spark.read.schema(STATE_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], STATE_SCHEMA)

    def latest_version(self) -> int:
        return self._latest()["version"]

    def seed(self, history: DataFrame) -> None:
        """Start from an existing history, as version 0."""
        nothing = F.lit(None).cast("bigint")
        states = history.withColumns({"from_version": F.lit(0).cast("bigint"), "to_version": nothing, "upload_id": nothing})
        if not duplicate_keys(history).isEmpty():
            # Only one row of a repeated key can hold.
            states = states.withColumn("to_version", F.lead("from_version").over(Window.partitionBy(*KEY_COLUMNS).orderBy("from_version")))
        self._add(states, 0)

    def load(self, reports: ReportBatch) -> int:
        """Apply the admitted uploads that the log lacks, one version each, and return the last version.

        Each upload writes the last row of every key it carries, with the time it arrived as load
        time.  A key keeps its id through all states."""
        written, last = self._written(), self.latest_version()
        known = written.select("upload_id").distinct()
        admitted = reports.admission.filter("status = 'loaded'").select("upload_id", "received_ts", "landing_path")
        # One row for each upload.
        arrival = Window.orderBy("received_ts", "landing_path")
        versions = admitted.join(known, "upload_id", "left_anti").select("upload_id", (F.row_number().over(arrival) + last).cast("bigint").alias("from_version"))
        versions, versions_folder = staged(versions, "versions")
        newest = versions.agg(F.max("from_version")).first()[0]
        if newest is not None:
            rows = reports.typed.join(versions, "upload_id")
            # Periods are as few as the calendar's weeks.
            periods = [r[0] for r in rows.select("period").distinct().collect()]
            earlier = written.filter(F.col("period").isin(periods)).groupBy(*KEY_COLUMNS).agg(F.min("id").alias("_id"))
            fresh = new_ids(*reports.id_bounds(), written.agg(F.max("id")).scalar())
            # One shuffle by key serves the choice of rows, their ends and their ids.
            in_order = Window.partitionBy(*KEY_COLUMNS).orderBy("from_version", "row_num")
            states = rows.withColumns({"_fresh": fresh, "to_version": F.lead("from_version").over(in_order)})
            states = states.filter("to_version is null or to_version > from_version").withColumn("_fresh", F.first("_fresh").over(in_order))
            states = states.join(earlier, KEY_COLUMNS, "left").withColumns({"id": F.coalesce("_id", "_fresh"), "source_file": F.col("file_name"), "loaded_ts": F.col("received_ts")})
            self._add(states, newest)
        remove_work_dir(self.spark, versions_folder)
        return newest or last

    def states(self) -> DataFrame:
        """All states with `to_version`, the version that replaced them (null: none so far).

        Only states of periods that a later load has touched are shuffled to find their ends."""
        written = self._written()
        loads = written.groupBy("period").agg(F.min("load_version").alias("first"), F.max("load_version").alias("last"))
        # Periods are as few as the calendar's weeks.
        reloaded = loads.filter("first < last").select("period", "last").collect()
        if reloaded:
            last_load = F.try_element_at(F.create_map(*[F.lit(x) for r in reloaded for x in r]), F.col("period"))
            exposed = F.coalesce(F.col("to_version").isNull() & (F.col("load_version") < last_load), F.lit(False))
            following = Window.partitionBy(*KEY_COLUMNS).orderBy("from_version", F.asc_nulls_last("to_version"))
            ends = written.select(*KEY_COLUMNS, "from_version", "to_version", F.lead("from_version").over(following).alias("_end"))
            ends = ends.filter("to_version is null and _end is not null").select(*KEY_COLUMNS, "from_version", "_end")
            replaced = written.filter(exposed).join(ends, [*KEY_COLUMNS, "from_version"], "left").withColumn("to_version", F.col("_end"))
            written = written.filter(~exposed).unionByName(replaced.drop("_end"))
        return written.select("from_version", "to_version", "upload_id", *STORED_COLUMNS)

    def read(self, version: int | None = None) -> DataFrame:
        """The history as it was at a version, by default the latest."""
        states = self.states()
        if version is None:
            return states.filter("to_version is null").select(*STORED_COLUMNS)
        held = (F.col("from_version") <= version) & (F.col("to_version").isNull() | (F.col("to_version") > version))
        return states.filter(held).select(*STORED_COLUMNS)
