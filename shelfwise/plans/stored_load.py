"""Loading a batch of reports into the snapshot store.

The parsed rows are staged once; their few distinct days select the stored files that take
part, so untouched days are neither read nor rewritten.  The reply to every upload and the
rows set aside are written beside the load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import merge as MG
from shelfwise.operators import rows as R
from shelfwise.operators.reports import ReportBatch
from shelfwise.session import at_once
from shelfwise.sources.snapshot_store import SnapshotStore

# Rows of a day that one task merges and writes to one file.
PART_ROWS = 50_000


def load_batch(store: SnapshotStore, reports: ReportBatch, load_ts: datetime) -> list:
    """Upsert one batch into the store and return the days that were rewritten."""
    reports.parse_once()
    new = R.as_snapshot_rows(reports.typed, load_ts)
    rows = F.count(F.lit(1))
    new_days, old_days = at_once(store.spark, lambda: _days(new, rows), lambda: _days(store.read(), rows, F.max("id")))
    if new_days:
        base = max((top for _, top in old_days.values() if top is not None), default=None)
        largest = max(n + old_days.get(day, (0,))[0] for day, (n,) in new_days.items())
        old = store.read(list(new_days), with_arrival=True)
        merged = MG.merge_reports(old, new, *reports.id_bounds(), base_id=F.lit(base), parts=-(-largest // PART_ROWS))
        store.publish(merged, by_day=True)
    return list(new_days)


def _days(rows: DataFrame, *figures: Column) -> dict:
    """{day: figures} of the days that rows belong to."""
    return {day: found for day, *found in rows.groupBy(F.to_date("period")).agg(*figures).collect()}


def reload_store(store: SnapshotStore, reports: ReportBatch, load_ts: datetime) -> None:
    """Replace the whole store by the rows of the batch."""
    reports.parse_once()
    new = R.as_snapshot_rows(reports.winners, load_ts)
    store.write_all(new.withColumn("id", MG.new_ids(*reports.id_bounds(), F.lit(0))))


def write_outcome(reports: ReportBatch, folder: str) -> None:
    """`<folder>/replies`, one row per upload, and `<folder>/quarantine`, the data rows of
    loaded uploads that have no valid key."""
    reports.summary().write.mode("error").parquet(f"{folder}/replies")
    R.quarantine(reports.parsed).write.mode("error").parquet(f"{folder}/quarantine")


def seeded_store(history: DataFrame, path: str) -> SnapshotStore:
    """A new store at `path` that holds `history`."""
    store = SnapshotStore(history.sparkSession, path)
    store.write_all(history)
    return store
