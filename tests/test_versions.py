"""Earlier states of the history and the figures that changed, against loads done one at a time."""

import os

import pytest

from shelfwise.operators import reports
from shelfwise.operators.metrics import METRIC_COLUMNS, weekly_segment_metrics
from shelfwise.plans import versions
from shelfwise.plans.ingest import report_batch
from shelfwise.session import staged
from shelfwise.sources.history_log import HistoryLog
from shelfwise.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def canon(df):
    return sorted(map(str, df.collect()))


def test_states_that_no_later_load_touched_are_read_as_stored(spark, folder, scratch):
    log = HistoryLog(spark, scratch)
    log.seed(read_table(spark, folder, "stock_history"))
    states = log.states()
    assert "Exchange" not in states._jdf.queryExecution().executedPlan().toString()
    assert states.filter("from_version = 0 and to_version is null").count() == read_table(spark, folder, "stock_history").count()


def test_parsed_rows_are_written_only_as_states(spark, folder, monkeypatch):
    written = []
    monkeypatch.setattr(reports, "staged", lambda table, purpose: written.append(purpose) or staged(table, purpose))
    versions.logged_history(spark, folder)
    assert written == ["admission"]


def test_a_stopped_load_is_completed_by_the_next(spark, folder, scratch, monkeypatch):
    batch = report_batch(spark, folder)
    log = HistoryLog(spark, scratch)
    log.seed(read_table(spark, folder, "stock_history"))
    before = canon(log.read())

    def stop(number, content):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(log.commits, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            log.load(batch)
    assert canon(log.read()) == before
    last = log.load(batch)
    after = canon(log.states())
    assert log.load(batch) == last and canon(log.states()) == after
