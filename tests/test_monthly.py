"""The monthly path from a folder of drops to features, also when it stops between two steps. All drops are made up."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from cardlake.operators.checks import DataCheckError
from cardlake.plans import monthly
from cardlake.sources.folders import ListedFolders
from cardlake.sources.raw_table import Quarantine, RawTable
from cardlake.sources.snapshot_store import SnapshotStore

RUN = dt.datetime(2026, 10, 15)
HEADER = "trans_num,trans_date_trans_time,amt,category,state,cc_num\n"


def _arguments(spark, tmp_path):
    return (spark, str(tmp_path / "drops"), ListedFolders(spark, str(tmp_path / "topic")), RawTable(spark, str(tmp_path / "raw")),
            Quarantine(spark, str(tmp_path / "q")), SnapshotStore.state_store(spark, str(tmp_path / "store")), RUN, RUN)


@pytest.fixture
def drops(tmp_path):
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "b.csv").write_text(HEADER + "k1,2026-01-02 03:04:05,9.00,food,CA,1\n,2026-01-02 03:04:05,3.00,food,CA,2\n")
    (tmp_path / "drops" / "a.csv").write_text("amt,trans_num,trans_date_trans_time,category,state,cc_num\n1.00,k1,2026-01-02 03:04:05,food,CA,1\nbad,k2,,food,CA,1\n")


@pytest.mark.parametrize("stops_at", [None, "load_messages", "run_state_snapshot"])
def test_drops_become_features(spark, tmp_path, drops, monkeypatch, stops_at):
    arguments = _arguments(spark, tmp_path)
    if stops_at:
        with monkeypatch.context() as patch:
            patch.setattr(monthly, stops_at, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                monthly.run_drop_folder(*arguments)
    result = monthly.run_drop_folder(*arguments)
    row, = result.appended.collect()
    assert (row.category, row.state.strip(), float(row.avg_amt), row.total_transactions) == ("food", "CA", 2.0, 2)
    assert row.batch_run_ts == RUN and row.quarter_label
    assert [json.loads(r.value)["trans_num"] for r in arguments[4].read().collect()] == ["k2"]
    expected = {None: (4, 4, 1, 2), "load_messages": (0, 4, 1, 2), "run_state_snapshot": (0, 0, 0, 0)}[stops_at]
    assert tuple(result.counts[name] for name in ("published", "consumed", "rejected", "stored")) == expected
    assert result.counts["written"] == 1
    again = monthly.run_drop_folder(*arguments)
    assert again.appended.collect() == [row] and arguments[3].read().count() == 2


def test_missing_folder_and_empty_table_fail(spark, tmp_path):
    with pytest.raises(AnalysisException):
        monthly.run_drop_folder(*_arguments(spark, tmp_path))
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "a.csv").write_text(HEADER)
    with pytest.raises(DataCheckError):
        monthly.run_drop_folder(*_arguments(spark, tmp_path))
