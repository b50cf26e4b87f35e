"""Features as of earlier instants, features in force on arrival, and restored card numbers. All rows are made up."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from cardlake.operators.card_numbers import changed_numbers, restored_rows, with_restored_numbers
from cardlake.operators.in_force import attach_features_in_force
from cardlake.plans.repair import restore_card_numbers
from cardlake.plans.snapshots import run_state_history
from cardlake.schemas import MESSAGE_SCHEMA, STATE_SNAPSHOT_SCHEMA
from cardlake.sources.folders import ListedFolders
from cardlake.sources.messages import message_stream
from cardlake.sources.raw_table import conform_raw
from cardlake.sources.snapshot_store import SnapshotStore
from cardlake.streaming.attach import attach_topic

DAY = dt.datetime


def _history(spark):
    rows = [(DAY(2024, 1, 5), "food", "CA", 1, 1), (DAY(2024, 3, 31, 23, 59, 59, 999999), "food", "CA", 1, 0), (DAY(2024, 4, 1), None, "CA", 2, 1),
            (None, "food", "CA", 3, 1), (DAY(2024, 11, 1), "food", "CA", 1, 1)]
    return conform_raw(spark.createDataFrame(rows, "ingested_at timestamp_ntz, category string, state string, cc_num long, is_fraud int"))


def test_past_runs_know_only_earlier_rows(spark, tmp_path):
    store = SnapshotStore.state_store(spark, str(tmp_path / "store"))
    result = run_state_history(_history(spark), store, DAY(2024, 10, 15))
    got = sorted((r.quarter_label, r.category or "", r.total_transactions, float(r.avg_velocity_per_card)) for r in result.appended.collect())
    assert got == [("2024-Q2", "food", 2, 2.0), ("2024-Q3", "", 1, 1.5), ("2024-Q3", "food", 2, 1.5), ("2024-Q4", "", 1, 1.5), ("2024-Q4", "food", 2, 1.5)]
    assert run_state_history(_history(spark), store, DAY(2024, 10, 15)).counts == {"written": 0}
    assert store.read().count() == 5
    assert {r.batch_run_ts for r in store.read_latest().collect()} == {DAY(2024, 10, 1)}


def test_unfinished_runs_are_invisible_and_written_again(spark, tmp_path):
    store = SnapshotStore.state_store(spark, str(tmp_path / "store"))
    run_state_history(_history(spark), store, DAY(2024, 10, 15))
    os.unlink(tmp_path / "store" / "run_id=20241001T000000000000" / "_finished" / "2024-Q4")
    assert store.read().count() == 3
    assert {r.batch_run_ts for r in store.read_latest().collect()} == {DAY(2024, 7, 1)}
    assert all("run_id=20240701" in path for path in store.read_latest().inputFiles())
    assert run_state_history(_history(spark), store, DAY(2024, 10, 15)).counts == {"written": 2}
    assert store.read().count() == 5


def test_the_latest_run_may_lie_in_a_base_table(spark, tmp_path):
    base = [("2025-Q1", DAY(2025, 1, 1), "food", None, 1, 0, None, None, "CA"), ("2023-Q1", DAY(2023, 1, 1), "food", None, 1, 0, None, None, "CA")]
    spark.createDataFrame(base, STATE_SNAPSHOT_SCHEMA).write.parquet(str(tmp_path / "base"))
    store = SnapshotStore.state_store(spark, str(tmp_path / "store"), base=(str(tmp_path / "base"),))
    assert [r.quarter_label for r in store.read_latest().collect()] == ["2025-Q1"]
    run_state_history(_history(spark), store, DAY(2025, 4, 1))
    assert {r.quarter_label for r in store.read_latest().collect()} == {"2025-Q2"}
    assert store.read().where("batch_run_ts = '2025-01-01'").count() == 1


SNAPSHOTS = "id long, quarter_label string, batch_run_ts timestamp_ntz, category string, state string, avg_amt decimal(10,4), fraud_rate decimal(6,4), avg_velocity_per_card decimal(8,2)"


def _snapshots(spark):
    runs = [(1, DAY(2024, 1, 1, 12), "food", "CA"), (2, DAY(2024, 1, 1, 12), "food", "CA"), (3, DAY(2024, 1, 1, 18), None, "CA"), (4, DAY(2024, 3, 1), "food", "CA")]
    return spark.createDataFrame([(i, str(i), at, category, state, None, None, None) for i, at, category, state in runs], SNAPSHOTS)


def test_only_the_newest_earlier_run_counts(spark):
    cases = [(DAY(2024, 1, 1, 11, 59), "food", "CA", None), (DAY(2024, 1, 1, 12), "food", "CA", "2"), (DAY(2024, 1, 1, 18), "food", "CA", None),
             (DAY(2024, 2, 9), None, "CA", "3"), (DAY(2024, 2, 9), "", "CA", None), (DAY(2024, 3, 1), "food", "CA", "4"), (DAY(2025, 7, 1), "food", "CA", "4"),
             (DAY(2025, 7, 1), "food", None, None), (None, "food", "CA", None), (DAY(2025, 7, 1), "food", "CA", "4")]
    arrivals = spark.createDataFrame(cases, "broker_ts timestamp_ntz, category string, state string, expected string")
    got = attach_features_in_force(arrivals, _snapshots(spark)).collect()
    assert len(got) == len(cases) and all(r.quarter_label == r.expected for r in got)
    assert attach_features_in_force(arrivals.limit(0), _snapshots(spark)).count() == 0
    assert attach_features_in_force(arrivals, _snapshots(spark).limit(0)).count() == len(cases)


def test_attached_stream_goes_on_after_a_stop(spark, tmp_path):
    output = ListedFolders(spark, str(tmp_path / "out"))

    def run(first, payloads):
        rows = [(0, first + i, DAY(2024, 1, 2), "t", p) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = message_stream(spark, str(tmp_path / "topic"))
        attach_topic(stream, lambda: _snapshots(spark), output, str(tmp_path / "ck")).awaitTermination()
        return sorted((r.msg_offset, r.trans_num) for r in spark.read.parquet(*output.paths(output.parts())).collect())

    good = json.dumps({"trans_num": "a", "trans_date_trans_time": "2024-01-02 03:04:05", "amt": "1", "category": "food", "state": "CA"})
    assert run(0, [good, good, "oops"]) == [(0, "a"), (1, "a")]
    assert run(3, [good]) == [(0, "a"), (1, "a"), (3, "a")]


def test_card_numbers_changed_by_a_float_are_restored(spark):
    odd, shared = 2 ** 60 + 1, 2 ** 61
    texts = spark.createDataFrame([(str(odd),), (f"{odd}.0",), (str(shared),), (str(shared + 1),), ("4111",), ("x",), (None,), (str(2 ** 63 - 1),)], "cc_num string")
    raw = spark.createDataFrame([(1, 2 ** 60), (2, shared), (3, 4111), (4, None), (5, 2 ** 60), (6, odd), (7, 2 ** 59)], "id long, cc_num long")
    changed = changed_numbers(texts)
    assert sorted(map(tuple, restored_rows(raw, changed).collect())) == [(1, 2 ** 60, odd), (5, 2 ** 60, odd)]
    repaired = with_restored_numbers(raw, changed)
    assert dict(map(tuple, repaired.collect())) == {1: odd, 2: shared, 3: 4111, 4: None, 5: odd, 6: odd, 7: 2 ** 59}
    assert restored_rows(repaired, changed).count() == 0


def test_repair_leaves_the_raw_table_in_place(spark, tmp_path):
    long = 2 ** 60 + 1
    raw = conform_raw(spark.createDataFrame([(2 ** 60,), (7,), (None,)], "cc_num long")).withColumn("id", F.monotonically_increasing_id())
    records = spark.createDataFrame([(str(long),), ("7",), (str(long),)], "cc_num string")
    result = restore_card_numbers(raw, records, spark.createDataFrame([], MESSAGE_SCHEMA), str(tmp_path / "repaired"))
    assert [(row.legacy_cc_num, row.cc_num) for row in result.appended.collect()] == [(2 ** 60, long)]
    plan = result.appended._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
