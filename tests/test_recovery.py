"""Crashed writes, new checkpoints and repeated runs lose and double nothing; malformed text is refused.

All messages and leftovers are made up for these tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardlake.functions.quarters import QuarterError, parse_quarter, quarter_bounds
from cardlake.operators.coerce import parse_date, parse_event_time
from cardlake.functions.numbers import decimal_text
from cardlake.operators.decode import decode_messages
from cardlake.plans.snapshots import run_quarter_backfill, run_quarter_snapshot
from cardlake.schemas import MESSAGE_SCHEMA, RAW_SCHEMA
from cardlake.sources.messages import message_stream
from cardlake.sources.raw_table import Quarantine, RawTable, conform_raw
from cardlake.sources.snapshot_store import SnapshotStore
from cardlake.streaming.ingest import ingest_topic
from tests.test_streaming import _land, _payload

RUN = dt.datetime(2024, 7, 1)


def _ingest(spark, tmp_path, topic, checkpoint):
    raw = RawTable(spark, str(tmp_path / "raw"))
    stream = message_stream(spark, str(tmp_path / topic))
    ingest_topic(stream, raw, Quarantine(spark, str(tmp_path / "q")), str(tmp_path / checkpoint)).awaitTermination()
    return sorted(r.trans_num for r in raw.read_appended().collect())


def test_a_new_checkpoint_or_stream_keeps_stored_rows(spark, tmp_path):
    _land(spark, str(tmp_path / "one"), 0, [_payload("old1", "1"), _payload("old2", "2")])
    _land(spark, str(tmp_path / "two"), 0, [_payload("new1", "3")])
    assert _ingest(spark, tmp_path, "one", "c1") == ["old1", "old2"]
    assert _ingest(spark, tmp_path, "two", "c2") == ["new1", "old1", "old2"]
    assert _ingest(spark, tmp_path, "one", "c3") == ["new1", "old1", "old2"]


def test_leftovers_of_a_crashed_first_write_are_ignored(spark, tmp_path):
    left = tmp_path / "raw" / "load_id=x" / "_temporary" / "0"
    os.makedirs(left)
    (left / "part-0.parquet").write_bytes(b"cut off")
    assert RawTable(spark, str(tmp_path / "raw")).read().count() == 0
    _land(spark, str(tmp_path / "one"), 0, [_payload("a", "1")])
    assert _ingest(spark, tmp_path, "one", "c1") == ["a"]


def _raw(spark):
    rows = [(dt.datetime(2024, month, 2), "food", 1) for month in (1, 2, 5, 8)]
    return conform_raw(spark.createDataFrame(rows, "trans_date_trans_time timestamp_ntz, category string, is_fraud int"))


def test_backfill_after_one_quarter_and_a_crash(spark, tmp_path):
    raw, store = _raw(spark), SnapshotStore.quarter_store(spark, str(tmp_path / "store"))
    left = tmp_path / "store" / "run_id=20240701T000000000000" / ".spark-staging-1" / "batch_quarter=2024-Q1"
    os.makedirs(left)
    (left / "part-0.parquet").write_bytes(b"cut off")
    first = run_quarter_snapshot(raw, store, "2024-Q1", RUN)
    assert first.counts == {"loaded": 4, "in_quarter": 2, "written": 1}
    assert run_quarter_snapshot(raw, store, "2024-Q1", RUN).counts == {"loaded": 4, "in_quarter": 2, "written": 0}
    assert run_quarter_backfill(raw, store, RUN).counts == {"written": 2}
    assert run_quarter_backfill(raw, store, RUN).counts == {"written": 0}
    assert sorted(r.batch_quarter for r in store.read().collect()) == ["2024-Q1", "2024-Q2", "2024-Q3"]


def test_a_half_written_run_is_replaced(spark, tmp_path):
    raw, store = _raw(spark), SnapshotStore.quarter_store(spark, str(tmp_path / "store"))
    run_quarter_backfill(raw, store, RUN)
    os.unlink(tmp_path / "store" / "run_id=20240701T000000000000" / "_finished" / "2024-Q2")
    assert run_quarter_backfill(raw, store, RUN).counts == {"written": 1}
    assert store.read().count() == 3


@pytest.mark.parametrize("value, parsed, amt", [
    ('{"amt":"1"}', True, "1"), (' {"amt" : 1.10 } ', True, "1.10"), ('{"amt":12345678901234567890.5,"zip":07}', False, None),
    ('{"amt":12345678901234567890.5,"zip":7}', True, "12345678901234567890.5"), ('{"trans_num":"a"}}', False, None),
    ('{"trans_num":"a"} x}', False, None), ("{'amt':'1'}", False, None), ('{"amt":"1"},{"amt":"2"}', False, None), ("{}", True, None),
    ("[1]", False, None), ("null", False, None), ("1", False, None), ('"x"', False, None), ("", False, None), (None, False, None),
    ('{"amt":NaN}', False, None), ('{"amt":-Infinity}', False, None), ('{"x":{"amt":2.50,"y":[{"]":3}]},"amt":1.50}', True, "1.50"),
    ('{"amt": 12345678901234567890123.10,"x":[1,{"a":"}"}],"zip":1.0}', True, "12345678901234567890123.10"), ('{"amt":[[[["deep"]]]],"zip":1}', True, '[[[["deep"]]]]'),
    ('{"street":"a \\": 5, b","amt":-2e5}', True, "-2e5"), ('{"amt":true}', True, "true"), ('{"amt":"1"', False, None),
])
def test_payloads_are_one_json_object(spark, value, parsed, amt):
    row = decode_messages(spark.createDataFrame([(0, 0, None, "t", value)], MESSAGE_SCHEMA)).first()
    assert (row.parsed, row.amt) == (parsed, amt)


def test_line_feeds_and_zero_exponents(spark):
    row = spark.range(1).select(
        parse_event_time(F.lit("2024-01-02 03:04:05\n")).alias("time"), parse_event_time(F.lit("1/2/2024 3:04\n")).alias("us"),
        parse_date(F.lit("2024-01-02\n")).alias("date"), decimal_text(F.lit("0e50")).try_cast("decimal(38,2)").alias("zero"),
    ).first()
    assert (row.time, row.us, row.date, row.zero) == (None, None, None, 0)
    with pytest.raises(QuarterError):
        parse_quarter("2024-Q1\n")
    with pytest.raises(Exception, match="malformed quarter label"):
        spark.createDataFrame([("2024-Q1\n",)], "q string").select(quarter_bounds("q")).collect()


def test_quarter_job_reads_its_quarter_only(spark, tmp_path, monkeypatch, capsys):
    conform_raw(_raw(spark)).write.parquet(str(tmp_path / "table"))
    plans = []
    monkeypatch.setattr(SnapshotStore, "append", lambda self, rows, *a, **k: plans.append(rows) or self.spark.createDataFrame([], self.schema))
    store = SnapshotStore.quarter_store(spark, str(tmp_path / "store"))
    run_quarter_snapshot(spark.read.schema(RAW_SCHEMA).parquet(str(tmp_path / "table")), store, "2024-Q1", RUN)
    plans[0].explain("formatted")
    assert "GreaterThanOrEqual(trans_date_trans_time,2024-01-01" in capsys.readouterr().out
