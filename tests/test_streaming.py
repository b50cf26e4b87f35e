"""Resumable stream ingest: restart, replay and late duplicates.

Messages are invented for these tests and land as Parquet files in a folder.
"""

import csv
import datetime as dt
import json

from pyspark.sql import functions as F

from cardlake.schemas import MESSAGE_SCHEMA
from cardlake.sources.messages import message_stream
from cardlake.sources.raw_table import Quarantine, RawTable
from cardlake.streaming.ingest import drop_file_stream, ingest_drop_folder, ingest_topic


def _payload(key, amt, when="2024-01-02 03:04:05"):
    return json.dumps({"trans_num": key, "amt": amt, "trans_date_trans_time": when, "state": "CA"})


def _land(spark, folder, start, payloads):
    rows = [(0, start + i, dt.datetime(2024, 1, 1, 0, 0, start + i), "t", p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, tmp_path, name="topic"):
    raw = RawTable(spark, str(tmp_path / "raw"))
    q = ingest_topic(message_stream(spark, str(tmp_path / "topic")), raw, Quarantine(spark, str(tmp_path / "q")),
                     str(tmp_path / "checkpoint"), name=name, reports=str(tmp_path / "reports"))
    q.awaitTermination()
    return raw


def test_topic_stream_restart_and_late_duplicates(spark, tmp_path):
    topic = str(tmp_path / "topic")
    _land(spark, topic, 0, [_payload("a", "1"), _payload("a", "2"), _payload("b", "x"), _payload(None, "4"), "oops"])
    raw = _run(spark, tmp_path)
    first = sorted((r.trans_num, str(r.amt)) for r in raw.read_appended().collect() if r.trans_num)
    assert first == [("a", "1.00")]
    assert raw.read_appended().count() == 2
    # Restart with nothing new: no rows added.
    raw = _run(spark, tmp_path)
    assert raw.read_appended().count() == 2
    # A years-late re-delivery of a stored key and a new key.
    _land(spark, topic, 10, [_payload("a", "9", "2019-01-01 00:00:00"), _payload("c", "5"), _payload("b", "3")])
    raw = _run(spark, tmp_path)
    rows = sorted((r.trans_num, str(r.amt)) for r in raw.read_appended().collect() if r.trans_num)
    assert rows == [("a", "1.00"), ("b", "3.00"), ("c", "5.00")]
    quarantined = spark.read.parquet(str(tmp_path / "q"))
    assert quarantined.count() == 2
    counts = spark.read.parquet(str(tmp_path / "reports")).agg(F.sum("consumed"), F.sum("stored")).first()
    assert tuple(counts) == (8, 4)


def test_replayed_batch_adds_nothing(spark, tmp_path):
    from cardlake.plans.ingest import load_messages

    topic = str(tmp_path / "topic")
    _land(spark, topic, 0, [_payload("a", "1"), _payload(None, "2")])
    raw = RawTable(spark, str(tmp_path / "raw"))
    q = Quarantine(spark, str(tmp_path / "q"))
    batch = spark.read.parquet(topic)
    load_messages(batch, raw, q, "topic-b000000000000")
    load_messages(batch, raw, q, "topic-b000000000000")
    assert raw.read().count() == 2


def test_drop_folder_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "m1.csv").write_text("trans_num,amt\nk1,1.00\nk2,\"2.00\"\n")
    raw = RawTable(spark, str(tmp_path / "raw"))
    args = (raw, Quarantine(spark, str(tmp_path / "q")), str(tmp_path / "ck"))
    ingest_drop_folder(drop_file_stream(spark, str(landing)), *args).awaitTermination()
    assert sorted(r.trans_num for r in raw.read_appended().collect()) == ["k1", "k2"]
    (landing / "m2.csv").write_text("amt,trans_num\n3.00,k1\n4.00,k3\n")
    ingest_drop_folder(drop_file_stream(spark, str(landing)), *args).awaitTermination()
    assert sorted(r.trans_num for r in raw.read_appended().collect()) == ["k1", "k2", "k3"]
    ingest_drop_folder(drop_file_stream(spark, str(landing)), *args).awaitTermination()
    assert raw.read_appended().count() == 3
