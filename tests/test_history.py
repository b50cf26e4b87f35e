"""Changed copies of transactions, refreshed quarters and whole lookups, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from cardlake.operators.history import lost_corrections
from cardlake.operators.lookup import search_features
from cardlake.plans import reports
from cardlake.plans.snapshots import refresh_outdated_quarters
from cardlake.schemas import RAW_SCHEMA, STATE_SNAPSHOT_SCHEMA, TYPED_FIELDS
from cardlake.sources.snapshot_store import SnapshotStore


def _rows(spark, schema, rows):
    """A frame of ``schema`` whose unnamed columns are NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_lost_corrections(spark):
    sent = [
        (1, "stored", dict(trans_num="new", city="Rome", amt=None)),
        (2, "repeated_in_load", dict(trans_num="new", city="Rome")),
        (3, "repeated_in_load", dict(trans_num="new", city="rome", is_fraud=1)),
        (4, "already_stored", dict(trans_num="old", city="Oslo")),
        (5, "already_stored", dict(trans_num="old", city=None)),
        (6, "stored", dict(trans_num=None, city="Bern")),
    ]
    typed = _rows(spark, TYPED_FIELDS, [row for *_, row in sent]).coalesce(1).withColumn("msg_offset", F.monotonically_increasing_id() + 1)
    status = spark.createDataFrame([(0, offset, status) for offset, status, _ in sent], "partition_id int, msg_offset long, status string")
    raw = _rows(spark, RAW_SCHEMA, [dict(trans_num="old", city="Oslo"), dict(trans_num="old", city="late"), dict(trans_num="x")])
    raw = raw.coalesce(1).withColumn("id", F.monotonically_increasing_id())
    found = lost_corrections(typed.join(status, "msg_offset"), raw).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.kept_in, r.changed_fields) for r in found] == [(3, "load", ["city", "is_fraud"]), (5, "raw_table", ["city"])]


def test_only_outdated_quarters_are_refreshed(spark, tmp_path):
    day = lambda month: dt.datetime(2026, month, 3)
    transaction = lambda month, stored: dict(trans_date_trans_time=day(month), ingested_at=stored, category="c", is_fraud=0)
    raw = _rows(spark, RAW_SCHEMA, [transaction(1, day(2)), transaction(4, day(5)), dict(category="no time")])
    store = SnapshotStore.quarter_store(spark, str(tmp_path / "store"))
    labels = lambda rows: sorted((r.batch_quarter, r.total_transactions) for r in rows.collect())
    assert labels(refresh_outdated_quarters(raw, store, day(6)).appended) == [("2026-Q1", 1), ("2026-Q2", 1)]
    assert refresh_outdated_quarters(raw, store, day(7)).counts == {"quarters": 0, "written": 0}
    grown = raw.union(_rows(spark, RAW_SCHEMA, [transaction(1, day(8))]))
    assert labels(refresh_outdated_quarters(grown, store, day(9)).appended) == [("2026-Q1", 2)]
    assert store.read().count() == 3


def test_search_combines_filter_order_limit_and_envelope(spark):
    run = lambda day, **row: dict(quarter_label="2026-Q1", batch_run_ts=dt.datetime(2026, 1, day), **row)
    rows = [run(1, category="a", state="CA"), run(2, category="b", state="CA"), run(2, category="a", state="CA"), run(3, category="z", state="NY")]
    found = search_features(_rows(spark, STATE_SNAPSHOT_SCHEMA, rows), "2026-Q1", "ca", 2).first()
    assert (found["quarter"], found["count"]) == ("2026-Q1", 2)
    assert [(r.batch_run_ts.day, r.category) for r in found.data] == [(2, "a"), (2, "b")]
    nothing = search_features(_rows(spark, STATE_SNAPSHOT_SCHEMA, rows), "1999-Q1").first()
    assert (nothing["quarter"], nothing["count"], nothing.data) == (None, 0, [])


def test_lost_corrections_are_skipped_duplicates(spark, data_root):
    root = f"{data_root}/sf0.001"
    found = reports.lost_corrections(spark, root)
    assert found.join(reports.ingest_duplicates(spark, root), ["partition_id", "msg_offset"], "left_anti").isEmpty()
