"""Hand-built inputs for boundaries, dirty values, replays and job failure modes.

All rows are invented for these tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.functions.quarters import QuarterError, parse_quarter
from cardlake.operators import checks, features, lookup
from cardlake.operators.checks import DataCheckError
from cardlake.operators.coerce import coerce
from cardlake.operators.validate import type_messages
from cardlake.plans.ingest import load_messages
from cardlake.plans.snapshots import run_quarter_snapshot, run_state_snapshot
from cardlake.schemas import FIELDS, MESSAGE_SCHEMA, RAW_SCHEMA, STATE_SNAPSHOT_SCHEMA, TEXT_FIELDS
from cardlake.sources.raw_table import Quarantine, RawTable
from cardlake.sources.snapshot_store import SnapshotStore

T = dt.datetime


def raw_rows(spark, rows):
    cols = ["trans_num", "trans_date_trans_time", "cc_num", "category", "state", "amt", "city_pop", "is_fraud"]
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(f.name) for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.fixture()
def boundary_raw(spark):
    return raw_rows(spark, [
        ("t1", T(2024, 1, 1), 111, "grocery", "CA", Decimal("10.00"), 1000, 0),
        ("t2", T(2024, 2, 29, 12), 111, "grocery", "CA", Decimal("20.01"), 1000, 1),
        ("t3", T(2024, 3, 31, 23, 59, 59), 222, "grocery", "CA", None, 2001, None),
        ("t4", T(2024, 3, 31, 23, 59, 59, 500000), 222, "travel", "NY", Decimal("100.00"), 500, 0),
        ("t5", T(2024, 4, 1), None, "travel", "NY", Decimal("300.00"), 500, 1),
        ("t6", T(2023, 12, 31, 23, 59, 59), None, "travel", None, Decimal("5.00"), None, None),
        ("t7", None, 111, None, "CA", Decimal("7.50"), 10, 0),
        ("t8", T(2024, 2, 1), None, "grocery", "NY", Decimal("1.00"), 3, 0),
    ])


def test_state_features_boundaries(boundary_raw):
    got = {(r.category, r.state): r for r in features.category_state_features(boundary_raw).collect()}
    assert got[("grocery", "CA")][2:] == (3, Decimal("15.0050"), 1, Decimal("0.5000"))
    assert got[("grocery", "NY")][2:] == (1, Decimal("1.0000"), 0, Decimal("0.0000"))
    assert got[("travel", "NY")][2:] == (2, Decimal("200.0000"), 1, Decimal("0.5000"))
    assert got[("travel", None)][2:] == (1, Decimal("5.0000"), None, None)
    assert got[(None, "CA")][2:] == (1, Decimal("7.5000"), 0, Decimal("0.0000"))
    assert features.avg_card_velocity(boundary_raw).first()[0] == Decimal("2.67")


def test_quarter_features_half_open(boundary_raw):
    got = {r.category: r for r in features.category_quarter_features(boundary_raw, "2024-Q1").collect()}
    assert got["grocery"][1:] == (Decimal("10.3367"), 4, 1, Decimal("0.250000"), Decimal("1001.00"))
    assert got["travel"][1:] == (Decimal("100.0000"), 1, 0, Decimal("0.000000"), Decimal("500.00"))


def test_empty_inputs_give_no_rows(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert features.category_state_features(empty).count() == 0
    assert features.avg_card_velocity(empty).count() == 0
    assert features.approx_card_velocity(empty).count() == 0
    assert checks.check_not_empty(empty).first().asDict() == {"row_count": 0, "passed": False}


def test_mean_amount_overflow_fails(spark):
    big = raw_rows(spark, [("a", T(2024, 1, 1), 1, "c", "CA", Decimal("1000000.00"), 1, 0)])
    with pytest.raises(Exception):
        features.category_state_features(big).collect()


def test_quarter_labels():
    assert parse_quarter("2024-Q1") == (T(2024, 1, 1), T(2024, 4, 1))
    assert parse_quarter("2024-Q4") == (T(2024, 10, 1), T(2025, 1, 1))
    for bad in ("2024-Q5", "2024Q1", "24-Q1", "", None):
        with pytest.raises(QuarterError):
            parse_quarter(bad)


def _message_rows(spark, payloads):
    rows = [(0, i, T(2024, 1, 1, 0, 0, i), "t", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _valid(**changes):
    base = {
        "trans_date_trans_time": "2024-01-02 03:04:05", "cc_num": "4111111111111111", "merchant": "m",
        "category": "c", "amt": "10.00", "first": "f", "last": "l", "gender": "F", "street": "s",
        "city": "x", "state": "CA", "zip": "00501", "lat": "1.5", "long": "2.5", "city_pop": "10",
        "job": "j", "dob": "2000-01-01", "trans_num": "k", "unix_time": "1700000000",
        "merch_lat": "1.0", "merch_long": "2.0", "is_fraud": "0",
    }
    for k, v in changes.items():
        if v is None:
            base.pop(k)
        else:
            base[k] = v
    return json.dumps(base)


DIRTY_CASES = [
    ({"cc_num": "3.56637E+15"}, "cc_num", 3566370000000000, []),
    ({"cc_num": "9007199254740993"}, "cc_num", 9007199254740993, []),
    ({"unix_time": "12.9"}, "unix_time", 12, []),
    ({"unix_time": "-12.9"}, "unix_time", -12, []),
    ({"cc_num": ""}, "cc_num", None, []),
    ({"cc_num": "nan"}, "cc_num", None, []),
    ({"cc_num": "1d"}, "cc_num", None, []),
    ({"cc_num": "inf"}, "cc_num", None, ["cc_num"]),
    ({"cc_num": "1e19"}, "cc_num", None, ["cc_num"]),
    ({"amt": "1.005"}, "amt", Decimal("1.01"), []),
    ({"amt": "99999999.995"}, "amt", None, ["amt"]),
    ({"amt": ""}, "amt", None, ["amt"]),
    ({"amt": None}, "amt", None, []),
    ({"amt": "12,50"}, "amt", None, ["amt"]),
    ({"amt": " 7.25 "}, "amt", Decimal("7.25"), []),
    ({"is_fraud": "1.0"}, "is_fraud", None, ["is_fraud"]),
    ({"is_fraud": "true"}, "is_fraud", None, ["is_fraud"]),
    ({"dob": "2019-02-30"}, "dob", None, ["dob"]),
    ({"state": "CAL"}, "state", None, ["state"]),
    ({"state": "N "}, "state", "N ", []),
    ({"state": "N"}, "state", "N ", []),
    ({"gender": " "}, "gender", " ", []),
    ({"zip": "00501"}, "zip", "00501", []),
    ({"trans_date_trans_time": None}, "trans_date_trans_time", None, []),
    ({"trans_date_trans_time": "9/15/2026 6:18"}, "trans_date_trans_time", T(2026, 9, 15, 6, 18), []),
    ({"trans_date_trans_time": "2026-13-01 10:00:00"}, "trans_date_trans_time", None, ["trans_date_trans_time"]),
    ({"trans_date_trans_time": "2026-01-01 10:00:00.123456"}, "trans_date_trans_time", T(2026, 1, 1, 10, 0, 0, 123456), []),
    ({"lat": "1.0000005"}, "lat", 1.000001, []),
    ({"lat": "1000"}, "lat", None, ["lat"]),
]


def test_dirty_values_profile_a(spark):
    payloads = [_valid(**changes) for changes, _, _, _ in DIRTY_CASES]
    rows = {r.msg_offset: r for r in type_messages(_message_rows(spark, payloads)).collect()}
    for i, (changes, field, expected, refused) in enumerate(DIRTY_CASES):
        assert rows[i][field] == expected, changes
        assert rows[i]["reasons"] == refused, changes


def test_profile_b_differences(spark):
    payloads = [_valid(amt="99999999.995"), _valid(state="CAL"), _valid(trans_date_trans_time=None),
                _valid(lat="1000.1234567")]
    rows = sorted(type_messages(_message_rows(spark, payloads), "B").collect(), key=lambda r: r.msg_offset)
    assert rows[0]["amt"] == Decimal("100000000.00") and rows[0]["reasons"] == []
    assert rows[1]["state"] == "CAL" and rows[1]["reasons"] == []
    assert rows[2]["reasons"] == ["trans_date_trans_time"]
    assert rows[3]["lat"] == 1000.1234567 and rows[3]["reasons"] == []


def test_bad_payloads_are_quarantined(spark):
    msgs = _message_rows(spark, ["oops", "[1]", "null", None, "{}", '{"a": 1} tail', _valid(extra="x")])
    rows = sorted(type_messages(msgs).collect(), key=lambda r: r.msg_offset)
    assert [r.reasons for r in rows] == [["payload"]] * 4 + [[]] + [["payload"]] + [[]]


def test_load_dedup_and_replay(spark, tmp_path):
    raw = RawTable(spark, str(tmp_path / "raw"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    batch1 = _message_rows(spark, [
        _valid(trans_num="a", amt="1"), _valid(trans_num="a", amt="2"), _valid(trans_num="b", amt="bad"),
        _valid(trans_num="b", amt="3"), _valid(trans_num=None, amt="4"), _valid(trans_num=None, amt="4"),
    ])
    first = load_messages(batch1, raw, quarantine, "load-1")
    stored = sorted(((r.trans_num, r.amt) for r in first.appended.collect()), key=repr)
    assert stored == sorted([("a", Decimal("1.00")), ("b", Decimal("3.00")), (None, Decimal("4.00")), (None, Decimal("4.00"))], key=repr)
    assert first.counts == {"consumed": 6, "rejected": 1, "already_stored": 0, "repeated_in_load": 1, "stored": 4}
    again = load_messages(batch1, raw, quarantine, "load-1")
    assert again.appended.count() == 4 and raw.read().count() == 4
    batch2 = _message_rows(spark, [
        _valid(trans_num="a", amt="9", trans_date_trans_time="2019-05-05 00:00:00"), _valid(trans_num="c", amt="5"),
        _valid(trans_num="", amt="6"), _valid(trans_num="", amt="7"),
    ])
    second = load_messages(batch2, raw, quarantine, "load-2")
    assert sorted((r.trans_num, r.amt) for r in second.appended.collect()) == [("", Decimal("6.00")), ("c", Decimal("5.00"))]
    assert raw.read().count() == 6
    assert quarantine.read().count() == 1


def _lines(spark, files):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _store_rows(spark, run_ts, label):
    rows = [(label, run_ts, c, Decimal("1.0000"), 1, 0, Decimal("0.0000"), Decimal("1.00"), s)
            for c, s in [("grocery", "CA"), ("grocery", "NY"), ("travel", "NY"), ("travel", None), (None, "CA")]]
    return spark.createDataFrame(rows, STATE_SNAPSHOT_SCHEMA)


def test_snapshot_history_and_lookups(spark, tmp_path):
    store = SnapshotStore.state_store(spark, str(tmp_path / "store"))
    runs = [(T(2024, 1, 1), "2024-Q1"), (T(2024, 4, 1), "2024-Q2"), (T(2024, 4, 1, 0, 5), "2024-Q2")]
    for ts, label in runs:
        assert store.append(_store_rows(spark, ts, label), ts).count() == 5
    assert store.append(_store_rows(spark, runs[0][0], runs[0][1]), runs[0][0]).count() == 0
    df = store.read()
    assert df.count() == 15
    assert lookup.filter_features(df, "2024-Q2", "ca").count() == 4
    assert lookup.filter_features(df, "", None).count() == 15
    top = lookup.recent_features(df, 2).collect()
    assert [(r.row_no, r.category, r.state) for r in top] == [(1, "grocery", "CA"), (2, "grocery", "NY")]
    assert lookup.recent_features(df, 0).count() == 0
    for bad in (-1, 5001):
        with pytest.raises(ValueError):
            lookup.recent_features(df, bad)
    latest = lookup.latest_features(df).collect()
    assert len(latest) == 5 and {r.quarter_label for r in latest} == {"2024-Q2"}
    assert lookup.latest_features(spark.createDataFrame([], STATE_SNAPSHOT_SCHEMA)).count() == 0
    ordered = [(r.category, r.state) for r in lookup.sort_features(lookup.latest_features(df)).collect()]
    assert ordered == [("grocery", "CA"), ("grocery", "NY"), ("travel", "NY"), ("travel", None), (None, "CA")]
    assert checks.check_fresh(df, T(2024, 4, 2, 0, 5)).first().asDict() == {"row_count": 5, "passed": True}
    assert checks.check_fresh(df, T(2024, 4, 2, 0, 5, 1)).first().asDict() == {"row_count": 0, "passed": False}


def test_state_job_checks_and_reruns(spark, tmp_path, boundary_raw):
    store = SnapshotStore.state_store(spark, str(tmp_path / "a"))
    with pytest.raises(DataCheckError):
        run_state_snapshot(spark.createDataFrame([], RAW_SCHEMA), store, T(2024, 5, 1), now=T(2024, 5, 1))
    assert store.read().count() == 0
    first = run_state_snapshot(boundary_raw, store, T(2024, 5, 1), now=T(2024, 5, 1, 0, 10))
    assert first.appended.count() == 5 and first.counts == {"loaded": 8, "written": 5}
    assert {r.quarter_label for r in first.appended.collect()} == {"2024-Q2"}
    assert run_state_snapshot(boundary_raw, store, T(2024, 5, 1), now=T(2024, 5, 1)).appended.count() == 0
    with pytest.raises(DataCheckError):
        run_state_snapshot(boundary_raw, store, T(2024, 6, 1), now=T(2024, 9, 1))
    assert store.read().count() == 10


def test_quarter_job(spark, tmp_path, boundary_raw):
    store = SnapshotStore.quarter_store(spark, str(tmp_path / "b"))
    with pytest.raises(QuarterError):
        run_quarter_snapshot(boundary_raw, store, "2024-Q9", T(2024, 5, 1))
    result = run_quarter_snapshot(boundary_raw, store, "2024-Q1", T(2024, 5, 1))
    assert result.counts == {"loaded": 8, "in_quarter": 5, "written": 2}
    assert run_quarter_snapshot(boundary_raw, store, "2024-Q1", T(2024, 5, 1)).appended.count() == 0
    assert run_quarter_snapshot(boundary_raw, store, "2023-Q1", T(2024, 5, 1)).appended.count() == 0
    assert store.read().count() == 2


def test_coerce_keeps_null_text(spark):
    df = spark.createDataFrame([tuple([None] * len(FIELDS))], TEXT_FIELDS).withColumns(
        {"partition_id": F.lit(0), "msg_offset": F.lit(0).cast("long")})
    row = coerce(df).first()
    assert row["rejected_fields"] == [] and all(row[f] is None for f in FIELDS)
    assert coerce(df, "B").first()["rejected_fields"] == ["trans_date_trans_time"]


def test_quarter_bounds_column_fails_on_malformed_labels(spark):
    from cardlake.functions.quarters import quarter_bounds

    good = spark.createDataFrame([("2024-Q4",)], "q string").select(quarter_bounds("q").alias("b")).first().b
    assert (good.quarter_start, good.next_quarter_start) == (T(2024, 10, 1), T(2025, 1, 1))
    bad = spark.createDataFrame([("2024-Q5",)], "q string").select(quarter_bounds("q").alias("b"))
    with pytest.raises(Exception, match="malformed quarter label"):
        bad.collect()
