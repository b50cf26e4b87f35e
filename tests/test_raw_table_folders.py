"""The raw table's folders: merging, settled keys, half-written loads, and the quarantine's second try.

All rows are made up for these tests.
"""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.plans import ingest
from cardlake.plans.ingest import load_messages, replay_quarantine
from cardlake.schemas import FIELDS
from cardlake.sources import raw_table
from cardlake.sources.raw_table import Quarantine, RawTable, conform_raw, key_bucket
from tests.test_edge_cases import _message_rows, _valid

AT = dt.datetime(2024, 5, 6, 7, 8, 9)


def _rows(spark, keys, month=1):
    rows = [(key, dt.datetime(2024, month, 2), Decimal("1.50")) for key in keys]
    return conform_raw(spark.createDataFrame(rows, "trans_num string, trans_date_trans_time timestamp_ntz, amt decimal(12,2)"))


def _content(table):
    return sorted(map(repr, table.read().collect()))


def _files(table):
    return sum(name.endswith(".parquet") for path in table.folders.paths(table.folders.parts()) for _, _, names in os.walk(path) for name in names)


def test_many_loads_become_few_files(spark, tmp_path):
    table = RawTable(spark, str(tmp_path / "raw"))
    for i in range(12):
        table.append(_rows(spark, [f"k{i}", "same", None, None], month=1 + i % 3), f"load-{i}", AT + dt.timedelta(days=i))
    before, earlier_reader = _content(table), table.read()
    assert table.compact() == 12
    rows = [part for part in table.folders.parts() if part.kind == "rows"]
    assert len(rows) == 1 and _content(table) == before
    assert earlier_reader.count() == 48  # started before the merge
    assert len(table.folders.unused()) == 12
    newest = table.folders.newest()
    assert table.compact() == 0 and table.folders.newest() == newest
    assert table.append(_rows(spark, ["other"]), "load-3", AT).count() == 4  # a merged load is final
    assert _content(table) == before
    table.append(_rows(spark, ["late"]), "load-12", AT)
    assert table.compact() == 2 and table.read().count() == 49


def test_a_stopped_merge_or_load_does_not_show(spark, tmp_path, monkeypatch):
    table = RawTable(spark, str(tmp_path / "raw"))
    table.append(_rows(spark, ["a"]), "one", AT)
    table.append(_rows(spark, ["b"]), "two", AT)
    before = _content(table)

    def stop(parts):
        raise KeyboardInterrupt

    monkeypatch.setattr(table.folders, "publish", stop)
    for step in (table.compact, lambda: table.append(_rows(spark, ["c"]), "three", AT)):
        with pytest.raises(KeyboardInterrupt):
            step()
        assert _content(RawTable(spark, str(tmp_path / "raw"))) == before


def test_a_load_reads_the_buckets_of_its_own_keys(spark, tmp_path, monkeypatch):
    _rows(spark, [f"base{i}" for i in range(300)]).write.parquet(str(tmp_path / "base"))
    table = RawTable(spark, str(tmp_path / "raw"), base=(str(tmp_path / "base"),))
    table.append(_rows(spark, [f"old{i}" for i in range(300)]), "old", AT)
    table.compact()
    table.append(_rows(spark, ["since"]), "new", AT)
    keys = _rows(spark, ["base7", "old5", "since", "unknown"]).select("trans_num")
    found = table.stored_keys(keys)
    assert {"base7", "old5", "since"} <= {row[0] for row in found.collect()}
    buckets = {row[0] for row in keys.select(key_bucket()).collect()}
    read = [name for name in found.inputFiles() if "key_bucket=" in name]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [key_bucket" in plan and f"{tmp_path}/base" not in plan
    assert found.count() < 30 and read and len(buckets) == 4
    assert "since" not in {row[0] for row in table.stored_keys(keys, without_load="new").collect()}
    monkeypatch.setattr(raw_table, "KEY_FOLDERS", 1)
    table.compact()
    assert {"base7", "old5", "since"} <= {row[0] for row in table.stored_keys(keys).collect()}
    assert len([part for part in table.folders.parts() if part.kind == "keys"]) == 1


def test_loads_skip_settled_keys(spark, tmp_path):
    table, quarantine = RawTable(spark, str(tmp_path / "raw")), Quarantine(spark, str(tmp_path / "q"))
    load_messages(_message_rows(spark, [_valid(trans_num="a"), _valid(trans_num="b")]), table, quarantine, "one")
    table.compact()
    again = load_messages(_message_rows(spark, [_valid(trans_num="a"), _valid(trans_num="c")]), table, quarantine, "two")
    assert [row.trans_num for row in again.appended.collect()] == ["c"]


def test_quarantined_records_get_a_second_try(spark, tmp_path, monkeypatch):
    table, quarantine = RawTable(spark, str(tmp_path / "raw")), Quarantine(spark, str(tmp_path / "q"))
    table.append(_rows(spark, ["stored"]), "one", AT)
    good = [_valid(trans_num="x", amt="1"), _valid(trans_num="x", amt="2"), _valid(trans_num=None), _valid(trans_num=None), _valid(trans_num="stored")]
    payloads = [row.value for row in _message_rows(spark, [*good, _valid(trans_num="y", amt="bad"), "oops", None]).collect()]
    held = spark.createDataFrame([(i, value, ["amt"]) for i, value in enumerate(payloads)], "id long, value string, reasons array<string>")
    quarantine.write(held, "earlier")
    keep_only = quarantine.keep_only
    monkeypatch.setattr(quarantine, "keep_only", lambda rows: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stops between the two steps
        replay_quarantine(quarantine, table)
    monkeypatch.setattr(quarantine, "keep_only", keep_only)
    result = replay_quarantine(quarantine, table, ingested_at=AT)
    assert sorted((row.id, row.trans_num) for row in result.appended.collect()) == [(0, "x"), (2, None), (3, None)]
    assert table.read().count() == 4
    assert sorted((row.id, row.load_id, row.value, row.reasons) for row in quarantine.read().collect()) == [
        (i, "earlier", payloads[i], ["amt"]) for i in (5, 6, 7)]
    assert replay_quarantine(quarantine, table).appended.count() == 0 and table.read().count() == 4


def test_a_merge_deals_many_small_rows_to_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_table, "FILE_ROWS", 100)
    table = RawTable(spark, str(tmp_path / "raw"))
    for load in ("one", "two"):
        table.append(_rows(spark, [f"{load}{i}" for i in range(300)]), load, AT)
    before = _content(table)
    assert table.compact() == 2 and _content(table) == before
    rows = [part for part in table.folders.parts() if part.kind == "rows"]
    assert len(rows) == 1 and sum(name.endswith(".parquet") for name in os.listdir(table.folders.paths(rows)[0])) >= 5


def test_only_refused_records_become_payloads(spark, tmp_path, monkeypatch):
    encoded, encode = [], ingest.encode_rows
    monkeypatch.setattr(ingest, "encode_rows", lambda rows, keep: encoded.append(rows.count()) or encode(rows, keep))
    cells = [json.loads(_valid(trans_num=f"t{i}", amt="bad" if i == 3 else "1")) for i in range(9)]
    records = spark.createDataFrame([("f", i, *[cell.get(name) for name in FIELDS]) for i, cell in enumerate(cells)],
                                    "file_name string, record_no long, " + ", ".join(f"`{name}` string" for name in FIELDS))
    quarantine = Quarantine(spark, str(tmp_path / "q"))
    result = ingest.load_mixed(records, _message_rows(spark, ["oops"]), RawTable(spark, str(tmp_path / "raw")), quarantine, "one")
    assert encoded == [1] and result.appended.count() == 8
    assert sorted((row.record_no is None, "bad" in row.value) for row in quarantine.read().collect()) == [(False, True), (True, False)]
