"""CSV drop parsing, typing and publishing against Python's csv module."""

import json

import pyarrow.parquet as pq
import pytest

from cardlake.plans import reports
from tests import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def drops(request, data_root):
    root = f"{data_root}/{request.param}"
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(f"{root}/txn_csv_lines.parquet").to_pylist()]
    return root, model.csv_records(lines)


def test_csv_scan(spark, drops):
    root, files = drops
    got = {(r.file_name, r.record_no): r.asDict() for r in reports.csv_scan(spark, root).collect()}
    expected = {}
    for fn, (header, recs) in files.items():
        for no, cells in recs:
            expected[(fn, no)] = (len(cells), model.csv_fields(header, cells))
    assert set(got) == set(expected)
    for key, (n, fields) in expected.items():
        assert got[key]["cells"] == n, key
        for name in model.FIELDS:
            assert got[key][name] == fields[name], (key, name)


def test_csv_rejects_and_counts(spark, drops):
    root, files = drops
    stored = {k for k in pq.read_table(f"{root}/stored_transactions.parquet", columns=["trans_num"])
              .column("trans_num").to_pylist() if k is not None}
    rejected, accepted = {}, []
    for fn in sorted(files):
        header, recs = files[fn]
        for no, cells in recs:
            typed, bad = model.coerce(model.csv_fields(header, cells))
            if bad:
                rejected[(fn, no)] = bad
            else:
                accepted.append((typed["trans_num"], (fn, no), typed))
    got = {(r.file_name, r.record_no): r.reasons for r in reports.csv_drop_rejects(spark, root).collect()}
    assert got == rejected
    result = model.first_valid(accepted, frozenset(stored))
    counts = reports.csv_drop_row_counts(spark, root).first().asDict()
    assert counts == {
        "files": len(files),
        "records": len(rejected) + len(accepted),
        "rejected": len(rejected),
        "already_stored": sum(1 for s, _, _ in result if s == "already_stored"),
        "repeated_in_load": sum(1 for s, _, _ in result if s == "repeated_in_load"),
        "stored": sum(1 for s, _, _ in result if s == "stored"),
    }


def test_csv_messages(spark, drops):
    root, files = drops
    got = {(r.file_name, r.record_no): json.loads(r.value) for r in reports.csv_messages(spark, root).collect()}
    for fn, (header, recs) in files.items():
        for no, cells in recs:
            expected = {}
            for i, name in enumerate(header):
                expected[name] = cells[i] if i < len(cells) else None
            if len(cells) > len(header):
                expected["null"] = cells[len(header):]
            assert got[(fn, no)] == expected, (fn, no)
            parsed, fields = model.decode(json.dumps(got[(fn, no)]))
            assert parsed and fields == model.csv_fields(header, cells)
