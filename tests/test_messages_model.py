"""Topic decoding, typing and de-duplication against the plain-Python model."""

import pyarrow.parquet as pq
import pytest

from cardlake.plans import reports
from tests import model

DATASETS = ["sf0.01", "odd"]


def _root(data_root, name):
    return f"{data_root}/{name}"


def _messages(root):
    t = pq.read_table(f"{root}/txn_messages.parquet").to_pylist()
    return sorted(t, key=lambda r: (r["broker_ts"], r["partition_id"], r["msg_offset"]))


def _stored_keys(root):
    return {k for k in pq.read_table(f"{root}/stored_transactions.parquet", columns=["trans_num"])
            .column("trans_num").to_pylist() if k is not None}


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    root = _root(data_root, request.param)
    msgs = _messages(root)
    decoded = {(m["partition_id"], m["msg_offset"]): model.decode(m["value"]) for m in msgs}
    return root, msgs, decoded


def _by_key(rows):
    return {(r["partition_id"], r["msg_offset"]): r for r in rows}


def test_decode(spark, dataset):
    root, msgs, decoded = dataset
    got = _by_key(r.asDict() for r in reports.decode_transactions(spark, root).collect())
    assert len(got) == len(msgs)
    for key, (parsed, fields) in decoded.items():
        row = got[key]
        assert row["parsed"] == parsed, key
        for name in model.FIELDS:
            assert row[name] == (fields.get(name) if parsed else None), (key, name)


@pytest.mark.parametrize("via_double", [False, True])
def test_lenient_integers(spark, dataset, via_double):
    root, msgs, decoded = dataset
    fn = reports.lenient_integers_via_double if via_double else reports.lenient_integers
    got = _by_key(r.asDict() for r in fn(spark, root).collect())
    expected_keys = {k for k, (parsed, _) in decoded.items() if parsed}
    assert set(got) == expected_keys
    for key in expected_keys:
        fields = decoded[key][1]
        for name in ("cc_num", "unix_time"):
            value, overflow = model.lenient(fields[name], via_double)
            assert got[key][name] == value, (key, name, fields[name])
            assert got[key][f"{name}_overflow"] == overflow, (key, name, fields[name])


@pytest.mark.parametrize("profile", ["A", "B"])
def test_coerce(spark, dataset, profile):
    root, msgs, decoded = dataset
    fn = reports.coerce_types if profile == "A" else reports.coerce_types_profile_b
    got = _by_key(r.asDict() for r in fn(spark, root).collect())
    expected_keys = {k for k, (parsed, _) in decoded.items() if parsed}
    assert set(got) == expected_keys
    for key in expected_keys:
        typed, bad = model.coerce(decoded[key][1], profile)
        row = got[key]
        assert row["rejected_fields"] == bad, (key, decoded[key][1])
        for name in model.FIELDS:
            assert row[name] == typed[name], (key, name, decoded[key][1][name])


def test_reject_and_dedup(spark, dataset):
    root, msgs, decoded = dataset
    rejected = {}
    for m in msgs:
        key = (m["partition_id"], m["msg_offset"])
        parsed, fields = decoded[key]
        bad = ["payload"] if not parsed else model.coerce(fields)[1]
        if bad:
            rejected[key] = bad
    got = {(r.partition_id, r.msg_offset): r.reasons for r in reports.reject_invalid(spark, root).collect()}
    assert got == rejected
    accepted = _accepted(msgs, decoded)
    result = model.first_valid(accepted)
    expected = {pos for (status, _, _), (_, pos, _) in zip(result, accepted) if status == "stored"}
    kept = {(r.partition_id, r.msg_offset) for r in reports.dedup_first_valid(spark, root).collect()}
    assert kept == expected


def _accepted(msgs, decoded):
    out = []
    for m in msgs:
        key = (m["partition_id"], m["msg_offset"])
        parsed, fields = decoded[key]
        if parsed:
            typed, bad = model.coerce(fields)
            if not bad:
                out.append((typed["trans_num"], key, typed))
    return out


def test_insert_counts_and_duplicates(spark, dataset):
    root, msgs, decoded = dataset
    stored = frozenset(_stored_keys(root))
    accepted = _accepted(msgs, decoded)
    result = model.first_valid(accepted, stored)
    statuses = {pos: (status, earlier) for (status, _, earlier), (_, pos, _) in zip(result, accepted)}
    new = {pos for pos, (s, _) in statuses.items() if s == "stored"}
    got_new = {(r.partition_id, r.msg_offset) for r in reports.insert_if_absent(spark, root).collect()}
    assert got_new == new
    counts = reports.ingest_row_counts(spark, root).first().asDict()
    rejected = len(msgs) - len(accepted)
    assert counts == {
        "consumed": len(msgs), "rejected": rejected,
        "already_stored": sum(1 for s, _ in statuses.values() if s == "already_stored"),
        "repeated_in_load": sum(1 for s, _ in statuses.values() if s == "repeated_in_load"),
        "stored": len(new),
    }
    dups = {(r.partition_id, r.msg_offset): (r.cause, (r.first_partition_id, r.first_msg_offset))
            for r in reports.ingest_duplicates(spark, root).collect()}
    expected = {pos: (s, earlier if earlier is not None else (None, None))
                for pos, (s, earlier) in statuses.items() if s != "stored"}
    assert dups == expected
