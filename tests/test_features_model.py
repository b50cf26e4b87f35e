"""Feature aggregates against exact rational arithmetic in Python."""

from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from cardlake.plans import reports
from tests import model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, pq.read_table(f"{root}/stored_transactions.parquet").to_pylist()


def _label(ts):
    return None if ts is None else f"{ts.year:04d}-Q{(ts.month - 1) // 3 + 1}"


def _mean_amount(amts):
    if not amts:
        return None
    mean = Fraction(sum(amts)) / len(amts)
    six = model.half_up(mean, 6)
    return model.half_up(Fraction(six), 4)


def test_category_state_features(spark, raw):
    root, rows = raw
    groups = defaultdict(list)
    for r in rows:
        groups[(r["category"], r["state"])].append(r)
    got = {(r.category, r.state): r for r in reports.category_state_features(spark, root).collect()}
    assert set(got) == set(groups)
    for key, g in groups.items():
        labels = [r["is_fraud"] for r in g if r["is_fraud"] is not None]
        row = got[key]
        assert row.total_transactions == len(g)
        assert row.avg_amt == _mean_amount([r["amt"] for r in g if r["amt"] is not None]), key
        assert row.fraud_count == (sum(labels) if labels else None)
        assert row.fraud_rate == (model.half_up(Fraction(sum(labels), len(labels)), 4) if labels else None), key


def test_velocity(spark, raw):
    root, rows = raw
    cards = {r["cc_num"] for r in rows}
    exact = Fraction(len(rows), len(cards))
    assert reports.avg_card_velocity(spark, root).first().avg_velocity_per_card == model.half_up(exact, 2)
    approx = reports.approx_card_velocity(spark, root).first().avg_velocity_per_card
    assert abs(approx - float(exact)) <= 0.02 * float(exact)
    counts = {r.cc_num: r.card_txn_count for r in reports.card_txn_counts(spark, root).collect()}
    assert sum(counts.values()) == len(rows) and set(counts) == cards


def test_quarter_features_and_backfill(spark, raw):
    root, rows = raw
    groups = defaultdict(list)
    for r in rows:
        if r["trans_date_trans_time"] is not None:
            groups[(_label(r["trans_date_trans_time"]), r["category"])].append(r)
    got = {(r.quarter_label, r.category): r for r in reports.category_quarter_backfill(spark, root).collect()}
    assert set(got) == set(groups)
    for key, g in groups.items():
        labels = [r["is_fraud"] for r in g if r["is_fraud"] is not None]
        pops = [r["city_pop"] for r in g if r["city_pop"] is not None]
        row = got[key]
        assert row.total_transactions == len(g)
        assert row.avg_amt == _mean_amount([r["amt"] for r in g if r["amt"] is not None]), key
        assert row.fraud_count == (sum(labels) if labels else None)
        assert row.fraud_rate == (model.half_up(Fraction(sum(labels), len(g)), 6) if labels else None), key
        assert row.avg_city_pop == (model.half_up(Fraction(sum(pops), len(pops)), 2) if pops else None), key
    one = {r.category: r.asDict() for r in reports.category_quarter_features(spark, root, quarter="2026-Q2").collect()}
    same = {c: {k: v for k, v in r.asDict().items() if k != "quarter_label"} for (q, c), r in got.items() if q == "2026-Q2"}
    assert one == same


def test_quarter_reports(spark, raw):
    root, rows = raw
    labels = {r["id"]: _label(r["trans_date_trans_time"]) for r in rows}
    assert {r.id: r.quarter_label for r in reports.quarter_label(spark, root).collect()} == labels
    counts = defaultdict(int)
    for v in labels.values():
        counts[v] += 1
    assert {r.quarter_label: r.transactions for r in reports.quarter_row_counts(spark, root).collect()} == counts
    in_q = {r["id"] for r in rows if labels[r["id"]] == "2026-Q2"}
    assert {r.id for r in reports.quarter_filter(spark, root, quarter="2026-Q2").collect()} == in_q
    fr = reports.feature_run_row_counts(spark, root, quarter="2026-Q2").first()
    assert fr.loaded == len(rows) and fr.in_quarter == len(in_q)
    assert fr.written_a == len({(r["category"], r["state"]) for r in rows})
    assert fr.written_b == len({r["category"] for r in rows if r["id"] in in_q})
