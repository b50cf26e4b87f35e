"""Physical plans: filters reach the Parquet scan, no Python runs per row, round trips are exact."""

import pyarrow.parquet as pq
import pytest

from cardlake.operators.coerce import coerce
from cardlake.operators.decode import decode_messages
from cardlake.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarter_filter_pushes_range_to_scan(spark, data_root):
    plan = _plan(reports.quarter_filter(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(trans_date_trans_time), GreaterThanOrEqual(trans_date_trans_time" in plan


def test_lookup_prunes_columns(spark, data_root):
    plan = _plan(reports.avg_card_velocity(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<cc_num:bigint>" in plan


@pytest.mark.parametrize("name", ["category_state_features", "attach_velocity", "coerce_types", "reject_invalid",
                                  "insert_if_absent", "csv_scan", "encode_messages", "features_recent_topk"])
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_velocity_is_a_scalar_subquery_not_a_join(spark, data_root):
    plan = _plan(reports.attach_velocity(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_encode_then_type_gives_rows_back(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    encoded = reports.encode_messages(spark, root).withColumnRenamed("id", "msg_offset")
    typed = coerce(decode_messages(encoded, keep=("msg_offset",)), keep=("msg_offset",))
    raw = {r["id"]: r for r in pq.read_table(f"{root}/stored_transactions.parquet").to_pylist()}
    for row in typed.collect():
        assert row.rejected_fields == [], row.msg_offset
        original = raw[row.msg_offset]
        for name in row.asDict():
            if name not in ("msg_offset", "rejected_fields"):
                assert row[name] == original[name], (row.msg_offset, name)


def test_features_summary(spark, data_root):
    root = f"{data_root}/sf0.01"
    env = reports.features_summary(spark, root).first()
    latest = reports.features_latest_sorted(spark, root).collect()
    assert env["count"] == len(latest) and env["quarter"] == latest[0].quarter_label
    assert [tuple(r) for r in env["data"]] == [tuple(r) for r in latest]


def test_recent_rows_plan_as_top_k(spark, data_root):
    plan = _plan(reports.features_recent_topk(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan and "limit=500" in plan


def test_lookup_filters_reach_the_scan(spark, data_root):
    plan = _plan(reports.features_filter(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(quarter_label,2025-Q3)" in plan and "EqualTo(state,CA)" in plan
