"""Reports compared with their DuckDB reference SQL over the same tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from cardlake.plans import reports
from cardlake.plans.reference_sql import reference_queries

TABLES = ["stored_transactions", "txn_messages", "txn_csv_lines", "feature_snapshots", "quarter_feature_snapshots",
          "quarantined_records"]
SQL = reference_queries()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    root = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, duck, name):
    root, con = duck
    df = getattr(reports, name)(spark, root)
    expected = con.execute(SQL[name])
    assert [d[0] for d in expected.description] == df.columns
    assert _rows(df.collect()) == _rows(expected.fetchall())
