"""A warehouse folder: one Parquet table per name, ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE = "stored_transactions"
MESSAGES = "txn_messages"
CSV_LINES = "txn_csv_lines"
STATE_STORE = "feature_snapshots"
QUARTER_STORE = "quarter_feature_snapshots"
QUARANTINED = "quarantined_records"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
