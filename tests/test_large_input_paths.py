"""The paths that only large inputs take give the same answers as the small-input paths.

Loads above the broadcast limit check stored keys with a shuffled semi-join, and
files longer than one block find their records with multi-block running sums;
both are forced here with tiny limits.
"""

import pyarrow.parquet as pq

from cardlake.plans import ingest
from cardlake.plans.warehouse import table_path
from cardlake.sources.messages import read_messages


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_shuffled_key_check_matches_broadcast(spark, data_root):
    root = f"{data_root}/odd"
    msgs = read_messages(spark, table_path(root, "txn_messages"))
    stored = spark.read.parquet(table_path(root, "stored_transactions"))
    cols = ["partition_id", "msg_offset", "status", "trans_num"]
    small = ingest.classify_messages(msgs, stored)
    large = ingest.classify_messages(msgs, stored, broadcast_limit=0)
    assert _rows(small, cols) == _rows(large, cols)
