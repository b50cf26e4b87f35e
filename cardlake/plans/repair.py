"""Repair a raw table that was taken over from another loader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.card_numbers import changed_numbers, restored_rows, with_restored_numbers
from cardlake.operators.decode import decode_messages
from cardlake.plans.snapshots import JobResult
from cardlake.session import checkpointed, fits

SHIPPED_NUMBERS = 1_000_000  # up to this many pairs of numbers are shipped to every task


def restore_card_numbers(raw: DataFrame, records: DataFrame, messages: DataFrame, location: str) -> JobResult:
    """Write ``raw`` to the new folder ``location`` with the card numbers that a float conversion changed put right.

    The original numbers come from the drops' records and the topic's messages, refused and
    repeated ones included. Returns (id, legacy_cc_num, cc_num) of the rows that changed.
    """
    texts = records.select("cc_num").unionByName(decode_messages(messages, keep=()).select("cc_num"))
    changed = checkpointed(changed_numbers(texts))
    if fits(changed, SHIPPED_NUMBERS):
        changed = F.broadcast(changed)  # the raw table stays where it is
    with_restored_numbers(raw, changed).write.parquet(location)
    rows = restored_rows(raw, changed)
    return JobResult(rows, {"restored": rows.count()})
