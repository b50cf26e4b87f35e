"""Batch loads into the raw table from the topic or from CSV drops.

A load types every input row, quarantines refused rows with their reasons,
keeps the first accepted row per ``trans_num`` in the load's order, drops keys
the raw table already holds, and appends the rest stamped with ``ingested_at``.
Loads are idempotent per ``load_id``: running one again replaces its own output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.times import ntz_literal, utc_now
from cardlake.operators.coerce import Profile, coerce
from cardlake.operators.dedup import (
    ALREADY_STORED, BROADCAST_KEY_LIMIT, REPEATED_IN_LOAD, STORED, Stored, classify_load,
)
from cardlake.operators.encode import encode_rows
from cardlake.operators.validate import accepted, rejected, type_messages
from cardlake.schemas import FIELDS
from cardlake.sources.messages import LOG_ORDER
from cardlake.session import checkpointed, fits, spread
from cardlake.sources.raw_table import QUARANTINE_ORDER, Quarantine, RawTable

CSV_ORDER = ["file_name", "record_no"]
REJECTED = "rejected"
MESSAGE_KEYS = ("partition_id", "msg_offset", "broker_ts")
CSV_KEYS = ("file_name", "record_no")


@dataclass
class LoadResult:
    """What one load appended, and its reconciliation counts."""

    appended: DataFrame
    counts: dict = field(default_factory=dict)


def type_records(records: DataFrame, profile: str | Profile = "A", via_double: bool = False) -> DataFrame:
    """CSV records with typed fields and ``reasons`` (refused field names, sorted)."""
    typed = coerce(spread(records), profile, via_double, keep=CSV_KEYS)
    return typed.withColumnRenamed("rejected_fields", "reasons")


def classify_messages(messages: DataFrame, stored: Stored, profile: str | Profile = "A",
                      via_double: bool = False, broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Every message with typed fields, ``reasons`` and ``status``.

    ``status`` is ``rejected``, ``already_stored``, ``repeated_in_load`` or
    ``stored`` (appended by a load). ``_first`` holds the log position of the
    earliest accepted message with the same key.
    """
    typed = type_messages(messages, profile, via_double, keep=MESSAGE_KEYS)
    return _classify(_computed_once(typed), LOG_ORDER, stored, broadcast_limit)


def classify_records(records: DataFrame, stored: Stored, profile: str | Profile = "A",
                     via_double: bool = False) -> DataFrame:
    """Every CSV record with typed fields, ``reasons`` and ``status`` (as ``classify_messages``).

    The typed records feed four branches (key aggregation, join, keyless rows,
    refused rows), so they are computed once.
    """
    return _classify(_computed_once(type_records(records, profile, via_double)), CSV_ORDER, stored)


def _computed_once(typed: DataFrame) -> DataFrame:
    """Checkpoint typed input in the shared folder: the key size check, the key
    aggregation and the final join then read it instead of re-typing every row."""
    return checkpointed(typed)


def _classify(typed: DataFrame, order: list[str], stored: Stored,
              broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    ok = classify_load(accepted(typed), order, stored, broadcast_limit)
    bad = (rejected(typed)
           .withColumn("_first", F.lit(None).cast(ok.schema["_first"].dataType))
           .withColumn("status", F.lit(REJECTED))
           .withColumn("_is_first", F.lit(False)))
    return ok.unionByName(bad)


def status_counts(classified: DataFrame) -> DataFrame:
    """One row: consumed, rejected, already_stored, repeated_in_load, stored."""
    status = F.col("status")
    return classified.agg(
        F.count(F.lit(1)).alias("consumed"),
        F.count_if(status == REJECTED).alias(REJECTED),
        F.count_if(status == ALREADY_STORED).alias(ALREADY_STORED),
        F.count_if(status == REPEATED_IN_LOAD).alias(REPEATED_IN_LOAD),
        F.count_if(status == STORED).alias(STORED),
    )


def _load(typed: DataFrame, order: list[str], raw: RawTable, quarantine: Quarantine | None,
          load_id: str, ingested_at: dt.datetime | None, refused: Callable[[DataFrame], DataFrame]) -> LoadResult:
    """Classify, quarantine, append and count one load; ``refused`` gives the quarantine's columns.

    The typed input and its classification are each computed once and kept
    (memory, spilling to disk) for the few actions of the load; if an executor
    is lost, Spark recomputes the lost blocks from the immutable input.
    """
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    classified = _classify(typed, order, lambda keys: raw.stored_keys(keys, without_load=load_id)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine is not None:
            quarantine.write(refused(classified.where(F.col("status") == REJECTED)), load_id)
        new = classified.where(F.col("status") == STORED).select(*FIELDS)
        appended = raw.append(new, load_id, ingested_at or utc_now())
        row = status_counts(classified).first()
        counts = row.asDict() if row is not None else {}
    finally:
        classified.unpersist()
        typed.unpersist()
    return LoadResult(appended, counts)


def load_messages(messages: DataFrame, raw: RawTable, quarantine: Quarantine | None, load_id: str,
                  profile: str | Profile = "A", via_double: bool = False,
                  ingested_at: dt.datetime | None = None) -> LoadResult:
    """Load topic messages into ``raw``; refused messages go to ``quarantine`` with reasons."""
    typed = type_messages(messages, profile, via_double, keep=MESSAGE_KEYS)
    return _load(typed, LOG_ORDER, raw, quarantine, load_id, ingested_at,
                 lambda bad: bad.select("partition_id", "msg_offset", "value", "reasons"))


def load_records(records: DataFrame, raw: RawTable, quarantine: Quarantine | None, load_id: str,
                 profile: str | Profile = "A", via_double: bool = False,
                 ingested_at: dt.datetime | None = None) -> LoadResult:
    """Load CSV records (from ``scan_records``) into ``raw``; refused ones go to ``quarantine``."""
    typed = type_records(records, profile, via_double)
    result = _load(typed, CSV_ORDER, raw, quarantine, load_id, ingested_at,
                   lambda bad: bad.select(*CSV_KEYS, "reasons").join(_payloads(records, bad), list(CSV_KEYS)))
    result.counts["records"] = result.counts.pop("consumed", 0)
    return result


def _payloads(records: DataFrame, refused: DataFrame) -> DataFrame:
    """The ``refused`` records as message payloads; the others are neither encoded nor moved if the refused ones are few."""
    keys = refused.select(*CSV_KEYS)
    if fits(keys, BROADCAST_KEY_LIMIT):
        keys = F.broadcast(keys)
    return encode_rows(records.join(keys, list(CSV_KEYS), "left_semi"), keep=CSV_KEYS)


def load_mixed(records: DataFrame, messages: DataFrame, raw: RawTable, quarantine: Quarantine | None,
               load_id: str, profile: str | Profile = "A",
               ingested_at: dt.datetime | None = None) -> LoadResult:
    """Load CSV drops and topic messages together; the first accepted row per key wins across both.

    Order across sources: every drop record (file, then record) comes before
    every message (broker time, partition, offset), as drops hold the older,
    reconciled history and the topic carries what arrived since.
    """
    recs = type_records(records, profile).select(
        F.lit(0).alias("_source"), F.col("file_name").alias("_file"), F.col("record_no").alias("_pos"),
        F.lit(None).cast("timestamp_ntz").alias("_ts"), F.lit(None).cast("int").alias("_part"),
        *FIELDS, "reasons", F.lit(None).cast("string").alias("value"))
    msgs = type_messages(messages, profile, keep=MESSAGE_KEYS).select(
        F.lit(1).alias("_source"), F.lit(None).cast("string").alias("_file"), F.col("msg_offset").alias("_pos"),
        F.col("broker_ts").alias("_ts"), F.col("partition_id").alias("_part"),
        *FIELDS, "reasons", "value")
    order = ["_source", "_file", "_ts", "_part", "_pos"]
    def refused(bad: DataFrame) -> DataFrame:
        placed = bad.select(
            F.col("_file").alias("file_name"), F.when(F.col("_source") == 0, F.col("_pos")).alias("record_no"),
            F.col("_part").alias("partition_id"), F.when(F.col("_source") == 1, F.col("_pos")).alias("msg_offset"), "value", "reasons")
        payloads = _payloads(records, placed.where(F.col("record_no").isNotNull())).withColumnRenamed("value", "_record")
        return placed.join(payloads, list(CSV_KEYS), "left").withColumn("value", F.coalesce("value", "_record"))

    return _load(recs.unionByName(msgs), order, raw, quarantine, load_id, ingested_at, refused)


def replay_quarantine(quarantine: Quarantine, raw: RawTable, profile: str | Profile = "A",
                      ingested_at: dt.datetime | None = None) -> LoadResult:
    """Try all quarantined records again under today's rules and load those that now pass.

    Records are taken in the order of ``QUARANTINE_ORDER``. Accepted ones leave the
    quarantine, duplicates too; the others stay as they are. The load is named after
    the state of the quarantine, so a replay that stopped halfway is repeated without
    doubling a row, and a second one appends nothing. ``appended`` also has the
    record's quarantine ``id``.
    """
    load_id = f"replay-{quarantine.folders.newest():012d}"
    held = quarantine.read().withColumnRenamed("reasons", "_noted")
    order = list(QUARANTINE_ORDER)
    typed = _computed_once(type_messages(held, profile, keep=(*order, "_noted")))
    classified = checkpointed(_classify(typed, order, lambda keys: raw.stored_keys(keys, without_load=load_id)))
    at = ingested_at or utc_now()
    new = classified.where(F.col("status") == STORED)
    raw.append(new.select(*FIELDS), load_id, at)
    quarantine.keep_only(classified.where(F.col("status") == REJECTED).select(*order, "value", F.col("_noted").alias("reasons")))
    row = status_counts(classified).first()
    return LoadResult(new.select("id", *FIELDS, ntz_literal(at).alias("ingested_at")), row.asDict())
