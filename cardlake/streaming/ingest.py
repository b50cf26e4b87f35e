"""Resumable ingest into the raw table with Structured Streaming.

Each micro-batch runs the same batch load as ``plans.ingest`` under the load id
``<name>-<id of the checkpoint>-<batch id>``, so streams never share a load: decode, type, quarantine refused input, keep the first
accepted row per key, skip keys already stored, append. The checkpoint records
offsets (topic) or processed files (folder) only after the batch is written,
and a replayed batch rewrites its own load folder, so a restart or a replay
ends with the same rows as one uninterrupted run.

Across batches the first stored row of a key wins; within a batch the log
order (broker time, partition, offset) or the file order decides.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.coerce import Profile
from cardlake.plans.ingest import load_messages, load_records
from cardlake.sources.csv_drops import numbered_lines, scan_records, scanned_lines
from cardlake.sources.raw_table import Quarantine, RawTable


def start_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def load_ids(name: str, checkpoint: str) -> Callable[[SparkSession, int], str]:
    """Names the load of each batch.

    Batch numbers start again with a new checkpoint, so the query id that Spark
    keeps in the checkpoint is part of the name; it outlives restarts.
    """
    query_id: list[str] = []

    def load_id(spark: SparkSession, batch_id: int) -> str:
        if not query_id:
            metadata = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
            query_id.append(json.loads(metadata)["id"])
        return f"{name}-{query_id[0]}-b{batch_id:012d}"

    return load_id


def _report(reports: str | None, spark: SparkSession, load_id: str, counts: dict) -> None:
    if reports is None or not counts:
        return
    row = spark.createDataFrame([{"load_id": load_id, **{k: int(v) for k, v in counts.items()}}])
    row.coalesce(1).write.mode("overwrite").parquet(f"{reports.rstrip('/')}/load_id={load_id}")


def ingest_topic(messages: DataFrame, raw: RawTable, quarantine: Quarantine, checkpoint: str,
                 name: str = "topic", profile: str | Profile = "A", via_double: bool = False,
                 reports: str | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting a message stream (``sources.messages``) into ``raw``.

    ``reports`` optionally receives one row of load counts per batch (consumed,
    rejected, already_stored, repeated_in_load, stored).
    """
    name_of = load_ids(name, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = name_of(batch.sparkSession, batch_id)
        result = load_messages(batch, raw, quarantine, load_id, profile, via_double)
        _report(reports, batch.sparkSession, load_id, result.counts)

    return start_stream(messages, handle, checkpoint, available_now, processing_time)


def drop_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV drop files landing under ``path`` (a folder or glob), as lines; files of one batch are read together."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return scanned_lines(reader, path)


def ingest_drop_folder(files: DataFrame, raw: RawTable, quarantine: Quarantine, checkpoint: str,
                       name: str = "drops", profile: str | Profile = "A",
                       reports: str | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start loading CSV files from ``drop_file_stream`` into ``raw``; processed files are skipped on restart."""
    name_of = load_ids(name, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id = name_of(batch.sparkSession, batch_id)
        records = scan_records(numbered_lines(batch))
        result = load_records(records, raw, quarantine, load_id, profile)
        _report(reports, batch.sparkSession, load_id, result.counts)

    return start_stream(files, handle, checkpoint, available_now, processing_time)
