"""The whole monthly path: CSV drops to topic messages, to raw transactions, to a feature snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.times import ntz_literal
from cardlake.operators.coerce import Profile
from cardlake.operators.encode import records_to_messages
from cardlake.plans.ingest import load_messages
from cardlake.plans.snapshots import JobResult, run_state_snapshot
from cardlake.schemas import MESSAGE_SCHEMA
from cardlake.sources.csv_drops import read_drop_files, scan_records
from cardlake.sources.folders import ListedFolders
from cardlake.sources.raw_table import Quarantine, RawTable
from cardlake.sources.snapshot_store import SnapshotStore, run_token

TOPIC = "raw-transactions"


def drop_messages(records: DataFrame, published_at: dt.datetime | str) -> DataFrame:
    """CSV records (``scan_records`` with cells) as topic messages, in order of file, then record.

    Each file is one partition of the topic and a record's number is its offset.
    """
    place = Window.orderBy("file_name")  # one row per file
    files = records.select("file_name").distinct().select("file_name", (F.row_number().over(place) - 1).alias("partition_id"))
    placed = records_to_messages(records).select("file_name", F.col("record_no").alias("msg_offset"), "value").join(files, "file_name")
    sent = placed.withColumns({"broker_ts": ntz_literal(published_at), "topic": F.lit(TOPIC)})
    return sent.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])


def run_drop_folder(spark: SparkSession, folder: str, topic: ListedFolders, raw: RawTable, quarantine: Quarantine,
                    store: SnapshotStore, run_ts: dt.datetime | str, now: dt.datetime | str | None = None,
                    profile: str | Profile = "A") -> JobResult:
    """Publish the drops in ``folder``, consume them into ``raw`` and append the variant A snapshot of ``run_ts``.

    ``run_ts`` names the run. A run that stopped is called again with the same
    ``run_ts``: finished steps are left as they are and count no rows, so
    nothing is published, quarantined or loaded twice. A missing folder, an empty raw
    table and a store without fresh rows raise.
    """
    load_id = f"monthly-{run_token(run_ts)}"
    counts = dict.fromkeys(("published", "consumed", "rejected", "stored"), 0)
    if load_id not in topic.loads():
        messages = drop_messages(scan_records(read_drop_files(spark, folder), keep_cells=True), run_ts)
        topic.publish([*topic.parts(), topic.write(messages, (load_id,))])
        counts["published"] = _published(topic, load_id).count()
    if load_id not in raw.folders.loads():
        counts |= load_messages(_published(topic, load_id), raw, quarantine, load_id, profile).counts
    counts |= run_state_snapshot(raw.read(), store, run_ts, now).counts
    return JobResult(store.read_run(run_ts), counts)


def _published(topic: ListedFolders, load_id: str) -> DataFrame:
    return topic.read([part for part in topic.parts() if load_id in part.loads], MESSAGE_SCHEMA)
