"""Give each transaction of the topic the features in force when it arrived, as a resumable stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators.coerce import Profile
from cardlake.operators.in_force import attach_features_in_force
from cardlake.operators.validate import accepted, type_messages
from cardlake.session import checkpointed
from cardlake.sources.folders import ListedFolders
from cardlake.streaming.ingest import load_ids, start_stream

PLACE = ("partition_id", "msg_offset", "broker_ts")


def attach_topic(messages: DataFrame, read_snapshots: Callable[[], DataFrame], output: ListedFolders, checkpoint: str,
                 name: str = "attached", profile: str | Profile = "A", available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Write every accepted message of a stream with its features to ``output``; repeated messages are kept.

    ``read_snapshots`` reads the variant A store anew for each batch, so later runs are seen. A
    batch that runs again after a stop replaces its own rows, so each message is there once.
    """
    name_of = load_ids(name, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load = (name_of(batch.sparkSession, batch_id),)
        typed = checkpointed(accepted(type_messages(batch, profile, keep=PLACE)).select(*PLACE, "trans_num", "category", "state"))
        attached = attach_features_in_force(typed, read_snapshots()).drop("broker_ts")
        others = [part for part in output.parts() if part.loads != load]
        output.publish(others + [output.write(attached, load)])

    return start_stream(messages, handle, checkpoint, available_now, processing_time)
