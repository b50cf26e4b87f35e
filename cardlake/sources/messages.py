"""The transaction topic: one JSON payload per message, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.schemas import MESSAGE_SCHEMA

LOG_ORDER = ["broker_ts", "partition_id", "msg_offset"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of the topic (``partition_id, msg_offset, broker_ts, topic, value``)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of Parquet files landing under ``path``, oldest first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         max_offsets_per_trigger: int | None = None, skip_lost: bool = False) -> DataFrame:
    """The topic read from Kafka from the earliest offset, in the same five columns.

    The stream fails when messages were deleted before it read them, unless
    ``skip_lost`` says to go on without them. Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", str(not skip_lost).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
        "topic",
        F.col("value").cast("string").alias("value"),
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Publish messages, unkeyed, to a message folder (one Parquet part per task).

    ``value`` is the payload; any other columns travel along as message headers.
    """
    messages.write.mode("append").parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``value`` rows, unkeyed, to a Kafka topic (needs the Spark Kafka connector)."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
