"""Split typed input into accepted rows and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.coerce import Profile, coerce
from cardlake.operators.decode import decode_messages

PAYLOAD_REASON = "payload"



def type_messages(messages: DataFrame, profile: str | Profile = "A", via_double: bool = False,
                  keep: tuple[str, ...] = ("partition_id", "msg_offset")) -> DataFrame:
    """Every message with its typed fields and ``reasons``.

    ``reasons`` is ``['payload']`` when the payload is not a JSON object, else
    the refused field names; an empty array means the message is accepted.
    """
    decoded = decode_messages(messages, keep=keep + ("value",))
    typed = coerce(decoded, profile, via_double, keep=keep + ("value", "parsed"))
    reasons = F.when(F.col("parsed"), F.col("rejected_fields")).otherwise(F.array(F.lit(PAYLOAD_REASON)))
    return typed.withColumn("reasons", reasons).drop("rejected_fields", "parsed")


def rejected(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("reasons") > 0)


def accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("reasons") == 0)


def reason_counts(rejects: DataFrame, reasons: str = "reasons") -> DataFrame:
    """Refused rows per reason; a row refused on two fields counts under both."""
    return (
        rejects.select(F.explode(reasons).alias("reason"))
        .groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    )


def reasons_by_load(quarantined: DataFrame) -> DataFrame:
    """Refused rows per load and reason, with the load's earliest quarantine time.

    A row counts once under each of its reasons, and under NULL if it has none.
    """
    reasons = quarantined.select("load_id", "quarantined_at", F.explode_outer(F.array_distinct("reasons")).alias("reason"))
    counts = reasons.groupBy("load_id", "reason").agg(F.count("*").alias("refused_rows"), F.min("quarantined_at").alias("first"))
    return counts.select(
        "load_id", "reason", "refused_rows", F.min("first").over(Window.partitionBy("load_id")).alias("first_quarantined_at")
    )
