"""What changed between stored versions: feature runs over quarters, and re-sent transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.quarters import LABEL_PATTERN
from cardlake.operators.dedup import ALREADY_STORED, KEY, REPEATED_IN_LOAD, STORED
from cardlake.schemas import FIELDS

MEASURES = ("avg_amt", "fraud_rate")


def quarter_changes(store: DataFrame) -> DataFrame:
    """Each group's measures in its quarter's final run, next to those of the quarter before.

    The final run of a quarter is its newest; a group that the run holds twice
    counts with its largest id. Only the calendar quarter directly before is
    compared: without a run, or without the group in it, the previous values are NULL.
    """
    group = ["quarter_label", "category", "state"]
    newest = store.groupBy(*group).agg(F.max(F.struct("batch_run_ts", "id", *MEASURES)).alias("row"))
    last_run = F.max("row.batch_run_ts").over(Window.partitionBy("quarter_label"))
    final = newest.withColumn("last_run", last_run).where(F.col("row.batch_run_ts").eqNullSafe(F.col("last_run")))
    number = F.substring("quarter_label", 1, 4).cast("int") * 4 + F.substring("quarter_label", 7, 1).cast("int")
    numbered = final.withColumn("quarter_no", F.when(F.col("quarter_label").rlike(rf"^{LABEL_PATTERN}\z"), number))
    in_time = Window.partitionBy("category", "state").orderBy("quarter_no")
    follows = F.lag("quarter_no").over(in_time) == F.col("quarter_no") - 1
    columns = []
    for name in MEASURES:
        value, previous = F.col(f"row.{name}"), F.when(follows, F.lag(f"row.{name}").over(in_time))
        columns += [value.alias(name), previous.alias(f"previous_{name}"), (value - previous).alias(f"{name}_change")]
    return numbered.select(*group, *columns)


def lost_corrections(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Skipped copies of a transaction whose content differs from the row that was kept.

    ``classified`` are a load's accepted messages with their status, ``stored`` is
    the raw table (of several rows with one key, the smallest id counts).
    """
    compared = sorted(set(FIELDS) - {KEY})
    content = F.struct(*compared)
    copies = classified.where(F.col("status").isin(ALREADY_STORED, REPEATED_IN_LOAD)).select(
        "partition_id", "msg_offset", KEY, content.alias("sent"),
        F.when(F.col("status") == ALREADY_STORED, "raw_table").otherwise("load").alias("kept_in"),
    )
    known = copies.where("kept_in = 'raw_table'").select(KEY).distinct()
    in_table = stored.join(known, KEY, "left_semi").groupBy(KEY).agg(F.min_by(content, "id").alias("kept"))
    in_load = classified.where((F.col("status") == STORED) & F.col(KEY).isNotNull()).select(KEY, content.alias("kept"))
    kept = in_table.withColumn("kept_in", F.lit("raw_table")).unionByName(in_load.withColumn("kept_in", F.lit("load")))
    changed = [F.when(~F.col(f"sent.{name}").eqNullSafe(F.col(f"kept.{name}")), F.lit(name)) for name in compared]
    return (
        copies.join(kept, [KEY, "kept_in"])
        .select("partition_id", "msg_offset", KEY, "kept_in", F.array_compact(F.array(*changed)).alias("changed_fields"))
        .where(F.size("changed_fields") > 0)
    )
