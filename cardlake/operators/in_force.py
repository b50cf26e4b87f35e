"""The features that were in force when a transaction arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import fits

ATTACHED = ("avg_amt", "fraud_rate", "avg_velocity_per_card")
SHIPPED_ROWS = 200_000  # lookups of fixed-width rows up to this many are broadcast, larger ones are shuffled


def attach_features_in_force(transactions: DataFrame, snapshots: DataFrame, arrived: str = "broker_ts") -> DataFrame:
    """``transactions`` with the label, instant and measures of the newest run at or before they ``arrived``.

    The run's row with the same category and state counts (NULL equals NULL); of
    several the one with the largest ``id``, if ``snapshots`` have ids. Without a run
    or without such a row the added columns are NULL: older runs never stand in.
    ``transactions`` are read twice.
    """
    days = _shipped(_run_days(snapshots, transactions.agg(F.max(arrived)).scalar()))
    at = F.col(arrived)
    in_time = (F.to_date(at) == F.col("day")) & (at >= F.col("run")) & (F.col("next_run").isNull() | (at < F.col("next_run")))
    timed = transactions.join(days, in_time, "left").drop("day", "next_run")
    newest = F.struct(F.col("id") if "id" in snapshots.columns else F.lit(0), "quarter_label", "batch_run_ts", *ATTACHED)
    rows = snapshots.groupBy(F.col("batch_run_ts").alias("_run"), F.col("category").alias("_category"), F.col("state").alias("_state")).agg(
        F.max(newest).alias("_row"))
    needed = rows.join(days.select(F.col("run").alias("_run")).distinct(), "_run", "left_semi")
    same = (F.col("run") == F.col("_run")) & F.col("category").eqNullSafe(F.col("_category")) & F.col("state").eqNullSafe(F.col("_state"))
    found = timed.join(_shipped(needed), same, "left")
    return found.select(*transactions.columns, *[F.col(f"_row.{name}").alias(name) for name in ("quarter_label", "batch_run_ts", *ATTACHED)])


def _run_days(snapshots: DataFrame, last) -> DataFrame:
    """(day, run, next_run): the runs in force on each day up to ``last``, so that arrivals find theirs by equal days."""
    runs = snapshots.select(F.col("batch_run_ts").alias("run")).where("run IS NOT NULL").distinct()
    # One row per run: few enough to be put in order by one task.
    ordered = runs.withColumn("next_run", F.lead("run").over(Window.orderBy("run"))).withColumn("last", last).where(F.col("run") <= F.col("last"))
    until = F.to_date(F.least("next_run", "last"))
    return ordered.select(F.explode(F.sequence(F.to_date("run"), until)).alias("day"), "run", "next_run")


def _shipped(lookup: DataFrame) -> DataFrame:
    return F.broadcast(lookup) if fits(lookup, SHIPPED_ROWS) else lookup
