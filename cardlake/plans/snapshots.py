"""The quarterly feature jobs.

Variant A (``run_state_snapshot``): check the raw table is not empty, compute
features per category and state over all history with the table-wide card
velocity, label them with the run's quarter, append them to the A store, then
check the store holds rows from the last day. ``run_state_history`` fills in the
runs that past quarters lack, from the rows known at the time.

Variant B (``run_quarter_snapshot``): features per category over one named
quarter, appended to the B store; ``run_quarter_backfill`` does every quarter
of history in one pass and one write, and ``refresh_outdated_quarters`` those
that gained rows since their last run.

Each job is one lazy plan and one write. Counts come from the checks, from the
features written, or from a count that reads no column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.quarters import in_quarter, parse_quarter, quarter_label, quarter_of
from cardlake.functions.times import ntz_literal, utc_now
from cardlake.operators.checks import check_fresh, check_not_empty, enforce, FRESHNESS_WINDOW
from cardlake.operators.features import (
    category_quarter_backfill, category_quarter_features, stamp_quarter_snapshot,
    stamp_state_snapshot, state_feature_history, state_features_with_velocity,
)
from cardlake.sources.snapshot_store import SnapshotStore


@dataclass
class JobResult:
    """The rows a run appended and the counts it reports."""

    appended: DataFrame
    counts: dict = field(default_factory=dict)


def run_state_snapshot(raw: DataFrame, store: SnapshotStore, run_ts: dt.datetime | str,
                       now: dt.datetime | str | None = None,
                       max_age: dt.timedelta = FRESHNESS_WINDOW) -> JobResult:
    """Variant A job; raises ``DataCheckError`` on an empty raw table or a stale store."""
    loaded = enforce(check_not_empty(raw), "raw_not_empty")
    snapshot = stamp_state_snapshot(state_features_with_velocity(raw), run_ts)
    appended = store.append(snapshot, run_ts, label=quarter_of(run_ts))
    written = appended.count()
    enforce(check_fresh(store.read(), now or utc_now(), max_age), "output_fresh")
    return JobResult(appended, {"loaded": loaded, "written": written})


def run_state_history(raw: DataFrame, store: SnapshotStore, until: dt.datetime | str) -> JobResult:
    """Variant A snapshots of the past: one for each quarter's first instant up to ``until`` that the store lacks."""
    appended = store.append_runs(state_feature_history(raw, until))
    return JobResult(appended, {"written": appended.count()})


def run_quarter_snapshot(raw: DataFrame, store: SnapshotStore, quarter: str, run_ts: dt.datetime | str,
                         created_at: dt.datetime | None = None) -> JobResult:
    """Variant B job for one quarter; a malformed quarter raises before anything is written."""
    parse_quarter(quarter)
    snapshot = stamp_quarter_snapshot(category_quarter_features(raw, quarter), run_ts, created_at or utc_now(), quarter=quarter)
    appended = store.append(snapshot, run_ts, label=quarter)
    written, counted = appended.agg(F.count("*"), F.sum("total_transactions")).first()
    # Every row of the quarter is counted in one feature row; a repeated run has none and counts the rows.
    inside = in_quarter(raw, quarter).count() if counted is None else counted
    return JobResult(appended, {"loaded": raw.count(), "in_quarter": inside, "written": written})


def run_quarter_backfill(raw: DataFrame, store: SnapshotStore, run_ts: dt.datetime | str,
                         created_at: dt.datetime | None = None) -> JobResult:
    """Variant B features of every quarter of history, appended as one run."""
    features = category_quarter_backfill(raw)
    snapshot = stamp_quarter_snapshot(features, run_ts, created_at or utc_now())
    appended = store.append(snapshot, run_ts)
    return JobResult(appended, {"written": appended.count()})


def outdated_quarters(raw: DataFrame, store: DataFrame) -> DataFrame:
    """(quarter_label) of the quarters without a variant B run, or with rows stored after their last one."""
    gained = raw.where(F.col("trans_date_trans_time").isNotNull()).groupBy(
        quarter_label("trans_date_trans_time").alias("quarter_label")).agg(F.max("ingested_at").alias("newest"))
    runs = store.groupBy(F.col("batch_quarter").alias("quarter_label")).agg(
        F.max("run_timestamp").alias("last_run"), F.lit(True).alias("has_run"))
    return gained.join(runs, "quarter_label", "left").where(
        F.col("has_run").isNull() | (F.col("newest") > F.col("last_run"))).select("quarter_label")


def refresh_outdated_quarters(raw: DataFrame, store: SnapshotStore, run_ts: dt.datetime | str,
                              created_at: dt.datetime | None = None) -> JobResult:
    """Recompute the variant B features of the outdated quarters only, over all of their rows."""
    labels = sorted(row[0] for row in outdated_quarters(raw, store.read()).collect())  # one per calendar quarter
    if not labels:
        return JobResult(store.read().limit(0), {"quarters": 0, "written": 0})
    event_time = F.col("trans_date_trans_time")
    # The time range lets Parquet skip row groups; the labels pick the quarters within it.
    late = raw.where((event_time >= ntz_literal(parse_quarter(labels[0])[0])) & (event_time < ntz_literal(parse_quarter(labels[-1])[1]))
                     & quarter_label(event_time).isin(*labels))
    snapshot = stamp_quarter_snapshot(category_quarter_backfill(late), run_ts, created_at or utc_now())
    appended = store.append(snapshot, run_ts)
    return JobResult(appended, {"quarters": len(labels), "written": appended.count()})
