"""Reads the feature service answers: filtered, newest-first and latest-run lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.schemas import LOOKUP_COLUMNS

DEFAULT_LIMIT = 500
MAX_LIMIT = 5000


def filter_features(store: DataFrame, quarter: str | None = None, state: str | None = None) -> DataFrame:
    """Equality filters on quarter label and on the upper-cased state argument; empty means none.

    The stored column is compared as it is, so lower-case stored states never match.
    """
    out = store
    if quarter:
        out = out.where(F.col("quarter_label") == F.lit(quarter))
    if state:
        out = out.where(F.col("state") == F.lit(state.upper()))
    return out.select(*LOOKUP_COLUMNS)


def _newest_first():
    return [F.col("batch_run_ts").desc(), F.col("category").asc_nulls_last(), F.col("state").asc_nulls_last()]


def recent_features(store: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` newest rows with their 1-based position ``row_no``.

    Ties on the run instant break on category, then state, NULLs last. The sort
    plus limit plans as a top-k (each task keeps ``limit`` rows); numbering then
    runs over at most ``MAX_LIMIT`` rows.
    """
    if isinstance(limit, bool) or not isinstance(limit, int) or not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from 0 to {MAX_LIMIT}, got {limit!r}")
    top = store.select(*LOOKUP_COLUMNS).orderBy(*_newest_first()).limit(limit)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*_newest_first())))
    return numbered.select("row_no", *LOOKUP_COLUMNS)


def latest_run(store: DataFrame, ts: str = "batch_run_ts") -> DataFrame:
    """Every row of the newest run, whatever its quarter label; NULL-safe on an empty store."""
    newest = store.agg(F.max(ts)).scalar()
    return store.where(F.col(ts) == newest)


def latest_features(store: DataFrame) -> DataFrame:
    return latest_run(store).select(*LOOKUP_COLUMNS)


def sort_features(df: DataFrame) -> DataFrame:
    """Category, then state, ascending with NULLs last, in code-point order."""
    return df.orderBy(F.col("category").asc_nulls_last(), F.col("state").asc_nulls_last())


def summarize(result: DataFrame) -> DataFrame:
    """One-row envelope of a bounded lookup result: quarter of its first row, count, rows.

    Only for results already cut to a limit or to one run: the rows travel as one array.
    """
    numbered = result.withColumn("_pos", F.monotonically_increasing_id())
    rows = F.array_sort(F.collect_list(F.struct(F.col("_pos"), *[F.col(c) for c in result.columns])))
    return numbered.agg(
        F.min_by("quarter_label", "_pos").alias("quarter"),
        F.count(F.lit(1)).alias("count"),
        F.transform(rows, lambda r: r.dropFields("_pos")).alias("data"),
    )


def search_features(store: DataFrame, quarter: str | None = None, state: str | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """A whole lookup: the filtered rows, newest first, cut to ``limit``, in one envelope row."""
    found = recent_features(filter_features(store, quarter, state), limit)
    return summarize(found.orderBy("row_no").drop("row_no"))
