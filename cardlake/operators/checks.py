"""Data checks that guard a feature run: a one-row count and a pass flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.times import as_naive, ntz_literal

FRESHNESS_WINDOW = dt.timedelta(days=1)


class DataCheckError(RuntimeError):
    """A data check failed, so the job stops."""


def _count_check(df: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return df.agg(n.alias("row_count"), (n > 0).alias("passed"))


def check_not_empty(raw: DataFrame) -> DataFrame:
    """``row_count`` of the input and ``passed`` when it is above zero."""
    return _count_check(raw)


def check_fresh(store: DataFrame, now: dt.datetime | str, max_age: dt.timedelta = FRESHNESS_WINDOW,
                ts: str = "batch_run_ts") -> DataFrame:
    """Store rows written at or after ``now - max_age`` (no upper bound), and ``passed``."""
    since = as_naive(now) - max_age
    return _count_check(store.where(F.col(ts) >= ntz_literal(since)))


def enforce(check: DataFrame, name: str) -> int:
    """Run a check; raise ``DataCheckError`` when it did not pass. Returns the count."""
    row = check.first()
    if row is None or not row["passed"]:
        raise DataCheckError(f"data check {name} failed: row_count={0 if row is None else row['row_count']}")
    return row["row_count"]
