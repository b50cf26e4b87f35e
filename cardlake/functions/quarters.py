"""Calendar quarters: ``YYYY-Qn`` labels and half-open bounds.

A quarter is the half-open range ``[quarter_start, next_quarter_start)`` so the
last fraction of a second before midnight still belongs to its quarter.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.times import as_naive, ntz_literal

LABEL_PATTERN = "[0-9]{4}-Q[1-4]"


class QuarterError(ValueError):
    """A quarter label is not four digits, ``-Q`` and a digit from 1 to 4."""


def quarter_label(ts: Column | str) -> Column:
    """``YYYY-Qn`` of a ``timestamp_ntz`` taken on its wall-clock value; NULL stays NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.isNotNull(), F.format_string("%04d-Q%d", F.year(ts), F.quarter(ts)))


def quarter_of(instant: dt.datetime | str) -> str:
    """The ``YYYY-Qn`` label of one instant."""
    instant = as_naive(instant)
    return f"{instant.year:04d}-Q{(instant.month + 2) // 3}"


def parse_quarter(label: str) -> tuple[dt.datetime, dt.datetime]:
    """Bounds of a quarter label given as a job parameter; raises ``QuarterError`` if malformed."""
    if not isinstance(label, str) or not re.fullmatch(LABEL_PATTERN, label):
        raise QuarterError(f"malformed quarter label {label!r}; expected YYYY-Qn with n in 1..4")
    year, q = int(label[:4]), int(label[-1])
    start = dt.datetime(year, 3 * q - 2, 1)
    end = dt.datetime(year + 1, 1, 1) if q == 4 else dt.datetime(year, 3 * q + 1, 1)
    return start, end


def quarter_bounds(label: Column | str) -> Column:
    """Struct ``(quarter_start, next_quarter_start)`` for a label column.

    A malformed non-NULL label fails the query with ``raise_error`` when the row is evaluated.
    """
    label = F.col(label) if isinstance(label, str) else label
    year = F.substring(label, 1, 4).cast("int")
    q = F.substring(label, 7, 1).cast("int")
    start = F.make_timestamp_ntz(year, q * 3 - 2, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    nxt = F.make_timestamp_ntz(
        year + F.when(q == 4, 1).otherwise(0),
        F.when(q == 4, 1).otherwise(q * 3 + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0),
    )
    bad = F.raise_error(F.concat(F.lit("malformed quarter label: "), label))
    valid = label.rlike(rf"^{LABEL_PATTERN}\z")
    return F.struct(
        F.when(valid, start).otherwise(bad).alias("quarter_start"),
        F.when(valid, nxt).otherwise(bad).alias("next_quarter_start"),
    )


def in_quarter(df: DataFrame, label: str, ts: str = "trans_date_trans_time") -> DataFrame:
    """Rows whose ``ts`` lies in the quarter; literal bounds let Parquet skip row groups."""
    start, end = parse_quarter(label)
    col = F.col(ts)
    return df.where((col >= ntz_literal(start)) & (col < ntz_literal(end)))
