"""Timestamp helpers that never shift wall-clock values through a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_naive(value: dt.datetime | str) -> dt.datetime:
    """Read an instant given as ``datetime`` or ISO text as a naive UTC wall-clock value."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; text casts keep the wall clock whatever the session zone."""
    return F.lit(as_naive(value).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> dt.datetime:
    """The current instant as naive UTC, taken once on the Spark driver."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
