"""First valid row per transaction key, and the check against keys already stored.

The raw table is unique on ``trans_num``: a load keeps the first accepted row
per key (in the load's own order) and drops keys the table already holds.
NULL keys never conflict and are all kept; ``''`` is an ordinary key.

Both steps are aggregations and joins, never windows: a window partitioned by
key would put every copy of a hot key into one task, while ``min`` over a
struct is combined map-side and the per-key result is tiny.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import fits

KEY = "trans_num"
STORED = "stored"
ALREADY_STORED = "already_stored"
REPEATED_IN_LOAD = "repeated_in_load"

# Loads with at most this many distinct keys ship their keys to every task that
# scans the raw table, instead of shuffling the raw table's whole key column.
BROADCAST_KEY_LIMIT = 2_000_000


# The raw table, or what finds the stored rows that may hold any of the given keys.
Stored = DataFrame | Callable[[DataFrame], DataFrame] | None


def stored_key_hits(load_keys: DataFrame, stored: Stored,
                    broadcast_limit: int = BROADCAST_KEY_LIMIT, keys_fit: bool | None = None) -> DataFrame:
    """The distinct keys of ``load_keys`` that ``stored`` already holds (exact text match).

    ``keys_fit`` says whether ``load_keys`` has at most ``broadcast_limit`` rows;
    it is measured when not given.
    """
    if stored is None:
        return load_keys.limit(0)
    if callable(stored):
        stored = stored(load_keys)
    stored_keys = stored.select(KEY).where(F.col(KEY).isNotNull())
    if keys_fit is None:
        keys_fit = fits(load_keys, broadcast_limit)
    if keys_fit:
        # Size checked above: the probe side is the big raw table, read once, no shuffle.
        return stored_keys.join(F.broadcast(load_keys), KEY, "left_semi").distinct()
    # A semi-join keeps each load key once however often it is stored: no need
    # to de-duplicate the raw table's key column first.
    return load_keys.join(stored_keys, KEY, "left_semi")


def classify_load(accepted: DataFrame, order: list[str], stored: Stored = None,
                  broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Tag each accepted row with ``status`` and the earliest row of its key.

    ``status`` is ``stored`` for rows a load appends, ``already_stored`` for keys
    the raw table holds, ``repeated_in_load`` for later copies of a key.
    ``_first`` is the ``order`` struct of the key's earliest accepted row and
    ``_is_first`` says whether this row is it (NULL keys are always first).
    """
    position = F.struct(*order)
    keyed = accepted.where(F.col(KEY).isNotNull())
    firsts = keyed.groupBy(KEY).agg(F.min(position).alias("_first"))
    keys_fit = fits(firsts, broadcast_limit)
    hits = stored_key_hits(firsts.select(KEY), stored, broadcast_limit, keys_fit).withColumn("_in_stored", F.lit(True))
    key_info = firsts.join(hits, KEY, "left")
    if keys_fit:
        # One row per distinct key of the load, counted above.
        key_info = F.broadcast(key_info)
    joined = keyed.join(key_info, KEY, "inner")
    is_first = position == F.col("_first")
    status = (
        F.when(F.coalesce(F.col("_in_stored"), F.lit(False)), F.lit(ALREADY_STORED))
        .when(is_first, F.lit(STORED))
        .otherwise(F.lit(REPEATED_IN_LOAD))
    )
    tagged = joined.withColumn("status", status).withColumn("_is_first", is_first).drop("_in_stored")
    unkeyed = (
        accepted.where(F.col(KEY).isNull())
        .withColumn("_first", position)
        .withColumn("status", F.lit(STORED))
        .withColumn("_is_first", F.lit(True))
    )
    return tagged.unionByName(unkeyed)


def first_valid(accepted: DataFrame, order: list[str]) -> DataFrame:
    """The earliest accepted row per key, every NULL-key row included."""
    return classify_load(accepted, order).where(F.col("_is_first")).drop("_first", "_is_first", "status")


def new_rows(accepted: DataFrame, order: list[str], stored: Stored) -> DataFrame:
    """The rows a load appends: first per key, key not already stored."""
    return (
        classify_load(accepted, order, stored)
        .where(F.col("status") == STORED)
        .drop("_first", "_is_first", "status")
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Non-NULL keys stored more than once, with the number of copies."""
    return (
        raw.where(F.col(KEY).isNotNull())
        .groupBy(KEY).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
