"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import work_dir

# White space as the word rules of this package see it: space, tab, line feed,
# vertical tab, form feed and carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"

# A lookup table of fixed-width rows is shipped to every task up to this many rows.
SHIPPED_ROWS = 1_000_000

# Size of the bitmap that stands for a larger lookup: 64 MB.
BITMAP_BITS = 1 << 29


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shipped_if_small(lookup: DataFrame, max_rows: int = SHIPPED_ROWS) -> DataFrame:
    """Mark a stored table of fixed-width rows for broadcast after counting it; larger ones are shuffled."""
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def join_few(df: DataFrame, lookup: DataFrame, column: str, how: str) -> DataFrame:
    """``df`` joined with a lookup that matches few of its rows and is read several times; ``how`` is inner, left or left_anti.

    A lookup that is too large to be shipped is first turned into a bitmap of hashed ids, of
    fixed size. Only the rows that it lets through are shuffled, so wide rows without a match stay where they are.
    """
    if lookup.count() <= SHIPPED_ROWS:
        return df.join(F.broadcast(lookup), column, how)
    marked = may_match(df, lookup, column, "_passes")
    matched = marked.where("_passes").drop("_passes").join(lookup, column, how)
    return matched if how == "inner" else matched.unionByName(marked.where("not _passes").drop("_passes"), allowMissingColumns=True)


def may_match(df: DataFrame, lookup: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: false only for rows whose ``column`` is not in ``lookup``."""
    place = F.pmod(F.xxhash64(column), F.lit(BITMAP_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = lookup.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_bucket", bucket).join(F.broadcast(bitmap), "_bucket", "left")
    return found.withColumn(out, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits")


def text_or_empty(df: DataFrame, column: str) -> Column:
    return F.coalesce(df[column].cast("string"), F.lit(""))


def with_offsets(df: DataFrame, group: str, value: str, order: list[str], out: str, buckets: int = 1024) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its ``group``.

    Rows are ordered by a hash of ``order`` and then by ``order`` itself. Each
    group is cut into ``buckets`` ranges of that hash, so no task holds a whole
    group: bucket totals get their own short running sum first. ``df`` must be
    stored, since it is read twice, and ``group`` must not be NULL.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = hashed.groupBy(group, "_bucket").agg(F.sum(value).alias("_total")).select(
        group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")
    )
    within = (
        Window.partitionBy(group, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hashed.join(starts, [group, "_bucket"])
        .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_hash", "_bucket", "_start")
    )
