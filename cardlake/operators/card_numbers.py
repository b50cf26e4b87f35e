"""Restore card numbers that a loader changed by passing them through a 64-bit float."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.numbers import lenient_from_parts, lenient_parts

EXACT_BELOW = 2 ** 53  # a float holds every smaller integer exactly


def through_double(number: Column) -> Column:
    """A bigint as it comes back from a 64-bit float; NULL when that no longer fits."""
    return F.when(number.cast("double") < F.lit(2.0 ** 63), number.cast("double").cast("long"))


def changed_numbers(texts: DataFrame) -> DataFrame:
    """(legacy_cc_num, cc_num): the card numbers in ``texts`` (cc_num) that a float changes, by what it makes of them.

    Where several known numbers give the same float, the original cannot be told and there is no row.
    """
    # A card has many transactions, and each way to write its number is read once.
    numbers = texts.select("cc_num").distinct().select(lenient_parts("cc_num").alias("parts")).select(lenient_from_parts(F.col("parts"))["value"].alias("number"))
    long = numbers.where((F.col("number") >= EXACT_BELOW) | (F.col("number") <= -EXACT_BELOW))
    known = long.groupBy(through_double(F.col("number")).alias("legacy_cc_num")).agg(F.min("number").alias("cc_num"), F.max("number").alias("largest"))
    return known.where("cc_num = largest AND cc_num <> legacy_cc_num").drop("largest")


def restored_rows(raw: DataFrame, changed: DataFrame) -> DataFrame:
    """(id, legacy_cc_num, cc_num) of the rows whose number can be restored."""
    return raw.select("id", F.col("cc_num").alias("legacy_cc_num")).join(changed, "legacy_cc_num").select("id", "legacy_cc_num", "cc_num")


def with_restored_numbers(raw: DataFrame, changed: DataFrame) -> DataFrame:
    """``raw`` with those numbers put right and everything else as it was."""
    known = changed.select(F.col("legacy_cc_num").alias("_legacy"), F.col("cc_num").alias("_restored"))
    return raw.join(known, F.col("cc_num") == F.col("_legacy"), "left").withColumn("cc_num", F.coalesce("_restored", "cc_num")).select(*raw.columns)
