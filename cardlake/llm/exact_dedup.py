"""Find texts that are equal but for white space, with an extendible-hash index.

The directory maps the leading bits of a text's 64-bit key to a bucket. A bucket with
too many keys is split by one more bit, and the directory doubles when the deepest
bucket is split. Every row finds its bucket in the directory. Each task owns a range of
buckets and keys, settles which row stays for each text, and writes its part of the
index to the shared folder. Texts whose keys collide form a chain and are told apart by
their SHA-256 bytes, so texts themselves are never shuffled.

Copies are combined in parts before they reach the owner of their bucket, so a group
that holds a large share of all rows arrives as at most ``PARTS`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import SPACE_CLASS, stored, text_or_empty

DIRECTORY_BITS = 16
PARTS = 64


def exact_dedup(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bucket_entries: int = 1 << 18
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points stays, then the smallest
    id. A NULL text counts as empty. Rows with a NULL id are grouped too, and
    stay only if their group has no other id at the same length. Rows that
    repeat the id of the row that stays are kept with it.
    """
    text = text_or_empty(docs, text_column)
    rows = stored(
        docs.select(
            docs[id_column].alias("doc_id"),
            F.char_length(text).alias("n_chars"),
            F.sha2(F.regexp_replace(text, f"[{SPACE_CLASS}]+", ""), 256).alias("text_sha256"),
        ).withColumn("key", F.xxhash64("text_sha256")),
        "dedup-rows",
    )
    placed = in_buckets(rows, bucket_entries)
    same_bytes = F.filter("chain", lambda entry: entry["text_sha256"] == F.col("text_sha256"))[0]
    found = placed.join(build_index(placed), ["bucket", "key"]).withColumn("entry", same_bytes)
    return found.select(
        "doc_id", "entry.keep_id", "entry.group_size", F.col("doc_id").eqNullSafe(F.col("entry.keep_id")).alias("kept"), "text_sha256"
    )


def in_buckets(rows: DataFrame, bucket_entries: int) -> DataFrame:
    """``rows`` with the ``bucket`` that the directory gives for their ``key``."""
    cell = _leading_bits(F.col("key"), F.lit(DIRECTORY_BITS))
    # Estimated counts do: they only decide how far buckets are split.
    keys = rows.groupBy(cell.alias("cell")).agg(F.approx_count_distinct("key", 0.1).alias("count"))
    spare = F.lit(DIRECTORY_BITS) - F.col("depth")
    directory = _directory(keys, bucket_entries).select("cell", F.call_function("shiftleft", _prefix(), spare).alias("bucket"))
    return rows.withColumn("cell", cell).join(F.broadcast(directory), "cell").drop("cell")


def build_index(placed: DataFrame) -> DataFrame:
    """The stored index (bucket, key, chain): for each text of a chain its SHA-256, the id that stays and the number of rows."""
    best = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    parts = stored(
        placed.groupBy("bucket", "key", "text_sha256", part).agg(F.min(best).alias("best"), F.count("*").alias("copies")), "dedup-parts"
    )
    # The owner of a range has all parts of its texts, so neither grouping moves rows again.
    owned = parts.repartitionByRange("bucket", "key")
    texts = owned.groupBy("bucket", "key", "text_sha256").agg(F.min("best")["doc_id"].alias("keep_id"), F.sum("copies").alias("group_size"))
    chains = texts.groupBy("bucket", "key").agg(F.collect_list(F.struct("text_sha256", "keep_id", "group_size")).alias("chain"))
    return stored(chains.sortWithinPartitions("bucket", "key"), "dedup-index")


def _leading_bits(key: Column, bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", key, (F.lit(64) - bits).cast("int")).cast("long")


def _prefix() -> Column:
    """The bits that the keys of a cell's bucket have in common."""
    return F.call_function("shiftright", F.col("cell"), F.lit(DIRECTORY_BITS) - F.col("depth"))


def _directory(cells: DataFrame, bucket_entries: int) -> DataFrame:
    """The depth of the bucket of each of the at most 2^DIRECTORY_BITS cells.

    All buckets start at depth 0. While any holds more than ``bucket_entries``
    entries, the overfull ones are split by one more bit.
    """
    directory = stored(cells.withColumn("depth", F.lit(0)), "dedup-directory")
    prefix = _prefix().alias("prefix")
    while True:
        overfull = (
            directory.where(F.col("depth") < DIRECTORY_BITS)
            .groupBy("depth", prefix)
            .agg(F.sum("count").alias("entries"))
            .where(F.col("entries") > bucket_entries)
            .drop("entries")
        )
        if overfull.isEmpty():
            return directory.select("cell", "depth")
        split = directory.withColumn("prefix", prefix).join(
            F.broadcast(overfull.withColumn("full", F.lit(1))), ["depth", "prefix"], "left"
        )
        directory = stored(
            split.select("cell", "count", (F.col("depth") + F.coalesce("full", F.lit(0))).alias("depth")),
            "dedup-directory",
        )
