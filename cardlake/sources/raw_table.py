"""The raw transaction table: append-only, unique on ``trans_num``.

A raw table is a set of read-only base locations (tables loaded earlier, for
example by another system) plus one append location of listed folders
(``sources.folders``). Every load writes one folder:

* half-written loads never show, and a load that runs again replaces its own rows;
* a load can leave its own rows out when it checks which keys are stored.

``compact`` merges the small folders that many loads leave into files by event time, so
that a quarter's rows are found from the files' statistics. It also keeps the keys
of all settled rows in hash buckets, so that a small load compares its keys with the
few buckets they can be in, and with the loads since, instead of the whole history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from cardlake.functions.times import ntz_literal, utc_now
from cardlake.schemas import RAW_COLUMNS, RAW_SCHEMA
from cardlake.session import folder_bytes
from cardlake.sources.folders import ListedFolders, Part

KEY = "trans_num"
LOAD_COLUMN = "load_id"
LOADED_SCHEMA = StructType([*RAW_SCHEMA.fields, StructField(LOAD_COLUMN, StringType())])

BUCKET = "key_bucket"
KEY_BUCKETS = 256
KEY_SCHEMA = StructType([StructField(KEY, StringType()), StructField(LOAD_COLUMN, StringType()), StructField(BUCKET, IntegerType())])
KEY_FOLDERS = 8  # beyond this many, all buckets are written anew

COMPACT_BYTES = 256 << 20  # folders below this size are merged, into files of about this size
FILE_ROWS = 1_000_000  # but a file gets no more rows than this: rows that compress well are large while they are sorted


def conform_raw(df: DataFrame) -> DataFrame:
    """The raw columns in table order and type; missing columns are NULL."""
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def key_bucket(key: str = KEY) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


class RawTable:
    def __init__(self, spark: SparkSession, location: str, base: tuple[str, ...] = ()):
        self.spark = spark
        self.folders = ListedFolders(spark, location)
        self.base = tuple(base)

    def _read(self, parts: list[Part], schema: StructType = LOADED_SCHEMA) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.folders.read(parts, schema)

    def _rows(self) -> list[Part]:
        return [part for part in self.folders.parts() if part.kind == "rows"]

    def read(self) -> DataFrame:
        """All stored rows."""
        tables = [conform_raw(self.spark.read.parquet(path)) for path in self.base]
        if not tables or self._rows():
            tables.append(self.read_appended())
        return reduce(DataFrame.unionByName, tables)

    def read_appended(self) -> DataFrame:
        """Only the rows loads appended at this location, base tables left out."""
        return self._read(self._rows()).select(*RAW_COLUMNS)

    def read_load(self, load_id: str) -> DataFrame:
        own = [part for part in self._rows() if load_id in part.loads]
        return self._read(own).where(F.col(LOAD_COLUMN) == load_id).select(*RAW_COLUMNS)

    def append(self, rows: DataFrame, load_id: str, ingested_at: dt.datetime | None) -> DataFrame:
        """Write ``rows`` as load ``load_id`` stamped ``ingested_at``; return them as stored.

        Without ``ingested_at`` the rows keep their own. A load that runs again
        replaces its rows, unless the table was compacted since: those are final.
        """
        parts = self.folders.parts()
        if any(load_id in part.loads and (part.kind == "keys" or len(part.loads) > 1) for part in parts):
            return self.read_load(load_id)
        stamped = conform_raw(rows if ingested_at is None else rows.withColumn("ingested_at", ntz_literal(ingested_at)))
        written = self.folders.write(stamped.withColumn(LOAD_COLUMN, F.lit(load_id)), (load_id,))
        self.folders.publish([part for part in parts if part.kind != "rows" or part.loads != (load_id,)] + [written])
        return self.read_load(load_id)

    def stored_keys(self, keys: DataFrame, without_load: str | None = None) -> DataFrame:
        """Stored rows' non-NULL keys (``trans_num``), at least all those that ``keys`` holds too.

        Settled keys are read from the buckets of ``keys`` only, the loads since from
        their own folders. ``without_load`` leaves one load's rows out.
        """
        parts = self.folders.parts()
        settled = [part for part in parts if part.kind == "keys"]
        known = {name for part in settled for name in part.loads}
        since = [part for part in parts if part.kind == "rows" and not known.issuperset(part.loads)]
        found = [self.spark.read.parquet(path).select(KEY, F.lit(None).cast("string").alias(LOAD_COLUMN)) for path in self.base if path not in known]
        if since or not (found or settled):
            found.append(self._read(since).select(KEY, LOAD_COLUMN))
        if settled:
            buckets = [row[0] for row in keys.select(key_bucket()).distinct().collect()]  # at most KEY_BUCKETS
            found.append(self._read(settled, KEY_SCHEMA).where(F.col(BUCKET).isin(buckets)).select(KEY, LOAD_COLUMN))
        rows = reduce(DataFrame.unionByName, found).where(F.col(KEY).isNotNull())
        if without_load is not None:
            rows = rows.where(~F.col(LOAD_COLUMN).eqNullSafe(F.lit(without_load)))
        return rows.select(KEY)

    def compact(self, target_bytes: int = COMPACT_BYTES) -> int:
        """Merge small folders into files of about ``target_bytes`` and settle all keys; return how many folders were merged.

        Afterwards the number of folders and files follows from the amount of data,
        not from the number of loads. Rows stay as they are. Readers see the old
        folders or the merged one, never both; a job that stops halfway changes nothing.
        """
        parts = self.folders.parts()
        small = [part for part in parts if part.kind == "rows" and part.size < target_bytes]
        if len(small) > 1:
            rows = self._read(small)
            files = max(1, -(-sum(part.size for part in small) // target_bytes), -(-rows.count() // FILE_ROWS))
            order = ["trans_date_trans_time", KEY]
            # The last column parts rows that have neither time nor key.
            dealt = rows.repartitionByRange(files, *order, F.xxhash64("cc_num", "amt", "unix_time")).sortWithinPartitions(*order)
            merged = self.folders.write(dealt, tuple(load for part in small for load in part.loads))
            parts = [part for part in parts if part not in small] + [merged]
            self.folders.publish(parts)
        self._settle_keys(parts)
        return len(small) if len(small) > 1 else 0

    def _settle_keys(self, parts: list[Part]) -> None:
        """Put the keys that are in no bucket yet into buckets."""
        settled = [part for part in parts if part.kind == "keys"]
        if len(settled) >= KEY_FOLDERS:
            parts, settled = [part for part in parts if part.kind != "keys"], []
        known = {name for part in settled for name in part.loads}
        since = [part for part in parts if part.kind == "rows" and not known.issuperset(part.loads)]
        base = [path for path in self.base if path not in known]
        if not since and not base:
            return
        keys = [self.spark.read.parquet(path).select(KEY, F.lit(None).cast("string").alias(LOAD_COLUMN)) for path in base]
        keys.append(self._read(since).where(~F.col(LOAD_COLUMN).isin(*known)).select(KEY, LOAD_COLUMN))
        rows = reduce(DataFrame.unionByName, keys).where(F.col(KEY).isNotNull()).withColumn(BUCKET, key_bucket())
        names = tuple(base) + tuple(load for part in since for load in part.loads if load not in known)
        size = sum(part.size for part in since) + sum(folder_bytes(self.spark, path) for path in base)
        files = max(1, size // COMPACT_BYTES, -(-rows.count() // (4 * FILE_ROWS)))
        dealt = rows.repartitionByRange(files, BUCKET, KEY, LOAD_COLUMN).sortWithinPartitions(BUCKET)
        written = self.folders.write(dealt, names, BUCKET, "keys")
        self.folders.publish(parts + [written])


QUARANTINE_SCHEMA = StructType([
    StructField("id", LongType()),  # numbers the records that were taken over from another quarantine
    StructField(LOAD_COLUMN, StringType()),
    StructField("quarantined_at", TimestampNTZType()),
    StructField("file_name", StringType()),
    StructField("record_no", LongType()),
    StructField("partition_id", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("value", StringType()),
    StructField("reasons", ArrayType(StringType())),
])
QUARANTINE_ORDER = ("id", "quarantined_at", LOAD_COLUMN, "file_name", "record_no", "partition_id", "msg_offset")


class Quarantine:
    """Refused input as message payloads, with its place in the source and the reasons."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folders = ListedFolders(spark, location)

    def write(self, rejects: DataFrame, load_id: str, quarantined_at: dt.datetime | None = None) -> None:
        """Add a load's refused rows; those of an earlier attempt are replaced. Columns that ``rejects`` lacks are NULL."""
        given = {LOAD_COLUMN: F.lit(load_id), "quarantined_at": ntz_literal(quarantined_at or utc_now())}
        given |= {name: F.col(name) for name in rejects.columns}
        rows = rejects.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in QUARANTINE_SCHEMA.fields])
        others = [part for part in self.folders.parts() if part.loads != (load_id,)]
        self.folders.publish(others + [self.folders.write(rows, (load_id,))])

    def read(self) -> DataFrame:
        parts = self.folders.parts()
        if not parts:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.folders.read(parts, QUARANTINE_SCHEMA)

    def keep_only(self, rows: DataFrame) -> None:
        """Replace all that is held by ``rows``, in one step."""
        self.folders.publish([self.folders.write(rows.select(*QUARANTINE_SCHEMA.names), ("kept",))])
