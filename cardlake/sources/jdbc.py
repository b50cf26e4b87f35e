"""Raw table and feature stores held in a relational database, through Spark's JDBC source.

Reads split on a numeric column so the scan runs as ``num_partitions`` parallel
range queries instead of one connection; the database's driver jar must be on
the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources.raw_table import conform_raw


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 64,
                    fetch_size: int = 10_000) -> DataFrame:
    """A table read in parallel ranges of ``partition_column`` (for example a serial id)."""
    options = {**properties, "fetchsize": str(fetch_size)}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=options)


def read_jdbc_raw(spark: SparkSession, url: str, table: str, properties: dict, **ranges) -> DataFrame:
    """The raw transactions of a database table, in the raw-table column order and types."""
    return conform_raw(read_jdbc_table(spark, url, table, properties, **ranges))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    """Append rows to a database table in batched inserts, one connection per task."""
    df.write.jdbc(url, table, mode="append", properties={**properties, "batchsize": str(batch_size)})
