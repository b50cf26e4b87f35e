"""Feature stores: append-only snapshots, versioned by the run instant.

Each run writes its own folder ``run_id=<instant>``, partitioned by quarter
label, so a retried run replaces a half-written attempt, a repeated run instant
adds nothing, and lookups by quarter prune folders. A run marks each label once
its rows are in place; readers see marked labels only. Earlier stores (plain
Parquet tables) can be attached read-only as base locations.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.times import as_naive, ntz_literal
from cardlake.operators.lookup import latest_run
from cardlake.schemas import QUARTER_SNAPSHOT_SCHEMA, STATE_SNAPSHOT_SCHEMA
from cardlake.session import checkpointed, file_names, matching_paths, write_marker

RUN_COLUMN = "run_id"
MARKERS = "_finished"  # a hidden folder with one empty file per finished label


def run_token(run_ts: dt.datetime | str) -> str:
    return as_naive(run_ts).strftime("%Y%m%dT%H%M%S%f")


class SnapshotStore:
    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, run_col: str,
                 label_col: str, base: tuple[str, ...] = ()):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.run_col = run_col
        self.label_col = label_col
        self.base = tuple(base)

    @classmethod
    def state_store(cls, spark: SparkSession, location: str, base: tuple[str, ...] = ()) -> "SnapshotStore":
        """Variant A: features per category and state, labelled with the run's quarter."""
        return cls(spark, location, STATE_SNAPSHOT_SCHEMA, "batch_run_ts", "quarter_label", base)

    @classmethod
    def quarter_store(cls, spark: SparkSession, location: str, base: tuple[str, ...] = ()) -> "SnapshotStore":
        """Variant B: features per category for the quarter each run names."""
        return cls(spark, location, QUARTER_SNAPSHOT_SCHEMA, "run_timestamp", "batch_quarter", base)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _stored(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self._conform(self.spark.read.schema(self.schema).option("basePath", self.location).parquet(*folders))

    def _finished(self, run: str = "*") -> list[str]:
        """The folders (run, then label) that were written completely, oldest run first."""
        marked = {tuple(path.split("/")[-3::2]) for path in matching_paths(self.spark, f"{self.location}/{RUN_COLUMN}={run}/{MARKERS}/*")}
        folders = matching_paths(self.spark, f"{self.location}/{RUN_COLUMN}={run}/{self.label_col}=*")
        return [path for path in folders if (path.split("/")[-2], path.rpartition("=")[2]) in marked]

    def _base(self) -> list[DataFrame]:
        return [self._conform(self.spark.read.parquet(path)) for path in self.base]

    def read(self) -> DataFrame:
        """The rows of all finished runs."""
        return reduce(DataFrame.unionByName, [*self._base(), self._stored(self._finished())])

    def read_latest(self) -> DataFrame:
        """The rows of the newest run. Among this location's runs the folder names tell it, so older ones are not read."""
        finished = self._finished()
        newest = [path for path in finished if path.split("/")[-2] == finished[-1].split("/")[-2]]
        rows = reduce(DataFrame.unionByName, [*self._base(), self._stored(newest)])
        return latest_run(rows, self.run_col) if self.base else rows

    def run_path(self, run_ts: dt.datetime | str) -> str:
        return f"{self.location}/{RUN_COLUMN}={run_token(run_ts)}"

    def finished_labels(self, run_ts: dt.datetime | str) -> set[str]:
        """The quarter labels that this run has written completely, base tables included.

        A run marks each label only after its rows are in place, so what a
        crashed attempt left behind does not count.
        """
        found = file_names(self.spark, f"{self.run_path(run_ts)}/{MARKERS}")
        for path in self.base:
            rows = self.spark.read.parquet(path).where(F.col(self.run_col) == ntz_literal(run_ts))
            found |= {row[0] for row in rows.select(self.label_col).distinct().collect()}
        return found

    def append(self, rows: DataFrame, run_ts: dt.datetime | str, label: str | None = None) -> DataFrame:
        """Append one run's rows for the quarter labels it has not finished yet; return what was appended.

        ``label`` says that all rows have this one label, which saves computing
        them when it is finished. An unfinished label's rows are replaced.
        """
        finished = self.finished_labels(run_ts)
        if label in finished:
            return self.spark.createDataFrame([], self.schema)
        missing = self._conform(rows).where(~F.col(self.label_col).isin(*finished)) if finished else self._conform(rows)
        (missing.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.label_col)
         .parquet(self.run_path(run_ts)))
        written = self._stored(matching_paths(self.spark, f"{self.run_path(run_ts)}/{self.label_col}=*"))
        new = {row[0] for row in written.select(self.label_col).distinct().collect()} - finished
        for name in sorted(new | ({label} if label else set())):
            write_marker(self.spark, f"{self.run_path(run_ts)}/{MARKERS}/{name}")
        return written.where(F.col(self.label_col).isin(*new))

    def append_runs(self, rows: DataFrame) -> DataFrame:
        """Append many runs in one write, each under its own instant; return what was appended.

        Instants that the store holds already are left alone. ``rows`` are small: features, not transactions.
        """
        missing = checkpointed(self._conform(rows).join(self.read().select(self.run_col).distinct(), self.run_col, "left_anti"))
        token = F.date_format(self.run_col, "yyyyMMdd'T'HHmmssSSSSSS")
        (missing.select(*self.columns, token.alias(RUN_COLUMN)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN_COLUMN, self.label_col).parquet(self.location))
        for run_id, label in missing.select(token, self.label_col).distinct().collect():
            write_marker(self.spark, f"{self.location}/{RUN_COLUMN}={run_id}/{MARKERS}/{label}")
        return missing.select(*self.columns)

    def read_run(self, run_ts: dt.datetime | str, label: str | None = None) -> DataFrame:
        """The finished rows of one run, of one label or of all."""
        rows = self._stored(self._finished(run_token(run_ts)))
        return rows if label is None else rows.where(F.col(self.label_col) == F.lit(label))
