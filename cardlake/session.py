"""Session-level helpers: the shared work folder and file-system checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class SharedFolderMissing(RuntimeError):
    """A cluster session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session that names none gets a fresh local folder,
    registered as its checkpoint folder; on a cluster a machine-local folder
    would not be visible to the executors, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise SharedFolderMissing(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="cardlake-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def file_names(spark: SparkSession, path: str) -> set[str]:
    """The names directly below ``path``; none when it does not exist."""
    fs, hpath = _fs(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in order of name."""
    fs, hpath = _fs(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, read by the Spark driver."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small text file in place as a whole: it is written beside its place and then renamed."""
    fs, hpath = _fs(spark, path)
    _, beside = _fs(spark, f"{path}.{uuid.uuid4().hex}.new")
    stream = fs.create(beside, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(beside, hpath):
        raise OSError(f"{path} could not be put in place")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, lineage cut.

    The rows are cached while the checkpoint is written, so the checkpoint job
    reads them instead of computing ``df`` a second time; the cache is dropped
    afterwards and later reads come from the checkpoint files, which survive
    lost executors.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row parsing.

    Large inputs already arrive in many splits and pass through untouched. A
    few big files, a topic with few partitions, or a small shuffle output that
    adaptive execution coalesced into one partition would otherwise parse on a
    handful of cores while the rest idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows
