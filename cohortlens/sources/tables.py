"""Readers and writers for the hospital tables.

A data set is a folder holding one parquet file (or folder) per table, ``<root>/<name>.parquet``. Every
read applies the fixed schema from :mod:`cohortlens.sources.schemas`.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import shared_dir
from cohortlens.sources.schemas import SCHEMAS


# The run folder behind every table that this process has written.
_written: WeakKeyDictionary = WeakKeyDictionary()

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data set with its fixed schema (parquet; no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """Lazy accessor for the tables of one data set folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet into a new run folder under ``path`` and return the written table.

    Reading the written files back cuts the lineage: later steps start from the stored table instead of
    recomputing the whole plan, and a lost executor only costs the tasks of the current stage. Every call has a
    folder of its own, so tables returned by earlier calls stay readable and two jobs never overwrite each
    other; :func:`read_latest` finds the newest complete run.
    """
    run = f"{path.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # The shuffles below a written table are never read again, so their files are freed with the write.
    session = df.sparkSession
    before = session.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    session.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        writer.parquet(run)
    finally:
        session.conf.set(SHUFFLE_CLEANUP_CONF, before)
    table = df.sparkSession.read.schema(df.schema).parquet(run)
    _written[table] = run
    return table


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and return the written table."""
    return write_table(df, f"{shared_dir(df.sparkSession)}/cohortlens-steps/{name}")


def discard(table: DataFrame) -> None:
    """Delete an intermediate table that :func:`store` returned, once everything built on it is written."""
    fs, folder = _file_system(table.sparkSession, _written.pop(table))
    fs.delete(folder, True)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (not a folder), on any Hadoop-compatible file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete table written to ``path`` by :func:`write_table`, or None.

    A run counts once its ``_SUCCESS`` marker exists, so what a failed job left behind is never read.
    """
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return None
    runs = sorted((s.getPath().toString() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("run-")),
                  reverse=True)
    done = next((r for r in runs if fs.exists(_file_system(spark, r + "/_SUCCESS")[1])), None)
    return None if done is None else spark.read.parquet(done)


def build_or_reuse(spark: SparkSession, path: str, build) -> DataFrame:
    """Return the newest complete table at ``path``; build it with ``build()`` and write it when there is none."""
    found = read_latest(spark, path)
    return write_table(build(), path) if found is None else found
