"""Session helpers: a local session for tests and tools, and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Session setting naming the folder jobs write their tables to (default: under spark.checkpoint.dir).
OUTPUT_DIR_CONF = "spark.cohortlens.output.dir"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cohortlens") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    It is read from the session. Only a local session may go without it: then a folder under the system temp
    dir is chosen and registered. On a cluster such a folder would be a different disk on every machine, so a
    session without the setting is refused.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and every executor can reach")
        import tempfile

        value = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def output_dir(spark: SparkSession, source_root: str, out_dir: str | None = None) -> str:
    """Folder for the tables a job writes for one source data set.

    The folder is keyed by the source path, so extracts built from one data set are never reused for another.
    A path with a scheme is taken as given; only a plain local path is made absolute.
    """
    base = out_dir or spark.conf.get(OUTPUT_DIR_CONF, None) or (shared_dir(spark) + "/cohortlens-output")
    source = source_root.rstrip("/") if "://" in source_root else os.path.abspath(source_root)
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{key}"
