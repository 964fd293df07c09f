"""Incremental event extracts with Structured Streaming.

New event files land in a folder over time, in any order and batch size, with late and re-delivered rows.
The stream keeps the cohort's numeric readings, drops every ``row_id`` it has already emitted, and appends
to a parquet table through Spark's exactly-once file sink:

* progress (which files were read) and the de-duplication state (the ``row_id`` values emitted so far) live
  in the query checkpoint, so a stopped or crashed run resumes where the last committed batch ended;
* the file sink commits each batch in its ``_spark_metadata`` log, so a batch that is retried after a
  failure never shows twice to readers of the table;
* no watermark is set: a row may arrive arbitrarily late and is still kept. The state therefore holds one
  key per emitted row; it is partitioned by ``row_id`` across the shuffle partitions (use the RocksDB state
  store provider for large extracts).

The cohort side is a static table joined to every micro-batch (Spark broadcasts it only when its measured
size is under the broadcast threshold, and shuffles otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions import plain_number
from cohortlens.sources.tables import is_file


def chart_stream_rows(stream: DataFrame) -> DataFrame:
    """``(row_id, hadm_id, item, charttime, value)`` of all readings with a number, each row_id once."""
    rows = stream.select(
        "row_id", "hadm_id", F.col("itemid").cast("string").alias("item"), "charttime",
        plain_number("value").alias("value"),
    ).where(F.col("hadm_id").isNotNull() & F.col("value").isNotNull() & F.col("charttime").isNotNull())
    return rows.dropDuplicates(["row_id"]).select("row_id", "hadm_id", "item", "charttime", "value")


def run_chart_extract_stream(spark: SparkSession, source: str, schema: StructType, sink: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the incremental chart extract from the event files under ``source`` (a folder or one file).

    With ``available_now`` the query processes every file present at start (in as many micro-batches as
    ``max_files_per_trigger`` allows) and stops; otherwise it keeps polling for new files. Returns the
    ``StreamingQuery``; the appended table is readable at ``sink`` with ``spark.read.parquet``.
    """
    reader = spark.readStream.schema(schema)
    if is_file(spark, source):
        # A file source watches a folder: watch the file's folder for that one name.
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = chart_stream_rows(reader.parquet(source))
    writer = (
        rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)
