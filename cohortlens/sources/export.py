"""Loading a CSV export of the hospital tables: typed tables, rejected lines, and a report of what arrived.

An export is a folder with one CSV file or folder per table, ``<export>/<name>.csv``, each file with a header.
Quotes inside a text are doubled, and a quoted text may span lines. A file with such texts cannot be split, so
large tables should come as folders of many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import discard, store, write_table

RAW = "__raw"
CSV_OPTIONS = {
    "header": True, "multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_export_table(spark: SparkSession, export: str, name: str) -> DataFrame:
    """One table of an export with its fixed schema; ``__raw`` holds the whole text of a line that does not fit it.

    An empty field is null. A line with a field of another type, or with too many or too few fields, does not fit.
    """
    schema = StructType([*SCHEMAS[name].fields, StructField(RAW, StringType())])
    return spark.read.schema(schema).options(
        **CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW, enforceSchema=False,
    ).csv(f"{export.rstrip('/')}/{name}.csv")


def column_report(loaded: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """One row per column of a loaded table: lines loaded and rejected, nulls and distinct values."""
    columns = loaded.columns
    counts = loaded.agg(F.count(F.lit(1)).alias("n_loaded"), *[F.count(c).alias(f"__n_{c}") for c in columns],
                        *[F.countDistinct(c).alias(f"__d_{c}") for c in columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col("n_loaded") - F.col(f"__n_{c}")).alias("n_null"),
                               F.col(f"__d_{c}").alias("n_distinct")) for c in columns])
    n_rejected = rejected.where(F.col("table_name") == name).agg(F.count(F.lit(1))).scalar()
    return counts.select("n_loaded", F.explode(cells).alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "n_loaded", n_rejected.alias("n_rejected"), "c.n_null", "c.n_distinct")


def load_export(spark: SparkSession, export: str, out_dir: str) -> DataFrame:
    """Load every table of an export and report what arrived per table and column.

    Writes ``<out_dir>/<table>`` for each table and ``<out_dir>/rejected_lines`` ``(table_name, line)``.
    """
    base = out_dir.rstrip("/")
    parsed = {name: store(read_export_table(spark, export, name), f"export-{name}") for name in SCHEMAS}
    loaded, refused = {}, None
    for name, rows in parsed.items():
        loaded[name] = write_table(rows.where(F.col(RAW).isNull()).drop(RAW), f"{base}/{name}")
        lines = rows.where(F.col(RAW).isNotNull()).select(F.lit(name).alias("table_name"), F.col(RAW).alias("line"))
        refused = lines if refused is None else refused.unionByName(lines)
    rejected = write_table(refused, f"{base}/rejected_lines")
    for rows in parsed.values():
        discard(rows)
    report = None
    for name, rows in loaded.items():
        part = column_report(rows, rejected, name)
        report = part if report is None else report.unionByName(part)
    return report
