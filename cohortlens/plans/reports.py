"""Descriptive reports over admissions: two-way shares and the ROC curve of a lab score against death."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.roc import roc_points
from cohortlens.sources import Tables

CREATININE_ITEM = 410012


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts per (row, col) value with row and population percentages; absent combinations give zeros.

    The grid is every row value x every column value seen (both small: category levels). Counting runs as a
    partial aggregate; the grid of levels is expanded from two sorted arrays, not a join of the data.
    """
    counts = df.groupBy(row, col).agg(F.count("*").alias("n"))
    rows_seen = counts.agg(F.array_sort(F.collect_set(row)).alias("v")).scalar()
    cols_seen = counts.agg(F.collect_set(F.struct(F.col(col).alias("c"))).alias("v")).scalar()
    grid = df.sparkSession.range(1).select(F.explode(rows_seen).alias(row)).select(
        row, F.explode(cols_seen).alias("__c")
    ).select(row, F.col("__c.c").alias(col))
    # Null-safe on the column value: a null level is a level of its own.
    g, c = grid.alias("g"), counts.alias("c")
    cond = (F.col(f"g.{row}") == F.col(f"c.{row}")) & F.col(f"g.{col}").eqNullSafe(F.col(f"c.{col}"))
    full = g.join(c, cond, "left").select(
        F.col(f"g.{row}").alias(row), F.col(f"g.{col}").alias(col), F.coalesce("c.n", F.lit(0)).cast("long").alias("n")
    )
    row_total = F.sum("n").over(Window.partitionBy(row))
    everyone = counts.agg(F.sum("n")).scalar()
    return full.select(
        row, col, "n",
        F.coalesce(100.0 * F.col("n") / row_total, F.lit(0.0)).alias("row_pct"),
        F.coalesce(100.0 * F.col("n") / everyone, F.lit(0.0)).alias("population_pct"),
    )


def crosstab_shares(spark: SparkSession, root: str) -> DataFrame:
    """Admission type by in-hospital death: counts, row and population percentages."""
    adm = Tables(spark, root).admissions.where(F.col("admission_type").isNotNull())
    return crosstab(adm.select("admission_type", "hospital_expire_flag"), "admission_type", "hospital_expire_flag")


def max_creatinine_vs_death(lab_events: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per admission: the maximum creatinine result (score) and the in-hospital death flag (label)."""
    score = (
        lab_events.where((F.col("itemid") == CREATININE_ITEM) & F.col("valuenum").isNotNull()
                         & F.col("hadm_id").isNotNull())
        .groupBy(F.col("hadm_id").cast("long").alias("hadm_id")).agg(F.max("valuenum").alias("score"))
    )
    return score.join(admissions.select("hadm_id", F.col("hospital_expire_flag").alias("label")), "hadm_id")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC points and area of the maximum creatinine per admission against in-hospital death."""
    t = Tables(spark, root)
    return roc_points(max_creatinine_vs_death(t.lab_events, t.admissions))
