"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cumulative import running_totals
from cohortlens.sources import store


def grouped_median(rows: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Median of the non-null values of every group (mean of the middle two for an even count): ``(*keys, out)``.

    Values are counted per group first, then ranked in one global order of (group, value) that is spread over
    all tasks, so a group may hold any share of the rows. Groups with a null key have no row.
    """
    counts = rows.where(F.col(value).isNotNull()).dropna(subset=keys).groupBy(*keys, F.col(value).alias("__v")).agg(
        F.count(F.lit(1)).alias("__n"))
    order = F.struct(*keys, "__v")
    ranked = store(running_totals(counts.withColumn("__order", order), "__order", ["__n"]).drop("__order"), "ranked-values")
    # Ranks run through all groups; each group's own begin after its first value's predecessors.
    groups = ranked.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.min(F.col("cum___n") - F.col("__n")).alias("__before"), F.sum("__n").alias("__all"))
    same = [F.col(k) == F.col(f"__{k}") for k in keys]
    last = F.col("cum___n") - F.col("__before")
    first = last - F.col("__n") + 1
    low, high = F.expr("(__all + 1) div 2"), F.expr("__all div 2 + 1")
    middle = ranked.join(groups, same).where((first <= high) & (last >= low))
    return middle.groupBy(*keys).agg(((F.min("__v") + F.max("__v")) / 2).alias(out))
