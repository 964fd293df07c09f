"""Mixing sources to target sizes with hash thresholds.

Each document has a 48-bit hash of its id and text. A source whose target is 1.3 times its size takes every
document once and those whose hash lies below a threshold once more. The threshold comes from histograms:
sizes are summed per source and hash bucket, the bucket in which the running sum crosses the budget is found,
and only that bucket is split into finer ones. No document is sorted, and a larger budget always contains a
smaller one.

Defined cases: a null source is a source of its own, the last one; a document without words has size 0; equal
rows have one hash and are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources import store

LEVEL_BITS, LEVELS = 12, 4
HASH_BITS = LEVEL_BITS * LEVELS
WEIGHTS = (3.0, 1.0, 2.0)
SHARE, MOST = 1.5, 2.0


def mix_hash(*keys: str) -> Column:
    """The hash that thresholds are compared with, from 0 to 2^48 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - HASH_BITS)


def source_targets(measured: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Target size per source: (source, source_size, target).

    Sources in code-point order (null last) get the weights in turn and share ``share`` times the whole size. A
    target stops at ``most`` times its source's size and the excess goes to the others by weight. With sources
    ordered by cap per unit of weight, the capped ones are a prefix, so the fixed point is found with running
    sums instead of rounds.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, len(weights)).cast("int") + 1)
    everything = Window.partitionBy()
    filling = Window.orderBy("__level", F.col("source").asc_nulls_last())
    capped = (
        sizes.withColumn("__w", weight).withColumn("__cap", most * F.col("source_size"))
        .withColumn("__level", F.col("__cap") / F.col("__w"))
        .withColumn("__rest", F.sum("__w").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("__used", F.coalesce(F.sum("__cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("__fill", (share * F.sum("source_size").over(everything) - F.col("__used")) / F.col("__rest"))
    )
    # The first source whose cap lies above the common level ends the capped prefix.
    level = F.min(F.when(F.col("__level") >= F.col("__fill"), F.struct("__level", (-F.col("__rest")).alias("__place"), "__fill"))).over(everything)["__fill"]
    target = F.least("__cap", F.coalesce(level * F.col("__w"), F.col("__cap")))
    return capped.select("source", "source_size", target.alias("target"))


def thresholds(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``copies`` taken of every document, and the hash ``below`` which one more copy is taken.

    ``measured`` is (source, size, hash). Returns (source, source_size, target, copies, below).
    """
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    state = store(
        targets.withColumn("copies", copies).withColumn("below", F.lit(0).cast("long"))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size")), "mix-budgets")
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * LEVEL_BITS
        open_now = state.select(F.col("source").alias("__source"), F.col("below").alias("__below"), "left")
        bucket = F.shiftright("hash", shift)
        inside = F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("__below", shift + LEVEL_BITS)
        histogram = (
            measured.join(open_now, F.col("source").eqNullSafe(F.col("__source")) & inside & (F.col("left") > 0))
            .groupBy("__source", bucket.alias("__bucket")).agg(F.sum("size").alias("__size"), F.first("left").alias("__left"))
        )
        upto = F.sum("__size").over(Window.partitionBy("__source").orderBy("__bucket"))
        crossing = (
            histogram.withColumn("__upto", upto).where(F.col("__upto") > F.col("__left"))
            .groupBy("__source").agg(F.min(F.struct("__bucket", "__upto", "__size")).alias("__at"))
        )
        crossed = state.join(crossing, F.col("source").eqNullSafe(F.col("__source")), "left")
        left = F.col("left") - F.col("__at.__upto") + F.col("__at.__size")
        start = F.shiftleft(F.col("__at.__bucket"), shift)
        if level == LEVELS:  # one hash value is left: take it if that comes nearer to the budget
            start = start + (2 * left >= F.col("__at.__size")).cast("long")
        state = store(crossed.select(
            "source", "source_size", "target", "copies", F.coalesce(start, "below").alias("below"),
            F.coalesce(left, F.lit(0.0)).alias("left")), f"mix-level-{level}")
    return state.drop("left")


def with_copies(documents: DataFrame, chosen: DataFrame, hashed: Column, out: str) -> DataFrame:
    """Add ``out``: struct(copies, source_size, target), how often the mix takes each document and for which target."""
    rule = chosen.select(F.col("source").alias("__source"), F.struct("copies", "below", "source_size", "target").alias("__rule"))
    taken = F.col("__rule.copies") + (hashed < F.col("__rule.below")).cast("int")
    mixed = documents.join(rule, F.col("source").eqNullSafe(F.col("__source")))
    return mixed.withColumn(out, F.struct(taken.alias("copies"), "__rule.source_size", "__rule.target")).drop("__source", "__rule")
