"""Running totals over a globally ordered key, without moving every row into one task.

A window with an ``orderBy`` and no ``partitionBy`` sends the whole table to a single task. Instead the
rows are range-partitioned by the key (sampled boundaries, so partitions stay balanced), each partition's
totals are summed (one row per partition: a table bounded by the partition count, broadcast back), and
each row adds the totals of all earlier partitions to its running sum inside its own partition.

Spark samples the boundaries anew whenever such a partitioning runs, so the rows are written once with the
number of their partition, and totals and running sums are both read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources import store


def running_totals(df: DataFrame, order: str, values: list[str], descending: bool = False,
                   partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + v`` = sum of ``v`` over all rows up to and including this one in ``order``.

    ``order`` must be unique per row (aggregate ties first). ``partitions`` defaults to the session's
    shuffle partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order).desc() if descending else F.col(order).asc()
    ranged = store(df.repartitionByRange(n, key).withColumn("__part", F.spark_partition_id()), "ranged-rows")
    totals = ranged.groupBy("__part").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", *[F.coalesce(F.sum(f"__t_{v}").over(earlier), F.lit(0)).alias(f"__o_{v}")
                                        for v in values])
    inside = Window.partitionBy("__part").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_run = ranged.select("*", *[F.sum(v).over(inside).alias(f"__r_{v}") for v in values])
    joined = with_run.join(F.broadcast(offsets), "__part", "left")
    return joined.select(
        *df.columns, *[(F.col(f"__r_{v}") + F.col(f"__o_{v}")).alias(prefix + v) for v in values]
    )


def running_totals_by_entity(df: DataFrame, entity: str | list[str], ts: str, order: list[str], values: list[str],
                             bucket_hours: float = 24.0, prefix: str = "cum_", count_as: str | None = None) -> DataFrame:
    """Per entity: ``prefix + v`` = sum of ``v`` over the entity's rows up to and including this one.

    Rows are ordered by ``order``, whose first column is the time ``ts`` and which must order an entity's
    rows totally. Each entity's timeline is cut into buckets of ``bucket_hours``: running sums inside a
    bucket come from a window over ``(entity, bucket)``, and the totals of the entity's earlier buckets
    (one summary row per entity and bucket) are added on. So no entity, however many rows it holds, is
    one task. ``count_as`` adds the running row count (the row's position in the order, from 1). ``entity``
    may be several key columns.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    width = int(round(bucket_hours * 3_600_000_000))
    us = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col(ts).cast("timestamp_ntz"))
    rows = df.withColumn("__us", us).withColumn("__b", F.expr(f"(__us - pmod(__us, {width})) div {width}"))
    sums = [*values] + ["__one"]
    rows = rows.withColumn("__one", F.lit(1).cast("long"))
    bucket = Window.partitionBy(*keys, "__b")
    inside = bucket.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Running sums and whole-bucket totals from one window pass; the per-bucket summary is taken from it, so
    # the input is read once.
    with_run = rows.select("*", *[F.sum(v).over(inside).alias(f"__r_{v}") for v in sums],
                           *[F.sum(v).over(bucket).alias(f"__a_{v}") for v in sums])
    totals = with_run.groupBy(*keys, "__b").agg(*[F.first(f"__a_{v}").alias(f"__t_{v}") for v in sums])
    earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "__b", *[F.coalesce(F.sum(f"__t_{v}").over(earlier), F.lit(0)).alias(f"__o_{v}")
                                             for v in sums])
    joined = with_run.join(offsets, [*keys, "__b"], "left")
    out = [*df.columns, *[(F.col(f"__r_{v}") + F.col(f"__o_{v}")).alias(prefix + v) for v in values]]
    if count_as:
        out.append((F.col("__r___one") + F.col("__o___one")).alias(count_as))
    return joined.select(*out)
