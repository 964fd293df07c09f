"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots (thousands), bytes are summed per slot, and a small versioned
map says which shard holds which slot. Rebalancing edits the map: only the records of moved slots change
shard. The map has one row per slot, so planning never sees a record.

Records whose key columns are all equal share a slot. Null keys are hashed like any value.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """The fixed slot of a record, from 0 to ``slots - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str) -> DataFrame:
    """Rows and bytes per slot: (slot, rows, bytes), at most one row per slot."""
    return records.groupBy(F.col(slot).alias("slot")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes"))


def even_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The first map: slots dealt to shards in turn. Entry i is the shard of slot i."""
    return [slot % shards for slot in range(slots)]


def rebalance(slot_map: list[int], size: dict[int, int], shards: int) -> list[int]:
    """Edit a map until no move or exchange of slots between the fullest and emptiest shard evens them out.

    ``size`` gives the bytes per slot (absent: empty). Each edit moves one slot from the fullest to the emptiest
    shard, or exchanges one for a smaller one, choosing the pair nearest to half their difference. Every edit
    lowers the sum of squared shard sizes, so it ends.
    """
    held = [[] for _ in range(shards)]
    for slot, shard in enumerate(slot_map):
        if size.get(slot, 0):
            held[shard].append((size[slot], slot))
    for own in held:
        own.sort()
    total = [sum(b for b, _ in own) for own in held]
    edited = list(slot_map)
    while shards > 1:
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        best = None
        for back in [(0, -1), *held[empty]]:
            at = bisect_left(held[full], (back[0] + gap / 2, -1))
            for out in held[full][max(0, at - 1):at + 1]:
                moved = out[0] - back[0]
                if 0 < moved < gap and (best is None or abs(moved - gap / 2) < best[0]):
                    best = (abs(moved - gap / 2), out, back)
        if best is None:
            break
        _, out, back = best
        for item, source, target in ((out, full, empty), (back, empty, full)):
            if item[1] >= 0:
                held[source].remove(item)
                held[target].insert(bisect_left(held[target], item), item)
                total[source] -= item[0]
                total[target] += item[0]
                edited[item[1]] = target
    return edited


def save_map(spark: SparkSession, slot_map: list[int], path: str, version: int) -> None:
    """Store one version of the map below ``path``: (slot, shard), one row per slot. Versions are never rewritten."""
    shard = F.split(F.lit(",".join(map(str, slot_map))), ",")[F.col("id").cast("int")].cast("int")
    rows = spark.range(0, len(slot_map), 1, 1).select(F.col("id").cast("int").alias("slot"), shard.alias("shard"))
    rows.write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One stored version of the map, the newest by default: (slot, shard, version)."""
    stored = spark.read.schema("slot int, shard int, version int").parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version)


def rebalance_stored(sizes: DataFrame, path: str, shards: int, slots: int = SLOTS) -> int:
    """Rebalance the newest stored map on measured slot sizes and store the result as the next version.

    Without a stored map, version 1 is the even deal. Returns the new version. ``sizes`` is (slot, bytes); the
    slot count bounds what reaches the driver.
    """
    spark = sizes.sparkSession
    try:
        old = {r["slot"]: (r["shard"], r["version"]) for r in load_map(spark, path).collect()}
        version, slot_map = old[0][1], [old[s][0] for s in range(slots)]
    except Exception as error:  # only a missing map starts a new one
        if "PATH_NOT_FOUND" not in str(error):
            raise
        version, slot_map = 1, even_map(shards, slots)
        save_map(spark, slot_map, path, version)
    measured = {r["slot"]: r["bytes"] for r in sizes.select("slot", "bytes").collect()}
    save_map(spark, rebalance(slot_map, measured, shards), path, version + 1)
    return version + 1


def place(records: DataFrame, slot: str, slot_map: DataFrame) -> DataFrame:
    """Set the ``shard`` of each record. The map has one row per slot, so it is sent to every task."""
    chosen = slot_map.select(F.col("slot").alias("__slot"), "shard")
    return records.drop("shard").join(F.broadcast(chosen), F.col(slot) == F.col("__slot")).drop("__slot")


def position_in_shard(placed: DataFrame, slot: str, order: list[str], out: str) -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    A row's position is the number of rows in its shard's earlier slots plus its rank within its own slot, so
    the largest group that is sorted together is one slot and not one shard.
    """
    from pyspark.sql import Window

    counts = placed.groupBy("shard", F.col(slot).alias("__s")).agg(F.count(F.lit(1)).alias("__n"))
    before = counts.select("__s", F.coalesce(F.sum("__n").over(
        Window.partitionBy("shard").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    rank = F.row_number().over(Window.partitionBy(slot).orderBy(*order)) - 1
    return (placed.withColumn("__rank", rank).join(F.broadcast(before), F.col(slot) == F.col("__s"))
            .withColumn(out, (F.col("__before") + F.col("__rank")).cast("long")).drop("__s", "__before", "__rank"))
