"""Forward as-of pairing within an entity: for each row, the first row at least X later.

Spark has no as-of join. The pairing is split into time buckets of width X per entity, so that neither a
long stay nor an entity holding a large share of all rows becomes one task:

* a row in bucket ``b`` (time ``t``) looks for partners at ``t + X`` or later, which falls in bucket ``b + 1``;
* inside bucket ``b + 1`` the earliest row at or after ``t + X`` is found by a window over the group
  ``(entity, b + 1)``, holding bucket ``b + 1``'s rows and the queries of bucket ``b``. The window is ordered by
  negated time with the frame ``[unbounded preceding, current row]``: on the negated axis that frame holds
  exactly the candidates at or after the query time, and it only grows as the window advances (one pass);
* when bucket ``b + 1`` has no such row, the partner is the first row of the first non-empty bucket from
  ``b + 2`` on: a running minimum over the per-bucket first rows (one summary row per entity and bucket).

The summary is joined back on the same ``(entity, bucket)`` key the window already partitions by, so the
rows are shuffled once. Taking ``min(struct(time, value, ...))`` picks the earliest partner, ties by the
next fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import micros

MICROS_PER_HOUR = 3_600_000_000


def forward_partner(
    df: DataFrame,
    entity: str,
    ts: str,
    carry: list[str],
    hours: float,
    prefix: str = "partner_",
) -> DataFrame:
    """Attach, to every row, the first row of the same entity whose time is at least ``hours`` later.

    ``carry`` lists the columns taken from the partner, in tie-break order after the time: among partner
    candidates at the same time the one with the smallest ``carry`` tuple wins. Partner columns are
    ``prefix + name`` (and ``prefix + ts``); they are null where no such row exists. Rows with a null time
    get no partner and are no one's partner.
    """
    gap = int(round(hours * MICROS_PER_HOUR))
    rows = df.withColumn("__us", micros(ts)).withColumn("__b", F.expr(f"(__us - pmod(__us, {gap})) div {gap}"))
    cand = F.struct(F.col("__us").alias("us"), F.col(ts).alias("ts"), *[F.col(c) for c in carry])
    # Each row once as a query (keyed by the next bucket) and, when timed, once as a candidate of its own
    # bucket: one pass over the input feeds both roles.
    fields = [c for c in df.columns if c != entity]
    as_query = F.struct(*[F.col(c).alias(c) for c in fields], (F.col("__b") + 1).alias("__key"),
                        (-(F.col("__us") + gap)).alias("__o"), F.lit(True).alias("__q"),
                        F.lit(None).cast(rows.select(cand.alias("c")).schema["c"].dataType).alias("__c"))
    as_cand = F.struct(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in fields],
                       F.col("__b").alias("__key"), (-F.col("__us")).alias("__o"), F.lit(False).alias("__q"),
                       cand.alias("__c"))
    roles = F.when(F.col("__us").isNull(), F.array(as_query)).otherwise(F.array(as_query, as_cand))
    both = rows.select(entity, F.explode(roles).alias("__r")).select(entity, "__r.*")
    group = Window.partitionBy(entity, "__key")
    w = group.orderBy("__o").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = both.withColumn("__near", F.min("__c").over(w)).withColumn("__first", F.min("__c").over(group))
    near = windowed.where(F.col("__q"))
    # First row of every (entity, bucket), then the earliest of those from two buckets on (negated bucket axis,
    # frame up to -2), keyed by b + 1 so the join meets the rows on the key they are already partitioned by.
    firsts = windowed.where(F.col("__first").isNotNull()).groupBy(entity, "__key").agg(
        F.min("__first").alias("__first")
    )
    later = Window.partitionBy(entity).orderBy(F.col("__nb")).rangeBetween(Window.unboundedPreceding, -2)
    far = firsts.withColumn("__nb", -F.col("__key")).select(
        entity, (F.col("__key") + 1).alias("__key"), F.min("__first").over(later).alias("__far")
    )
    joined = near.join(far, [entity, "__key"], "left")
    partner = F.coalesce(F.col("__near"), F.col("__far"))
    cols = [F.col(c) for c in df.columns] + [partner["ts"].alias(prefix + ts)] + [
        partner[c].alias(prefix + c) for c in carry
    ]
    return joined.select(*cols)
