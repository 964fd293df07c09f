"""Exact nearest neighbours between two sets of admission vectors, without looking at pairs that can't matter.

Candidates are grouped around pivots, and every group is summed up by the range of each feature in it. From the ranges
follow the least and the greatest distance between a query and any member of a group. So a query knows how far its ``k``
best candidates lie at most, and is sent only to the groups that reach nearer. On clustered data that leaves out most pairs;
where nothing can be ruled out, all pairs are compared.

Inside a group, queries and candidates are hashed into blocks of bounded size. Each pair of blocks meets in one cogrouped
task, which computes its distances with numpy and emits only every query's ``k`` best candidates. A final window keeps the
``k`` best over all groups. Memory per task is bounded by the block size whatever the data size.

Vectors are ``array<double>`` columns of one common length; a missing entry is NaN.
"""

from __future__ import annotations

import math
import sys

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources import store

# The kernels run in Python workers; ship this module's code with them so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2048
GROUP_ROWS = 512  # candidates in a group on average
GROUP_CELLS = 2_000_000  # ranges (groups x features) that the driver holds at most
SLACK = 1 + 1e-9  # bounds are widened by this much against rounding


def _n_blocks(df: DataFrame, block_rows: int) -> int:
    return max(1, math.ceil(df.count() / block_rows))


def _dealt(blocks: Column, seed: int) -> Column:
    """The block that a row's id is dealt to. An int like the block numbers listed on the other side: partners are shuffled by
    both, and equal numbers of different types can go to different tasks."""
    return F.pmod(F.xxhash64("id", F.lit(seed)), blocks).cast("int")


def block_pairs(queries: DataFrame, candidates: DataFrame, kernel, schema: str, block_rows: int = BLOCK_ROWS,
                seed: int = 17, carry: list[str] | None = None) -> DataFrame:
    """Run ``kernel(query_pdf, candidate_pdf) -> pdf`` on every (query block, candidate block) pair.

    Both inputs have columns ``(id, vec)`` plus the ``carry`` columns handed to the kernel. Each query row
    is sent to every candidate block and each candidate row to every query block, so every pair of rows
    meets exactly once.
    """
    carry = carry or []
    nq, nc = _n_blocks(queries, block_rows), _n_blocks(candidates, block_rows)
    q = queries.select(
        "id", "vec", *carry, _dealt(F.lit(nq), seed).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(nc - 1))).alias("cb"),
    )
    # Candidate columns are renamed so a query set derived from the candidates stays distinguishable.
    renamed = {name: f"c_{name}" for name in ["id", "vec", *carry]}
    c = candidates.select(
        *[F.col(name).alias(alias) for name, alias in renamed.items()],
        _dealt(F.lit(nc), seed + 1).alias("cb"),
        F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("qb"),
    )
    back = {alias: name for name, alias in renamed.items()}

    def run(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if len(qpdf) == 0 or len(cpdf) == 0:
            return pd.DataFrame({f.split()[0]: [] for f in schema.split(",")})
        return kernel(qpdf, cpdf.rename(columns=back))

    return q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInPandas(run, schema)


@dataclass
class Groups:
    """Ranges of the observed values per group and feature, and how many members observe it: groups x features."""

    low: np.ndarray
    high: np.ndarray
    observed: np.ndarray
    size: np.ndarray


def _with_groups(candidates: DataFrame, group_rows: int) -> tuple[DataFrame, Groups]:
    """Candidates with the ``group`` of their nearest pivot, and the groups' ranges.

    Pivots are candidates chosen by the hash of their id. Distances to them are means over shared features.
    """
    n, width = candidates.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vec")), F.lit(0))).first()
    count = max(1, min(math.ceil(n / group_rows), GROUP_CELLS // max(width, 1)))
    pivots = np.array([r["vec"] for r in candidates.orderBy(F.xxhash64("id"), "id").limit(count).select("vec").collect()])

    @F.pandas_udf("int")
    def nearest_pivot(vec: pd.Series) -> pd.Series:
        found = []
        for x in vec:
            gap = (pivots - np.asarray(x, dtype=float)) ** 2
            shared = np.maximum((~np.isnan(gap)).sum(axis=1), 1e-9)
            found.append(int(np.argmin(np.where(shared < 1, np.inf, np.nansum(gap, axis=1) / shared))))
        return pd.Series(found, dtype="int32")

    grouped = store(candidates.withColumn("group", nearest_pivot("vec")), "neighbour-groups")
    ranges = grouped.select("group", F.posexplode("vec").alias("f", "v")).where(~F.isnan("v")).groupBy("group", "f").agg(
        F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n")).toPandas()
    size = grouped.groupBy("group").count().toPandas()
    groups = Groups(*(np.full((count, width), v) for v in (np.nan, np.nan, 0.0)), np.zeros(count))
    at = ranges["group"].to_numpy(int), ranges["f"].to_numpy(int)
    groups.low[at], groups.high[at], groups.observed[at] = ranges["low"], ranges["high"], ranges["n"]
    groups.size[size["group"].to_numpy(int)] = size["count"]
    return grouped, groups


def neighbour_blocks(points: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, block)``: points dealt into blocks of about ``block_rows`` at most, near ones together where possible."""
    grouped, groups = _with_groups(points, block_rows)
    parts = F.lit(np.maximum(np.ceil(groups.size / block_rows), 1).astype(int).tolist())
    own = F.pmod(F.xxhash64("id", F.lit(19)), parts[F.col("group")])
    return grouped.select("id", F.concat_ws("-", "group", own).alias("block"))


def _reach(most: np.ndarray, members: np.ndarray, k: int) -> float:
    """A distance within which at least ``k`` candidates and the query itself lie, from each group's greatest distance."""
    order = np.argsort(most)
    enough = np.searchsorted(np.cumsum(members[order]), k + 1)
    return most[order[enough]] if enough < len(order) else np.inf


def _euclidean_groups(x: np.ndarray, groups: Groups, k: int) -> np.ndarray:
    """Groups that may hold one of the ``k`` nearest candidates of a complete vector."""
    least = np.sum(np.maximum(np.maximum(groups.low - x, x - groups.high), 0) ** 2, axis=1)
    most = np.sum(np.maximum(np.abs(x - groups.low), np.abs(x - groups.high)) ** 2, axis=1)
    whole = (groups.observed == groups.size[:, None]).all(axis=1) & (groups.size > 0)
    reach = _reach(np.where(whole, most, np.inf), np.where(whole, groups.size, 0), k)
    return (groups.size > 0) & ~(least > reach * SLACK)


def _masked_groups(x: np.ndarray, groups: Groups, k: int) -> np.ndarray:
    """Groups that may hold one of the ``k`` nearest donors of any missing entry, by the mean over shared features.

    Features that all members observe are shared with each of them; at most those that any member observes are. So the
    mean is at least the sum over the first divided by the number of the second.
    """
    here = ~np.isnan(x)
    some = here & (groups.observed > 0)
    every = here & (groups.observed == groups.size[:, None]) & some
    gap = np.where(every, np.maximum(np.maximum(groups.low - x, x - groups.high), 0) ** 2, 0.0)
    least = gap.sum(axis=1) / np.maximum(some.sum(axis=1), 1)
    far = np.where(some, np.maximum(np.abs(x - groups.low), np.abs(x - groups.high)) ** 2, 0.0).max(axis=1)
    sure = every.any(axis=1)
    wanted = np.zeros(len(least), dtype=bool)
    for f in np.flatnonzero(~here):
        donors = groups.observed[:, f]
        reach = _reach(np.where(sure, far, np.inf), np.where(sure, donors, 0), k)
        wanted |= (donors > 0) & (least <= reach * SLACK)
    return wanted & some.any(axis=1)


def near_pairs(queries: DataFrame, candidates: DataFrame, wanted: Callable[[np.ndarray, Groups, int], np.ndarray], k: int,
               kernel, schema: str, block_rows: int = BLOCK_ROWS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Run ``kernel`` on every query block and candidate block of the groups that ``wanted`` sends each query to."""
    grouped, groups = _with_groups(candidates, group_rows)

    @F.pandas_udf("array<int>")
    def targets(vec: pd.Series) -> pd.Series:
        if not groups.size.any():
            return pd.Series([[]] * len(vec), dtype=object)
        return pd.Series([np.flatnonzero(wanted(np.asarray(x, dtype=float), groups, k)) for x in vec], dtype=object)

    sent = store(queries.select("id", "vec", F.explode(targets("vec")).alias("group")), "neighbour-queries")
    blocks = lambda n: F.ceil(n / block_rows).cast("int")
    # One row per group.
    counts = sent.groupBy("group").agg(blocks(F.count(F.lit(1))).alias("nq")).join(
        grouped.groupBy("group").agg(blocks(F.count(F.lit(1))).alias("nc")), "group")
    q = sent.join(F.broadcast(counts), "group").select(
        "id", "vec", "group", _dealt(F.col("nq"), 17).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.col("nc") - 1)).alias("cb"))
    c = grouped.join(F.broadcast(counts), "group").select(
        F.col("id").alias("c_id"), F.col("vec").alias("c_vec"), "group", _dealt(F.col("nc"), 18).alias("cb"),
        F.explode(F.sequence(F.lit(0), F.col("nq") - 1)).alias("qb"))

    def run(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if len(qpdf) == 0 or len(cpdf) == 0:
            return pd.DataFrame({f.split()[0]: [] for f in schema.split(",")})
        return kernel(qpdf, cpdf.rename(columns={"c_id": "id", "c_vec": "vec"}))

    keys = ["group", "qb", "cb"]
    return q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInPandas(run, schema)


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=float) for v in pdf["vec"]]) if len(pdf) else np.zeros((0, 0))


# ---------------------------------------------------------------- k best per query (complete vectors)


def euclidean_kernel(k: int):
    """Each query's ``k`` nearest candidates (Euclidean; ties by smaller id); NaN distances never match."""

    def kernel(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        xq, xc = _matrix(qpdf), _matrix(cpdf)
        cid = cpdf["id"].to_numpy(np.int64)
        out_q, out_c, out_d = [], [], []
        for i, qid in enumerate(qpdf["id"].to_numpy(np.int64)):
            d = np.sqrt(np.sum((xc - xq[i]) ** 2, axis=1))
            ok = ~np.isnan(d) & (cid != qid)
            idx = np.nonzero(ok)[0]
            order = idx[np.lexsort((cid[idx], d[idx]))][:k]
            out_q += [qid] * len(order)
            out_c += cid[order].tolist()
            out_d += d[order].tolist()
        return pd.DataFrame({"id": out_q, "neighbor": out_c, "distance": out_d})

    return kernel


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS,
            group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(id, rank, neighbor, distance)``: the ``k`` nearest candidates of every query, ranks 1..k."""
    part = near_pairs(queries, candidates, _euclidean_groups, k, euclidean_kernel(k),
                      "id long, neighbor long, distance double", block_rows, group_rows)
    w = Window.partitionBy("id").orderBy("distance", "neighbor")
    return part.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "id", F.col("rank").cast("int").alias("rank"), "neighbor", "distance"
    )


# ---------------------------------------------------------------- k best per (query, missing entry)


def masked_kernel(k: int):
    """For each query and each of its missing entries: the ``k`` nearest candidates observing that entry.

    Distance = mean squared difference over the entries both rows observe; rows sharing none are not
    neighbours. Ties break on the smaller candidate id.
    """

    def kernel(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        xq, xc = _matrix(qpdf), _matrix(cpdf)
        mc = ~np.isnan(xc)
        xc0 = np.where(mc, xc, 0.0)
        cid = cpdf["id"].to_numpy(np.int64)
        rows = {"id": [], "feature": [], "neighbor": [], "d": [], "value": []}
        for i, qid in enumerate(qpdf["id"].to_numpy(np.int64)):
            mq = ~np.isnan(xq[i])
            miss = np.nonzero(~mq)[0]
            if len(miss) == 0:
                continue
            both = mc & mq
            shared = both.sum(axis=1)
            sq = np.where(both, (xc0 - np.where(mq, xq[i], 0.0)) ** 2, 0.0).sum(axis=1)
            valid = np.nonzero((shared > 0) & (cid != qid))[0]
            if len(valid) == 0:
                continue
            d = sq[valid] / shared[valid]
            order = np.lexsort((cid[valid], d))
            cand = valid[order]
            dist = d[order]
            obs = mc[np.ix_(cand, miss)]
            take = obs & (np.cumsum(obs, axis=0) <= k)
            r, f = np.nonzero(take)
            rows["id"] += [qid] * len(r)
            rows["feature"] += miss[f].tolist()
            rows["neighbor"] += cid[cand[r]].tolist()
            rows["d"] += dist[r].tolist()
            rows["value"] += xc[cand[r], miss[f]].tolist()
        return pd.DataFrame(rows)

    return kernel


def knn_fill(vectors: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(id, feature, value)`` fills for the missing entries of ``(id, vec)`` rows.

    Value = inverse-distance weighted mean of the ``k`` nearest donors observing the entry; when a chosen
    donor is at distance 0, the mean of the zero-distance donors. Entries without donors get no row.
    """
    vectors = store(vectors, "incomplete-vectors")
    queries = vectors.where(F.exists("vec", lambda x: F.isnan(x)))
    part = near_pairs(queries, vectors, _masked_groups, k, masked_kernel(k),
                      "id long, feature int, neighbor long, d double, value double", block_rows, group_rows)
    w = Window.partitionBy("id", "feature").orderBy("d", "neighbor")
    best = part.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k)
    zero = F.col("d") == 0
    agg = best.groupBy("id", "feature").agg(
        F.min("d").alias("__dmin"),
        F.avg(F.when(zero, F.col("value"))).alias("__zero_mean"),
        (F.sum(F.when(~zero, F.col("value") / F.col("d"))) / F.sum(F.when(~zero, 1.0 / F.col("d")))).alias("__w"),
    )
    return agg.select("id", "feature", F.when(F.col("__dmin") == 0, F.col("__zero_mean")).otherwise(F.col("__w"))
                      .alias("value"))


# ---------------------------------------------------------------- distance sums per candidate label


def label_sums_kernel(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
    """Per query and candidate label: the sum of Euclidean distances and the number of candidates (self
    excluded)."""
    xq, xc = _matrix(qpdf), _matrix(cpdf)
    cid = cpdf["id"].to_numpy(np.int64)
    labels = cpdf["label"].to_numpy(np.int64)
    uniq, inv = np.unique(labels, return_inverse=True)
    out = {"id": [], "label": [], "total": [], "n": []}
    for i, qid in enumerate(qpdf["id"].to_numpy(np.int64)):
        d = np.sqrt(np.sum((xc - xq[i]) ** 2, axis=1))
        other = cid != qid
        tot = np.bincount(inv[other], weights=d[other], minlength=len(uniq))
        cnt = np.bincount(inv[other], minlength=len(uniq))
        keep = cnt > 0
        out["id"] += [qid] * int(keep.sum())
        out["label"] += uniq[keep].tolist()
        out["total"] += tot[keep].tolist()
        out["n"] += cnt[keep].tolist()
    return pd.DataFrame(out)


def distance_sums_by_label(points: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(id, label, total, n)``: each point's summed distance to the other points of every label."""
    part = block_pairs(points, points, label_sums_kernel, "id long, label long, total double, n long", block_rows,
                       carry=["label"])
    return part.groupBy("id", "label").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
