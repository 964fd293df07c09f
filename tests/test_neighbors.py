"""Grouped nearest-neighbour search against all pairs, on made-up clustered points with ties and missing entries."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import neighbors


def clustered(seed, n=400, d=4, missing=0.0):
    rng = np.random.default_rng(seed)
    points = np.round(rng.integers(0, 6, (n, 1)) * 50 + rng.normal(size=(n, d)) * 2, 1)
    points[-20:] = points[:20]
    points[rng.random((n, d)) < missing] = np.nan
    points[n // 2] = 1e6
    return points


def frame(spark, points):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(points)], "id long, vec array<double>").repartition(4)


@pytest.mark.parametrize("group_rows,block_rows", [(20, 16), (10_000, 2048)])
def test_nearest_matches_all_pairs(spark, merged_tasks, group_rows, block_rows):
    points = clustered(1)
    got = {(r["id"], r["rank"]): (r["neighbor"], r["distance"]) for r in neighbors.nearest(
        frame(spark, points), frame(spark, points), 5, block_rows, group_rows).collect()}
    assert len(got) == 5 * len(points)
    for i, x in enumerate(points):
        d = np.sqrt(((points - x) ** 2).sum(axis=1))
        d[i] = np.inf
        for rank, j in enumerate(np.lexsort((np.arange(len(d)), d))[:5], 1):
            assert got[i, rank] == (j, pytest.approx(d[j]))


@pytest.mark.parametrize("group_rows,block_rows", [(20, 16), (10_000, 2048)])
@pytest.mark.parametrize("missing", [0.05, 0.6])
def test_fill_matches_all_pairs(spark, merged_tasks, group_rows, block_rows, missing):
    points = clustered(2, missing=missing)
    got = {(r["id"], r["feature"]): r["value"]
           for r in neighbors.knn_fill(frame(spark, points), 5, block_rows, group_rows).collect()}
    want = {}
    for i, x in enumerate(points):
        gap = (points - x) ** 2
        shared = (~np.isnan(gap)).sum(axis=1)
        d = np.where(shared > 0, np.nansum(gap, axis=1) / np.maximum(shared, 1), np.inf)
        d[i] = np.inf
        for f in np.flatnonzero(np.isnan(x)):
            donors = [j for j in np.lexsort((np.arange(len(d)), d)) if np.isfinite(d[j]) and not np.isnan(points[j, f])][:5]
            if donors:
                near, values = d[donors], points[donors, f]
                want[i, f] = values[near == 0].mean() if near[0] == 0 else (values / near).sum() / (1 / near).sum()
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key]) for key in want)


def test_far_groups_are_left_out():
    points = clustered(3)
    points = np.delete(points, len(points) // 2, axis=0)
    home = np.round(points[:, 0] / 50).astype(int)
    members = [points[home == g] for g in np.unique(home)]
    groups = neighbors.Groups(*(np.array([f(m) for m in members]) for f in (
        lambda m: m.min(axis=0), lambda m: m.max(axis=0), lambda m: np.full(m.shape[1], float(len(m))), len)))
    kept = [neighbors._euclidean_groups(x, groups, 5).sum() for x in points]
    assert np.mean(kept) == 1
    holed = points.copy()
    holed[:, 2] = np.nan
    assert np.mean([neighbors._masked_groups(x, groups, 5).sum() for x in holed]) == 1


def test_no_points(spark):
    none = frame(spark, np.zeros((0, 3)))
    some = frame(spark, clustered(4, 10))
    assert neighbors.nearest(some, none).count() == neighbors.nearest(none, some).count() == 0
    assert neighbors.knn_fill(none).count() == 0


def test_distance_sums_match_all_pairs(spark, merged_tasks):
    points = clustered(4, n=60)
    labelled = frame(spark, points).withColumn("label", F.col("id") % 3)
    got = {(r["id"], r["label"]): (r["n"], r["total"]) for r in neighbors.distance_sums_by_label(labelled, 16).collect()}
    assert len(got) == 3 * len(points)
    for (i, label), (n, total) in got.items():
        others = [j for j in range(label, len(points), 3) if j != i]
        assert n == len(others)
        assert total == pytest.approx(np.sqrt(((points[others] - points[i]) ** 2).sum(axis=1)).sum())
