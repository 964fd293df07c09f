"""Products of a large matrix with a few vectors, and its leading components from such products alone.

The matrix has one row per entity and any number of columns. It is stored row by row and never leaves the cluster; a
product is one pass in which every task multiplies the rows it holds and passes on one sum per column. The d x d matrix
of covariances is never formed: only d x k numbers reach the driver, for d columns and a few vectors k.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources import store

# The products run in Python workers; ship this module's code with them so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def gathered_row() -> Column:
    """Aggregate: an entity's values in ``j`` order, as an array."""
    return F.transform(F.array_sort(F.collect_list(F.struct("j", "value"))), lambda s: s["value"].cast("double"))


def column_sums(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all rows ``x`` of ``part(block of rows)``, which gives ``width`` numbers per column: columns x width."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(np.stack(batch["x"].to_numpy()))
        if np.ndim(total):
            yield pd.DataFrame({"j": np.arange(len(total)), **{f"s{i}": total[:, i] for i in range(width)}})

    names = [f"s{i}" for i in range(width)]
    partial = rows.select("x").mapInPandas(sums, "j int, " + ", ".join(f"{n} double" for n in names))
    found = partial.groupBy("j").agg(*[F.sum(n).alias(n) for n in names]).toPandas().sort_values("j")
    return found[names].to_numpy()


class RowMatrix:
    """A stored matrix with its column means and sample variances, centred in every product."""

    def __init__(self, rows: DataFrame, entity: str = "hadm_id"):
        """``rows`` holds the entity and its row as the array ``x``; all rows are equally long and without nulls."""
        self.entity = entity
        self.rows = store(rows.select(entity, "x"), "matrix-rows")
        self.n = self.rows.count()
        self.mean = column_sums(self.rows, lambda x: x.sum(axis=0)[:, None], 1)[:, 0] / max(self.n, 1)
        mean = self.mean
        self.variance = column_sums(self.rows, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None], 1)[:, 0] / max(self.n - 1, 1)

    @classmethod
    def from_long(cls, long: DataFrame, entity: str = "hadm_id") -> RowMatrix:
        """From cells ``(entity, j, value)``; every entity must have every ``j``."""
        return cls(long.groupBy(entity).agg(gathered_row().alias("x")), entity)

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        """The sample covariance matrix times ``vectors`` (columns x k)."""
        mean = self.mean

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ vectors)

        return column_sums(self.rows, part, vectors.shape[1]) / max(self.n - 1, 1)

    def project(self, weights: np.ndarray, names: list[str]) -> DataFrame:
        """``(entity, *names)``: every centred row times ``weights`` (columns x names)."""
        entity, mean = self.entity, self.mean

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                scores = (np.stack(batch["x"].to_numpy()) - mean) @ weights if len(batch) else np.zeros((0, len(names)))
                yield pd.DataFrame({entity: batch[entity], **{n: scores[:, i] for i, n in enumerate(names)}})

        kind = self.rows.schema[entity].dataType.simpleString()
        return self.rows.mapInPandas(run, f"{entity} {kind}, " + ", ".join(f"{n} double" for n in names))


def _new_directions(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for what ``vectors`` add to an orthonormal basis; none where they add only rounding noise."""
    size = np.linalg.norm(vectors, axis=0)
    rest = vectors[:, size > 0] / size[size > 0]
    for _ in range(2):
        rest = rest - basis @ (basis.T @ rest)
        left, spread, _ = np.linalg.svd(rest, full_matrices=False)
        rest = left[:, spread > 1e-8]
    return rest


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], size: int, k: int, extra: int = 4, held: int = 48,
                       tolerance: float = 1e-11, passes: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their vectors (size x k) of a symmetric matrix known only by its products.

    Block iteration: the best approximations inside the space searched so far are improved by what the matrix makes
    of them, until their error is ``tolerance`` of the largest eigenvalue. At most ``held`` vectors are kept. Raises
    ArithmeticError if ``passes`` products don't suffice.
    """
    k = min(k, size)
    block = min(size, k + extra)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(size, block)))[0]
    image = times(basis)
    for _ in range(passes):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        error = image[:, :block] - basis[:, :block] * values[:block]
        if np.linalg.norm(error[:, :k], axis=0).max() <= tolerance * max(abs(values[0]), 1e-300):
            return values[:k], basis[:, :k]
        if basis.shape[1] + block > held:
            basis, image = basis[:, :2 * block], image[:, :2 * block]
        new = _new_directions(error, basis)
        if not new.shape[1]:
            return values[:k], basis[:, :k]  # the space searched is closed: these are exact
        basis, image = np.hstack([basis, new]), np.hstack([image, times(new)])
    raise ArithmeticError(f"no {k} eigenvectors after {passes} passes over the matrix")
