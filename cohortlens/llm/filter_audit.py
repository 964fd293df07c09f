"""How document filters interact: what each one removes, depending on the order in which they run.

Every document is marked with the filters it fails, and documents are counted per part (a source, say) and
combination of failures. With f filters that is one small tensor of shape 2 x 2 x ... per part, with one axis per
filter (0 passes, 1 fails). What a filter removes at a step is then a contraction: earlier filters select "passes", the
filter itself "fails", later ones both. So all orders are answered from one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import WORD

PARTS_TOGETHER = 64  # tensors contracted at once in a task
PASS, FAIL, ANY = (1, 0), (0, 1), (1, 1)
COUNTS = ["documents", "kept", "removed", "redundant", "unique_fails", "shapley"]


def text_failures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the boolean columns ``short``, ``repetitive``, ``shouting`` and ``markup``.

    They mark texts with under 50 words, with under 65% distinct words, with over 5% capital letters A-Z among the
    characters, and with any of ``# $ % & * |``. A null text is an empty one.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    counted = documents.withColumns({
        "__words": F.size(words), "__distinct": F.size(F.array_distinct(words)),
        "__capitals": F.regexp_count(whole, F.lit("[A-Z]")), "__chars": F.char_length(whole)})
    return counted.withColumns({
        "short": F.col("__words") < 50, "repetitive": 100 * F.col("__distinct") < 65 * F.col("__words"),
        "shouting": 100 * F.col("__capitals") > 5 * F.col("__chars"), "markup": whole.rlike(r"[#$%&*|]"),
    }).drop("__words", "__distinct", "__capitals", "__chars")


def mark_copies(rows: DataFrame, key: str, same: str, out: str = "copy") -> DataFrame:
    """Add ``out``: whether a row with a smaller ``key`` has an equal ``same`` column.

    The smallest key of every group is found by partial aggregation and joined back by that key, so a group may hold any
    share of the rows. Rows with a null key are never copies and make no other row one.
    """
    first = rows.where(F.col(key).isNotNull()).groupBy(F.col(same).alias("__same")).agg(F.min(key).alias("__first"))
    found = rows.join(first, (F.col(key) == F.col("__first")) & F.col(same).eqNullSafe(F.col("__same")), "left")
    return found.withColumn(out, F.col(key).isNotNull() & F.col("__first").isNull()).drop("__same", "__first")


def _selectors(filters: int) -> tuple[list[tuple[int, ...]], dict[str, np.ndarray]]:
    """All filter orders, and per measure the choice along each axis for every (order, step): steps x filters x 2."""
    orders = list(permutations(range(filters)))
    choices = {name: [] for name in ("kept", "removed", "failing", "unique_fails")}
    for order in orders:
        for step, own in enumerate(order):
            done = order[:step]
            choices["kept"].append([PASS if f in done or f == own else ANY for f in range(filters)])
            choices["removed"].append([FAIL if f == own else PASS if f in done else ANY for f in range(filters)])
            choices["failing"].append([FAIL if f == own else ANY for f in range(filters)])
            choices["unique_fails"].append([FAIL if f == own else PASS for f in range(filters)])
    return orders, {name: np.array(rows, dtype=np.int64) for name, rows in choices.items()}


def _contract(tensors: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """parts x steps: every part's tensor contracted with one selector vector per axis, for every step."""
    axes = ascii_lowercase[:choice.shape[1]]
    shape = f"y{axes}," + ",".join(f"z{a}" for a in axes) + "->yz"
    return np.einsum(shape, tensors, *[choice[:, f] for f in range(choice.shape[1])], optimize=True)


def audit_filters(rows: DataFrame, part: str, filters: dict[str, str], marks: dict[str, str] | None = None) -> DataFrame:
    """One row per part, filter order and step, zeros included.

    ``filters`` maps a one-letter name to the boolean column that is true where a row fails the filter (null: passes).
    ``filter_order`` spells the order applied from left to right and ``step`` counts from 1. Counts of the part:
    ``documents`` (all), ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the step's filter but were removed
    earlier), ``unique_fails`` (fail no other filter) and ``shapley`` (removed by the step's filter, summed over all
    orders). ``marks`` maps output names to boolean columns; each counts the marked rows removed at the step. A null part is
    the empty string; an empty table gives no rows.
    """
    names, marks = list(filters), marks or {}
    cell = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << (len(names) - 1 - i))
                for i, c in enumerate(filters.values())), F.lit(0))
    measures = ["__n", *[f"__{m}" for m in marks]]
    counts = rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), cell.alias("cell")).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c)).alias(f"__{m}") for m, c in marks.items()])
    # At most one entry per combination of failures.
    tensors = counts.groupBy("part").agg(F.collect_list(F.struct("cell", *measures)).alias("cells"))
    orders, choices = _selectors(len(names))
    spelled = ["".join(names[f] for f in order) for order in orders for _ in names]
    own = np.array([f for order in orders for f in order])
    columns = [*COUNTS, *marks]

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PARTS_TOGETHER):
                some = batch.iloc[at:at + PARTS_TOGETHER]
                flat = np.zeros((len(measures), len(some), 1 << len(names)), dtype=np.int64)
                for p, cells in enumerate(some["cells"]):
                    for c in cells:
                        flat[:, p, c["cell"]] = [c[m] for m in measures]
                full = flat.reshape(len(measures), len(some), *[2] * len(names))
                out = {name: _contract(full[0], choice) for name, choice in choices.items()}
                out["documents"] = np.repeat(flat[0].sum(axis=1)[:, None], len(own), axis=1)
                out["redundant"] = out.pop("failing") - out["removed"]
                total = np.stack([out["removed"][:, own == f].sum(axis=1) for f in range(len(names))], axis=1)
                out["shapley"] = total[:, own]
                out |= {m: _contract(full[1 + i], choices["removed"]) for i, m in enumerate(marks)}
                yield pd.DataFrame({
                    "part": np.repeat(some["part"].to_numpy(), len(own)), "filter_order": spelled * len(some),
                    "step": np.tile(np.arange(len(own)) % len(names) + 1, len(some)),
                    **{name: out[name].ravel() for name in columns}})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns)
    return tensors.mapInPandas(contract, schema)
