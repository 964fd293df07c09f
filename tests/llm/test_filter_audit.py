"""Filter interactions against filters that are really applied one after the other, in every order."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from cohortlens.llm.filter_audit import audit_filters, mark_copies, text_failures

SCHEMA = "doc_id long, part string, a boolean, b boolean, c boolean, good boolean, kept string, step string"


def brute(rows):
    parts = {}
    for _, part, a, b, c, good, *_ in rows:
        parts.setdefault(part or "", []).append(({n for n, f in zip("XYZ", (a, b, c)) if f}, bool(good)))
    out, shapley = {}, Counter()
    for part, everyone in parts.items():
        for order in map("".join, permutations("XYZ")):
            left, gone = everyone, []
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                out[part, order, step] = (
                    len(everyone), len(left), len(removed), sum(name in row[0] for row in gone),
                    sum(row[0] == {name} for row in everyone), sum(row[1] for row in removed))
                shapley[part, name] += len(removed)
                gone += removed
    return out, shapley


def test_every_order_matches_applied_filters(spark):
    rng = np.random.default_rng(3)
    rows = [(i, ["s", "t", None][i % 3], *[[True, False, None][v] for v in rng.integers(0, 3, 4)], "k", "s")
            for i in range(200)]
    rows += rows[:3]
    got = audit_filters(spark.createDataFrame(rows, SCHEMA), "part", {"X": "a", "Y": "b", "Z": "c"}, {"lost": "good"}).collect()
    want, shapley = brute(rows)
    assert len(got) == len(want) == 3 * 6 * 3
    for r in got:
        assert want[r.part, r.filter_order, r.step] == (
            r.documents, r.kept, r.removed, r.redundant, r.unique_fails, r.lost)
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_no_rows_give_no_parts(spark):
    assert audit_filters(spark.createDataFrame([], SCHEMA), "part", {"X": "a"}).count() == 0


def test_copies_are_rows_with_a_smaller_id(spark):
    rows = [(3, "t"), (1, "t"), (2, "u"), (5, None), (4, None), (None, "t"), (None, "v"), (6, "v"), (2, "t"), (2, "u")]
    got = mark_copies(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.text or "", r.copy) for r in got) == sorted([
        (3, "t", True), (1, "t", False), (2, "u", False), (5, "", True), (4, "", False), (0, "t", False), (0, "v", False),
        (6, "v", False), (2, "t", True), (2, "u", False)])


@pytest.mark.parametrize("text,failed", [
    (None, {"short"}), ("", {"short"}), ("word " * 49, {"short", "repetitive"}), (" ".join(map(str, range(50))), set()),
    (" ".join(map(str, range(65))) + " 1" * 35, set()), (" ".join(map(str, range(64))) + " 1" * 36, {"repetitive"}),
    (" ".join(map(str, range(50))) + " a|b", {"markup"}), ("x" * 95 + "ABCDE", {"short"}),
    ("x" * 94 + "ABCDEF", {"short", "shouting"}), ("ÄÖÜ" * 40, {"short"}),
    (" ".join(map(str, range(60))), {"short"}), ("x" * 2_000_000, {"short"}),
])
def test_text_rules_at_their_limits(spark, text, failed):
    row = text_failures(spark.createDataFrame([(text,)], "text string")).first()
    assert {name for name in ("short", "repetitive", "shouting", "markup") if row[name]} == failed
