"""Lexical search against scores of every (query, document) pair, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import lexical_search
from cohortlens.llm.impact_treap import ImpactTreap

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, item_id string, score string"
QUERIES = "item_id long, text string, doc_id string"


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(documents, queries, k):
    counts = [(doc, Counter(terms(text))) for doc, text, *_ in documents if doc is not None and terms(text)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text, *_ in queries:
        if item is not None and text is not None:
            asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in asked.items():
        scored = []
        for doc, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in own if c[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def made_up(seed, documents=300):
    rng = np.random.default_rng(seed)
    words = ["the", "The", "of", "é", "漢字", "x1", "don't", "a_b", *[f"w{i}" for i in range(60)]]
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda size: " ".join(rng.choice(words, size, p=chance / chance.sum()))
    rows = [(int(i), text(rng.integers(1, 80)), "x", "y") for i in rng.permutation(documents)]
    rows += [(documents + i, rows[0][1], "x", "y") for i in range(60)]  # copies share one score
    rows += [(900, None, "x", "y"), (901, "", "x", "y"), (902, "...", "x", "y"), (None, "w1 w2", "x", "y"),
             (903, "the " * 100_000 + "w59", "x", "y"), rows[5]]
    queries = [(i, text(12), "z") for i in range(15)] + [(20, rows[0][1], "z"), (21, None, "z"), (22, "", "z"),
                                                         (None, "w1", "z"), (23, "nowhere", "z"), (1, "w40 w41", "z")]
    return rows, queries


@pytest.mark.parametrize("entries,block_bytes", [(10**6, 10**6), (500, 300)])
def test_matches_all_pairs(spark, entries, block_bytes):
    rows, queries = made_up(entries)
    got = lexical_search.search(spark.createDataFrame(rows, DOCUMENTS).repartition(4), spark.createDataFrame(queries, QUERIES),
                                k=10, block_bytes=block_bytes, treap_entries=entries)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute(rows, queries, 10)


def test_empty_tables(spark):
    rows, queries = made_up(1, 20)
    some, none = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([], DOCUMENTS)
    assert lexical_search.search(none, spark.createDataFrame(queries, QUERIES)).count() == 0
    assert lexical_search.search(some, spark.createDataFrame([], QUERIES)).count() == 0


def test_treap_finds_the_best_columns():
    rng = np.random.default_rng(9)
    grid = np.where(rng.random((37, 500)) < 0.1, rng.integers(1, 9, (37, 500)), 0)
    treap = ImpactTreap(*np.nonzero(grid), grid[grid > 0])
    for _ in range(50):
        rows, weights = rng.choice(37, 6, replace=False), rng.integers(1, 4, 6)
        scores = weights @ grid[rows]
        want = [d for d in np.lexsort((np.arange(500), -scores))[:20] if scores[d] > 0]
        doc, score = treap.top(rows, weights, 20)
        assert doc.tolist() == want and score.tolist() == scores[want].tolist()
