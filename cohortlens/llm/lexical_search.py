"""The documents of a corpus that match each of a set of query texts best, by the words they share.

Every document is cut into terms once, and its counts of the queries' terms are kept. Tasks then build a treap of term
impacts for each range of documents they hold (:mod:`cohortlens.llm.impact_treap`), search it for all queries, and pass on
each query's best documents only.

A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents with terms, df of them with this term. With L
terms in the corpus and n in the document, a term that occurs tf times there has the impact
``10^9 tf div (1000 tf + 20 m)``, where ``m = 50 + 50 n N div L``: repeats count ever less, the more so in long documents. The
score sums weight times impact over the query's distinct terms. All of it but the logarithm is in whole numbers, so results
do not depend on how the corpus is split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.impact_treap import ImpactTreap
from cohortlens.sources import discard, store

# Terms are runs of digits, ASCII letters (in lower case) and all characters beyond ASCII.
SEPARATED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
QUERY_BYTES = 4_000_000  # query texts searched in one pass over the documents
TREAP_ENTRIES = 4_000_000  # (term, document) pairs in one treap
FOUND = "query long, doc long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return text.encode().translate(SEPARATED).split() if text else []


def query_blocks(queries: DataFrame, key: str, text: str, block_bytes: int) -> Iterator[dict[int, list[bytes]]]:
    """The distinct terms of every query, in blocks of about ``block_bytes`` of text, read from the cluster in turn."""
    usable = queries.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(key, text)
    blocks = 1 + (usable.agg(F.sum(F.octet_length(text))).first()[0] or 0) // block_bytes
    for block in range(blocks):
        found: dict[int, set[bytes]] = {}
        for own, words in usable.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toLocalIterator():
            found.setdefault(own, set()).update(terms(words))
        yield {own: sorted(words) for own, words in sorted(found.items())}


def count_terms(documents: DataFrame, key: str, text: str, vocabulary: list[bytes]) -> DataFrame:
    """Per document with terms: ``doc``, ``length`` (all its terms), and ``term`` and ``times`` for those of ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast({term: at for at, term in enumerate(vocabulary)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in batches:
            rows = []
            for doc, own in zip(batch["doc"], batch["text"]):
                words = terms(own)
                if words:
                    known = np.fromiter(map(number.get, words, repeat(-1)), np.int32, len(words))
                    term, times = np.unique(known[known >= 0], return_counts=True)
                    rows.append((doc, len(words), term, times.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["doc", "length", "term", "times"])

    return documents.select(F.col(key).alias("doc"), F.col(text).alias("text")).where(
        F.col("doc").isNotNull() & F.col("text").isNotNull()).mapInPandas(
        count, "doc long, length long, term array<int>, times array<int>")


def _search_ranges(counted: DataFrame, queries: dict[int, list[int]], weight: np.ndarray, documents: int, total: int,
                   k: int, treap_entries: int) -> DataFrame:
    """Each query's best ``k`` documents in every range of documents that a task puts into one treap."""
    shared = counted.sparkSession.sparkContext.broadcast(
        {own: np.array(rows, dtype=np.int64) for own, rows in queries.items()})

    def search(held: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = pd.concat(held).sort_values("doc", ignore_index=True)
        size = docs["term"].map(len).to_numpy()
        term, times = (np.concatenate(docs[c].to_numpy()).astype(np.int64) for c in ("term", "times"))
        length = np.repeat([50 + 50 * n * documents // total for n in docs["length"].tolist()], size)
        rows, term = np.unique(term, return_inverse=True)  # terms that occur here get the lowest rows
        treap = ImpactTreap(term, np.repeat(np.arange(len(docs)), size), 1_000_000_000 * times // (1000 * times + 20 * length))
        ids = docs["doc"].to_numpy(np.int64)
        for query, wanted in shared.value.items():
            place = np.minimum(np.searchsorted(rows, wanted), len(rows) - 1)
            here = place[(rows[place] == wanted) & (weight[wanted] > 0)]
            if len(here):
                doc, score = treap.top(here, weight[rows[here]], k)
                yield pd.DataFrame({"query": query, "doc": ids[doc], "score": score})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, entries = [], 0
        for batch in batches:
            batch = batch[batch["term"].map(len) > 0]
            if len(batch):
                held.append(batch)
                entries += int(batch["term"].map(len).sum())
            if entries > treap_entries:
                yield from search(held)
                held, entries = [], 0
        if held:
            yield from search(held)

    return counted.mapInPandas(run, FOUND)


def search(documents: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
           query_text: str = "text", k: int = 50, block_bytes: int = QUERY_BYTES,
           treap_entries: int = TREAP_ENTRIES) -> DataFrame:
    """``(query_key, rank, key, score)``: the ``k`` best documents of every query, all with a score above 0 if fewer.

    Ranks start at 1; equal scores are ordered by document id. Rows that share a query id are one query with the terms of
    all. Rows without an id are left out on both sides, as are texts without terms. Equal documents are ranked one by one.
    """
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    parts = []
    for block in query_blocks(queries, query_key, query_text, block_bytes):
        vocabulary = sorted({term for own in block.values() for term in own})
        counted = store(count_terms(documents, key, text, vocabulary), "query-terms")
        n, total = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
        weight = np.full(len(vocabulary), 0, dtype=np.int64)
        for term, df in counted.select(F.explode("term").alias("t")).groupBy("t").count().toLocalIterator():
            weight[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        number = {term: at for at, term in enumerate(vocabulary)}
        found = _search_ranges(counted, {q: [number[t] for t in own] for q, own in block.items()}, weight, n, total or 1, k,
                               treap_entries)
        ranked = found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
        parts.append(store(ranked.select(F.col("query").alias(query_key), "rank", F.col("doc").alias(key), "score"),
                           "best-documents"))
        discard(counted)
    return reduce(DataFrame.unionAll, parts)
