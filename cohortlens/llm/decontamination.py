"""Benchmark decontamination by greedy string tiling.

A document is compared with a benchmark item by covering the item with passages that both share: the longest
shared passage is marked first, then the longest among what is left, down to a least length, each word used
once. The share of the item that ends up covered does not depend on the order of the passages, so shuffled
copies are caught as well.

Documents are first searched for any run of ``LEAST`` words that occurs in an item, with rolling hashes; only
the neighbourhoods of such seeds are tiled. Every passage of at least that length contains a seed, so none is
missed. Items are handled in blocks of bounded size, each sent to all tasks.

Defined cases: words are compared in lower case without punctuation; a null or empty text is clean; items with
fewer than ``LEAST`` words are compared as a whole, so they match texts of exactly the same words.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 5
COVERED = 0.8
BLOCK_BYTES = 16_000_000
TOKEN = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
MATCHES = "array<struct<item_id:bigint,covered:int,words:int,tiles:int>>"


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall(text.lower()) if text else []


def rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``size`` ids: h = id_1 * B^(size-1) + ... + id_size, modulo 2^64."""
    count = max(0, len(ids) - size + 1)
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total = total * BASE + ids[step:step + count]
    return total


def _window_hashes(ids: np.ndarray, marked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows of ``size`` words without a marked word, and their Karp-Rabin hashes.

    The hash of a window of 2n words follows from those of its halves, so any length takes a few passes.
    """
    count = len(ids) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total, done = np.zeros(len(ids) + 1, np.uint64), 0
    power, weight, width = ids, BASE, 1
    while width <= size:
        if size & width:  # append the next ``width`` words to what is hashed so far
            fits = len(ids) - done - width + 1
            total = total[:fits] * weight + power[done:done + fits]
            done += width
        power, weight, width = power[:-width] * weight + power[width:], weight * weight, width * 2
    before = np.concatenate([[0], np.cumsum(marked)])
    places = np.flatnonzero(before[size:] == before[:count])
    return places, total[places]


def tile(item: list[int], runs: list[list[int]], least: int = LEAST) -> list[int]:
    """Lengths of the tiles that greedily cover ``item`` with passages of ``runs``, longest first.

    If both sides share a passage of some length, they share one of every smaller length. So the longest unmarked
    one is found by halving the range of lengths and comparing window hashes. All passages of that length are
    confirmed word by word and marked before the next, smaller length is looked for. An item of m words has at most
    about the square root of 2m different tile lengths, so texts that repeat themselves don't take longer.
    """
    own = np.array(item, np.uint64)
    other = np.array([word for run in runs for word in [*run, 0]], np.uint64)
    taken = np.zeros(len(own), bool)
    used = np.zeros(len(other), bool)
    used[np.cumsum([len(run) + 1 for run in runs], dtype=np.int64) - 1] = True  # no passage spans two runs
    tiles: list[int] = []
    most = min(len(own), max(map(len, runs), default=0))
    with np.errstate(over="ignore"):
        while most >= least:
            low, high = least - 1, most
            while low < high:
                size = (low + high + 1) // 2
                shared = np.isin(_window_hashes(own, taken, size)[1], _window_hashes(other, used, size)[1])
                low, high = (size, high) if shared.any() else (low, size - 1)
            if low < least:
                return tiles
            size = low
            open_places: dict[int, deque[int]] = {}
            for p, h in zip(*map(np.ndarray.tolist, _window_hashes(own, taken, size))):
                open_places.setdefault(h, deque()).append(p)
            places, hashes = _window_hashes(other, used, size)
            near = np.isin(hashes, np.fromiter(open_places, np.uint64))
            reach = 0
            for t, h in zip(places[near].tolist(), hashes[near].tolist()):
                if t < reach:
                    continue
                waiting = open_places[h]
                while waiting and (taken[waiting[0]] or taken[waiting[0] + size - 1]):
                    waiting.popleft()
                if waiting and np.array_equal(own[waiting[0]:waiting[0] + size], other[t:t + size]):
                    p = waiting.popleft()
                    taken[p:p + size] = used[t:t + size] = True
                    reach = t + size
                    tiles.append(size)
            most = size - 1
    return tiles


class Benchmark:
    """One block of items, prepared for searching: word numbers, and the items of every seed."""

    def __init__(self, items: list[tuple[int, str]]):
        self.number: dict[str, int] = {}
        self.items = {i: [self.number.setdefault(w, len(self.number) + 1) for w in tokens(text)] for i, text in items}
        self.hashes = {i: rolling(np.array(ids, np.uint64), LEAST).tolist() for i, ids in self.items.items()}
        self.owners: dict[int, set[int]] = {}
        for item, own in self.hashes.items():
            for h in own:
                self.owners.setdefault(h, set()).add(item)
        self.seeds = np.array(sorted(self.owners), np.uint64)
        self.short: dict[tuple[int, ...], list[int]] = {}
        for item, ids in self.items.items():
            if 0 < len(ids) < LEAST:
                self.short.setdefault(tuple(ids), []).append(item)

    def matches(self, text: str | None, covered: float) -> list[dict]:
        """The items whose words the text covers to at least the given share."""
        ids = np.fromiter((self.number.get(w, 0) for w in tokens(text)), np.uint64)
        if len(ids) < LEAST:
            same = self.short.get(tuple(ids.tolist()), [])
            return [{"item_id": item, "covered": len(ids), "words": len(ids), "tiles": 1} for item in sorted(same)]
        hashes = rolling(ids, LEAST)
        if not len(hashes) or not len(self.seeds):
            return []
        place = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        hits = np.flatnonzero(self.seeds[place] == hashes)
        found: dict[int, list[int]] = {}
        for at in hits.tolist():
            for item in self.owners[int(hashes[at])]:
                found.setdefault(item, []).append(at)
        result = []
        for item, places in sorted(found.items()):
            words = self.items[item]
            seeds = {int(hashes[at]) for at in places}
            most = reach = 0  # words of the item that lie in any seed of the text
            for p, h in enumerate(self.hashes[item]):
                if h in seeds:
                    most, reach = most + p + LEAST - max(p, reach), p + LEAST
            if most < covered * len(words):
                continue
            breaks = np.flatnonzero(np.diff(places) > 1) + 1
            runs = Counter(tuple(ids[own[0]:own[-1] + LEAST].tolist()) for own in np.split(np.array(places), breaks))
            usable = len(words) // LEAST  # no item has room for more tiles
            tiles = tile(words, [list(run) for run, n in sorted(runs.items()) for _ in range(min(n, usable))])
            if sum(tiles) >= covered * len(words):
                result.append({"item_id": item, "covered": sum(tiles), "words": len(words), "tiles": len(tiles)})
        return result


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The items of a benchmark in blocks of at most about ``block_bytes``, read from the cluster one at a time."""
    usable = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        own = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        yield [(r["item_id"], r["text"]) for r in own.collect()]


def _matcher(spark, items: list[tuple[int, str]], covered: float):
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        block = Benchmark(shared.value)
        for texts in batches:
            yield pd.Series([block.matches(text, covered) for text in texts])

    return search


def leaks(text: Column, benchmark: DataFrame, covered: float = COVERED) -> Column:
    """Array column of the benchmark items that a text contains: (item_id, covered, words, tiles)."""
    spark = benchmark.sparkSession
    return F.concat(*[_matcher(spark, items, covered)(text) for items in item_blocks(benchmark)])
