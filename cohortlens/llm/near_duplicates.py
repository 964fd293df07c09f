"""Near-duplicate documents by DartMinHash.

A text is a weighted set: its runs of five words, each with the number of times it occurs. Darts are thrown at
the weight regions of the elements by hashing, so that equal regions of two texts are hit by the same darts.
Each dart has a rank and one of K coordinates, and the signature keeps the earliest dart per coordinate. Two
signatures agree in a coordinate with a probability equal to the weighted Jaccard similarity. About K log K
darts are needed whatever the length of the text.

Signatures are cut into bands; texts that agree in a whole band share a bucket. Texts with equal runs are
reduced to one first, so copies cost nothing here. In each bucket every text is linked to one hub, the member
that shares most buckets with others (the original of a family of edited copies), and the exact similarity of
each link is checked. Classes are connected components. Texts that share a hub's buckets but are still in different
classes are then compared with each other, every one with every other one. Large groups are cut into blocks, each
pair of blocks compared in a task of its own, which returns only as many links as it takes to join the classes.

Defined cases: words are compared in lower case without punctuation; a text of fewer than five words is one
run; documents without a word (null and empty ones too) have no class but their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.decontamination import BASE, rolling, tokens
from cohortlens.sources import store

RUN_WORDS = 5
SIMILAR = 0.8
BANDS, ROWS = 25, 5
BLOCK_BYTES = 2_000_000  # of the texts' regions; a task compares two blocks
CACHED_WORDS = 500_000
TOGETHER = 100  # texts whose darts are thrown at once
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finishing steps of a common generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def counted_regions(keys: np.ndarray) -> np.ndarray:
    """One region per occurrence of every key: its weight is how often it occurs."""
    keys = np.sort(keys)
    number = np.arange(len(keys))
    number -= np.maximum.accumulate(np.where(np.concatenate([[True], keys[1:] != keys[:-1]]), number, 0))
    return mix(keys + number.astype(np.uint64) * STEP)


def weighted_regions(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut every element's weight into unit regions: (region hash, filled share of the region)."""
    count = np.ceil(weights).astype(np.int64)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return mix(np.repeat(keys, count) + number.astype(np.uint64) * STEP), np.minimum(np.repeat(weights, count) - number, 1.0)


def dart_signatures(region: np.ndarray, filled: np.ndarray | None, lengths: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart per coordinate of many texts at once: [text, coordinate].

    ``region`` holds the regions of all texts one after the other, ``lengths`` their number per text (at least
    one), and ``filled`` the filled shares (None: all full). Darts arrive at each region as a Poisson process over
    rank, so a short text looks further in rank than a long one and still sees the same first darts. A dart beyond
    the filled share of its region misses.
    """
    signature = np.zeros((len(lengths), size), np.uint64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    weight = lengths if filled is None else np.bincount(owner, filled, len(lengths))
    limit = size * (np.log(size) + 2) / weight
    while len(owner):
        alive, rank, ranks, darts, texts = np.arange(len(owner)), np.zeros(len(owner)), [], [], []
        number = 0
        while len(alive):
            number += 1
            dart = mix(region[alive] + np.array([number], np.uint64) * BASE)
            rank = rank - np.log(uniform(dart))
            near = np.flatnonzero(rank <= limit[owner[alive]])
            alive, rank, dart = alive[near], rank[near], dart[near]
            hit = slice(None) if filled is None else uniform(mix(dart + STEP)) <= filled[alive]
            ranks.append(rank[hit])
            darts.append(dart[hit])
            texts.append(owner[alive][hit])
        dart, text = np.concatenate(darts), np.concatenate(texts)
        latest_first = np.argsort(-np.concatenate(ranks), kind="stable")
        dart, text = mix(dart[latest_first] ^ STEP), text[latest_first]
        signature[text, (dart % np.uint64(size)).astype(np.int64)] = dart
        short = ~signature.all(axis=1)  # a coordinate without a dart: look twice as far
        limit[short] *= 2
        again = short[owner]
        region, owner, filled = region[again], owner[again], None if filled is None else filled[again]
    return signature


class WordHashes(dict):
    """Remembers the 64-bit hash of every word seen."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def word_runs(words: list[str], hashes: WordHashes) -> np.ndarray:
    """Hash of every run of five words."""
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return rolling(ids, min(RUN_WORDS, len(ids))) if len(ids) else ids


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text and band."""
    table = signatures.reshape(-1, bands, rows)
    key = np.tile(np.arange(bands, dtype=np.uint64), (len(table), 1))
    for row in range(rows):
        key = mix(key * BASE + table[:, :, row])
    return key.view(np.int64)


SIGNED = "node bigint, bands array<bigint>, regions binary"


def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Per text: a hash of its weighted set, its band keys, and 32-bit hashes of its regions for exact checks."""
    hashes = WordHashes()
    for texts in batches:
        rows = []
        for first in range(0, len(texts), TOGETHER):
            if len(hashes) > CACHED_WORDS:
                hashes.clear()
            found = [counted_regions(word_runs(words, hashes)) if (words := tokens(text)) else None
                     for text in texts.iloc[first:first + TOGETHER]]
            full = [region for region in found if region is not None]
            if full:
                lengths = np.fromiter(map(len, full), np.int64, len(full))
                region = np.concatenate(full)
                keys = iter(band_keys(dart_signatures(region, None, lengths, BANDS * ROWS), BANDS, ROWS))
                whole = np.add.reduceat(mix(region ^ STEP), np.cumsum(lengths) - lengths)
                nodes = iter(mix(whole + lengths.astype(np.uint64) * BASE).view(np.int64).tolist())
            rows += [(None, None, None) if region is None else
                     (next(nodes), next(keys), (region >> np.uint64(32)).astype(np.uint32).tobytes()) for region in found]
        yield pd.DataFrame(rows, columns=["node", "bands", "regions"]).astype({"node": "Int64"})


def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two texts from the hashes of their regions."""
    def one(x: bytes, y: bytes) -> float:
        p, q = np.unique(np.frombuffer(x, np.uint32)), np.unique(np.frombuffer(y, np.uint32))
        both = len(p) + len(q) - len(np.union1d(p, q))
        return both / (len(p) + len(q) - both)
    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)


def _similar_pairs(pairs: DataFrame, content: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    side = lambda name: content.select(F.col("node").alias(f"__{name}"), F.col("regions").alias(f"__regions_{name}"))
    joined = pairs.join(side("a"), F.col("a") == F.col("__a")).join(side("b"), F.col("b") == F.col("__b"))
    alike = F.pandas_udf(similarity, "double")
    return joined.where(alike("__regions_a", "__regions_b") >= least).select("a", "b")


def joining_links(nodes: np.ndarray, classes: np.ndarray, texts: list[bytes], least: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all classes between which there is a similar pair, one pair per joint."""
    found = [np.unique(np.frombuffer(text, np.uint32)) for text in texts]
    by_size = sorted(range(len(found)), key=lambda i: len(found[i]))
    nodes, own_class = nodes[by_size], np.unique(classes[by_size], return_inverse=True)[1]
    size = np.fromiter((len(found[i]) for i in by_size), np.int64, len(found))
    end = np.cumsum(size)
    first = end - size
    different, region = np.unique(np.concatenate([found[i] for i in by_size]), return_inverse=True)
    marked, links = np.zeros(len(different), np.int32), []
    # Every pair of two classes has a text outside the largest class.
    for x in np.flatnonzero(own_class != np.bincount(own_class).argmax()).tolist():
        low = np.searchsorted(size, int(least * size[x]))  # texts of too different a size can't be similar
        high = np.searchsorted(size, int(size[x] / least) + 1, "right")
        marked[region[first[x]:end[x]]] = 1
        both = np.add.reduceat(marked[region[first[low]:end[high - 1]]], first[low:high] - first[low])
        marked[region[first[x]:end[x]]] = 0
        for y in (low + np.flatnonzero(both / (size[low:high] + size[x] - both) >= least)).tolist():
            if own_class[y] != own_class[x]:
                links.append((int(nodes[x]), int(nodes[y])))
                own_class[own_class == own_class[y]] = own_class[x]
    return links


def _links_between_classes(members: DataFrame, content: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join the classes under each hub, from (hub, node, component)."""
    sized = members.join(content.select(F.col("node").alias("__node"), "bytes"), F.col("node") == F.col("__node"))
    mixed = sized.groupBy(F.col("hub").alias("__hub")).agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("bytes").alias("bytes")).where("low <> high")
    blocks = F.greatest(F.lit(2), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int")
    placed = members.join(mixed, F.col("hub") == F.col("__hub")).select(
        "hub", F.col("node").alias("__node"), "component", blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    dealt = placed.select("hub", "__node", "component", "block", F.explode(others).alias("other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = joining_links(group["node"].to_numpy(), group["component"].to_numpy(), group["regions"].tolist(), least)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.join(content, F.col("node") == F.col("__node")).select(
        "hub", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "node", "component",
        "regions").groupBy("hub", "one", "two").applyInPandas(compare, "a bigint, b bigint")


def text_classes(signed: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Classes of similar texts: (node, component) for every text that is similar to a different one."""
    texts = signed.where(F.col("node").isNotNull())
    members = texts.select("node", F.explode("bands").alias("band")).distinct()
    sizes = members.groupBy(F.col("band").alias("__band")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = store(members.join(sizes, F.col("band") == F.col("__band")).drop("__band"), "shared-bands")
    popular = store(shared.groupBy(F.col("node").alias("__node")).agg(F.sum("n").alias("popularity")), "popularity")
    content = store(texts.join(popular, F.col("node") == F.col("__node"), "left_semi").groupBy("node").agg(
        F.first("regions").alias("regions"), F.first(F.octet_length("regions")).alias("bytes")), "shared-texts")

    hubs = shared.join(popular, F.col("node") == F.col("__node")).groupBy(F.col("band").alias("__band")).agg(
        F.max(F.struct("popularity", "node"))["node"].alias("hub"))
    stars = shared.join(hubs, F.col("band") == F.col("__band")).where("node <> hub").select(
        F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = store(_similar_pairs(stars, content, least), "hub-links")
    joined = store(connected_components(links), "hub-classes")

    known = joined.select(F.col("node").alias("__node"), "component")
    members = store(stars.join(known, F.col("a") == F.col("__node"), "left").select(
        F.col("b").alias("hub"), F.col("a").alias("node"), F.coalesce("component", "a").alias("component")), "hub-members")
    more = store(_links_between_classes(members, content, least), "more-links")
    return connected_components(links.unionByName(more))


def near_duplicate_classes(documents: DataFrame, key: str, least: float = SIMILAR) -> DataFrame:
    """Class of every document: (key, class_id), where ``class_id`` is the smallest key of its class.

    A document similar to no other one is a class of its own.
    """
    signature = F.pandas_udf(sign, SIGNED)
    signed = store(documents.select(F.col(key).alias("__key"), signature("text").alias("s")).select("__key", "s.*"), "signatures")
    classes = text_classes(signed, least).select(F.col("node").alias("__node"), "component")
    placed = signed.select("__key", "node").join(classes, F.col("node") == F.col("__node"), "left").select(
        "__key", F.coalesce("component", "node").alias("component"))
    first = placed.where(F.col("component").isNotNull()).groupBy(F.col("component").alias("__component")).agg(
        F.min("__key").alias("class_id"))
    return placed.join(first, F.col("component") == F.col("__component"), "left").select(
        F.col("__key").alias(key), F.coalesce("class_id", "__key").alias("class_id"))
