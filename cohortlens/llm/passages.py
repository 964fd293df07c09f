"""Removal of repeated passages: every byte inside a window of 100 bytes that also starts earlier is cut.

Equal windows must meet in one task without sorting the whole corpus. Each window is therefore assigned to the
smallest hash among its short pieces, which depends on nothing but its content. Neighbouring windows with the
same smallest piece travel as one string, and strings whose piece occurs once in the corpus stay at home. Equal
strings are reduced to the earliest. What is left meets in buckets of bounded size, where the strings of each
bucket are divided into shards whose Burrows-Wheeler transforms are merged (:mod:`cohortlens.llm.suffix_merge`) to
find the repeated windows. A piece with more strings than a bucket should hold (a common passage with many different
surroundings) has its windows dealt out one by one by their own hash instead.

"Earlier" means a smaller document id (null first), then an earlier start. Texts are UTF-8 bytes; a null text is
empty; matches never cross documents. Equal texts with one id count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.near_duplicates import STEP, mix
from cohortlens.llm.suffix_merge import repeated_windows
from cohortlens.sources import discard, store

WINDOW = 100
PIECE, LONG_PIECE = 32, 88
KNOWN = 8  # characters by which the sorted shards are first interleaved
SHARD_BYTES, BUCKET_BYTES = 150_000, 300_000
HOT_BYTES = 600_000  # of the strings of one piece
COMMON = 10_000  # runs with one piece that may meet in a task
RANGES = "array<struct<start:int,end:int>>"
TOGETHER = 200  # texts cut up at once


def runs(data: bytes, size: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their smallest piece of ``size`` bytes: (key, first window, number of windows)."""
    count = len(data) - WINDOW + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    places = len(data) - size + 1
    piece = np.zeros(places, np.uint64)
    for at in range(0, size, 8):
        piece = piece * STEP + words[at:at + places]
    piece = mix(piece)
    smallest, reach, width = piece, 1, WINDOW - size + 1
    while reach < width:  # minimum over ever wider ranges
        step = min(reach, width - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    own = piece[:count] == smallest
    first = np.flatnonzero(np.concatenate([[True], (smallest[1:] != smallest[:-1]) | own[:-1]]))
    return smallest[first].view(np.int64), first, np.diff(np.append(first, count))


def _keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([runs((text or "").encode())[0] for text in texts])


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings of the wanted runs of every text."""
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            out = []
            for row in batch.iloc[at:at + TOGETHER].itertuples(index=False):
                data = row.text.encode()
                for key, first, count in zip(*(part[row.numbers].tolist() for part in runs(data))):
                    out.append((row.doc, row.node, key, first, data[first:first + count + WINDOW - 1]))
            yield pd.DataFrame(out, columns=["doc", "node", "key", "start", "string"])


def find_repeats(strings: list[bytes]) -> list[np.ndarray]:
    """Starts of the windows of every string that occur earlier in the list.

    A passage with thousands of different surroundings gives one bucket many strings. Their windows are then dealt
    out once more by a piece nearly as long as a window, and each part is compared on its own.
    """
    parts = 1 + sum(map(len, strings)) // (2 * BUCKET_BYTES)
    if parts == 1:
        return repeated_windows(strings, WINDOW, SHARD_BYTES, KNOWN)
    dealt: list[list[tuple[int, int, int]]] = [[] for _ in range(8 * parts)]
    for number, string in enumerate(strings):
        for key, first, count in zip(*(part.tolist() for part in runs(string, LONG_PIECE))):
            dealt[key % len(dealt)].append((number, first, count))
    found: list[list[np.ndarray]] = [[] for _ in strings]
    for own in dealt:
        seen: dict[bytes, tuple[int, int]] = {}
        for number, first, count in own:
            string = strings[number][first:first + count + WINDOW - 1]
            if seen.setdefault(string, (number, first)) != (number, first):
                found[number].append(np.arange(first, first + count))
        if seen:
            for (number, first), starts in zip(seen.values(), repeated_windows(list(seen), WINDOW, SHARD_BYTES, KNOWN)):
                found[number].append(starts + first)
    return [np.sort(np.concatenate(own)) if own else np.zeros(0, np.int64) for own in found]


def _ranges(starts: np.ndarray) -> list[dict]:
    """Starts of repeated windows as ranges of covered bytes."""
    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
    return [{"start": int(own[0]), "end": int(own[-1]) + WINDOW} for own in np.split(starts, cuts) if len(own)]


def _find_repeats(bucket: pd.DataFrame) -> pd.DataFrame:
    """Repeated windows of the distinct strings of a bucket, compared in the order of their first occurrence."""
    bucket = bucket.sort_values(["doc", "node", "start"], na_position="first", ignore_index=True)
    found = find_repeats(bucket["string"].tolist())
    return pd.DataFrame({"key": bucket["key"], "string_id": bucket["string_id"], "ranges": [_ranges(f) for f in found]})


def _window_hashes(strings: pd.Series) -> pd.Series:
    """A 64-bit hash of every window of each string."""
    def one(data: bytes) -> np.ndarray:
        count = len(data) - WINDOW + 1
        words, found = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)), np.zeros(count, np.uint64)
        for at in (*range(0, WINDOW - 8, 8), WINDOW - 8):
            found = mix((found ^ words[at:at + count]) + STEP)
        return found.view(np.int64)
    return pd.Series([one(data) for data in strings])


def _window_ranges(starts: pd.Series) -> pd.Series:
    return pd.Series([_ranges(np.sort(own)) for own in starts])


def repeats_by_window(strings: DataFrame) -> DataFrame:
    """Repeated windows of distinct strings (key, string_id, doc, node, start, string), each window dealt out by itself."""
    hashes = F.pandas_udf(_window_hashes, "array<bigint>")
    # Every string has a window. The plain explode would look for empty lists first, by hashing the strings of all pieces.
    windows = store(strings.select("key", "string_id", "doc", "node", "start", hashes("string").alias("hashes")).select(
        "key", "string_id", "doc", "node", "start", F.posexplode_outer("hashes").alias("at", "window")), "passage-windows")
    place = F.struct("doc", "node", "start", "at")
    earliest = windows.groupBy(F.col("key").alias("__key"), F.col("window").alias("__window")).agg(
        F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = windows.join(earliest, (F.col("key") == F.col("__key")) & (F.col("window") == F.col("__window"))).where(
        ~place.eqNullSafe(F.col("earliest")))
    ranges = F.pandas_udf(_window_ranges, RANGES)
    found = store(again.groupBy("key", "string_id").agg(F.collect_list("at").alias("at")).select(
        "key", "string_id", ranges("at").alias("ranges")), "passage-window-repeats")
    discard(windows)
    return found


def _packed(start, end):
    """A byte range as one number that sorts by start, which is cheaper to hand to Python than a struct."""
    return F.shiftleft(start.cast("long"), 32) + end


def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Remove the covered bytes: their number, the number of maximal runs, and the checksum of the rest."""
    for texts, covered in batches:
        rows = []
        for text, ranges in zip(texts, covered):
            data, kept, at, removed, spans, last = text.encode(), sha256(), 0, 0, 0, -1
            for start, end in zip(*(part.tolist() for part in np.divmod(np.sort(ranges), 2**32))):
                if start > last:
                    spans += 1
                    kept.update(data[at:start])
                removed += max(0, end - max(start, at))
                at = last = max(at, end)
            kept.update(data[at:])
            rows.append((removed, spans, kept.hexdigest()))
        yield pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])


def covered_ranges(documents: DataFrame) -> DataFrame:
    """Texts with bytes to remove: (node, text, ranges), one row per distinct text, from (doc, node, text)."""
    keys = documents.where(F.octet_length("text") >= WINDOW).select(
        "doc", "node", F.pandas_udf(_keys, "array<bigint>")("text").alias("keys"))
    texts = keys.groupBy("node").agg(F.min("doc").alias("doc"), F.first("keys").alias("keys"))
    keyed = store(texts, "passage-keys")
    placed = keyed.select("node", "doc", F.posexplode("keys").alias("number", "key"))
    often = store(placed.groupBy(F.col("key").alias("__key")).count().where("count > 1"), "passage-shared-pieces")
    same = F.col("key") == F.col("__key")
    common = F.broadcast(often.where(F.col("count") > COMMON))  # few, and too many rows each to meet in one task
    shared = placed.join(common, same, "left_semi").unionByName(
        placed.join(common, same, "left_anti").join(often, same, "left_semi"))
    wanted = store(shared.groupBy(
        F.col("node").alias("__node"), F.col("doc").alias("__doc")).agg(
        F.array_sort(F.collect_list("number")).alias("numbers")), "passage-shared-runs")
    discard(keyed)
    discard(often)
    sharing = store(
        documents.join(wanted, (F.col("node") == F.col("__node")) & F.col("doc").eqNullSafe(F.col("__doc")))
        .select("doc", "node", "text", "numbers").dropDuplicates(["doc", "node"]), "passage-sharing-texts")
    discard(wanted)
    doc_type = sharing.schema["doc"].dataType.simpleString()
    strings = store(
        sharing.mapInPandas(_strings, f"doc {doc_type}, node bigint, key bigint, start int, string binary")
        .withColumn("string_id", F.xxhash64("string")), "passage-strings")
    place = F.struct("doc", "node", "start")
    distinct = strings.groupBy("key", "string_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.first("string").alias("string"))
    distinct = store(distinct, "passage-distinct-strings")
    several = store(distinct.groupBy(F.col("key").alias("__key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("string")).alias("bytes")).where("n > 1"), "passage-pieces")
    columns = ["key", "string_id", "first.*", "string"]
    large = F.broadcast(several.where(F.col("bytes") > HOT_BYTES))
    hot = repeats_by_window(distinct.join(large, same, "left_semi").select(columns))
    whole = distinct.agg(F.sum(F.octet_length("string"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("key"), F.lit(1 + whole // BUCKET_BYTES))
    small = distinct.join(large, same, "left_anti").join(several, same, "left_semi").select(columns)
    partly = small.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(
        _find_repeats, f"key bigint, string_id bigint, ranges {RANGES}")
    partly = store(partly, "passage-repeats").unionByName(hot).withColumnsRenamed({"key": "__key", "string_id": "__string_id"})

    known = distinct.select("key", "string_id", "first", "n").join(
        partly, (F.col("key") == F.col("__key")) & (F.col("string_id") == F.col("__string_id")), "left").where(
        (F.col("n") > 1) | (F.size("ranges") > 0)).select(F.struct("key", "string_id").alias("__id"), "first", "ranges")
    all_of_it = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("string").alias("end")))
    own = F.when(place.eqNullSafe(F.col("first")), F.coalesce("ranges", F.slice(all_of_it, 1, 0))).otherwise(all_of_it)
    cut = strings.join(known, F.struct("key", "string_id") == F.col("__id")).select(
        F.col("node").alias("__node"), F.col("start").alias("__at"), F.inline(own))
    ranges = cut.groupBy("__node").agg(F.collect_list(
        _packed(F.col("__at") + F.col("start"), F.col("__at") + F.col("end"))).alias("ranges"))
    return sharing.join(ranges, F.col("node") == F.col("__node")).select("node", "text", "ranges")


def remove_repeats(documents: DataFrame, key: str) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of the remaining bytes."""
    text = F.coalesce("text", F.lit(""))
    read = documents.select(F.col(key).alias("doc"), text.alias("text"), F.xxhash64(text).alias("node"))
    facts = store(read.select("doc", "node", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), "passage-texts")
    remove = F.pandas_udf(_cut, "n_removed bigint, n_spans bigint, kept_sha256 string")
    cut = store(covered_ranges(read).select(F.col("node").alias("__node"), remove("text", "ranges").alias("cut")), "passage-cuts")

    first = facts.groupBy(F.col("node").alias("__text")).agg(F.min("doc").alias("__first"))
    rows = facts.groupBy("doc", "node", "n_bytes", "sha").agg(F.count(F.lit(1)).cast("int").alias("n"))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).join(first, F.col("node") == F.col("__text"))
    original = (F.col("copy") == 1) & F.col("doc").eqNullSafe(F.col("__first"))
    done = lambda removed, spans, sha: F.struct(removed.alias("n_removed"), spans.alias("n_spans"), sha.alias("kept_sha256"))
    none = done(F.lit(0).cast("long"), F.lit(0).cast("long"), F.col("sha"))
    gone = done(F.col("n_bytes"), F.lit(1).cast("long"), F.sha2(F.lit(""), 256))
    result = F.when(original, F.coalesce("cut", none)).when(F.col("n_bytes") >= WINDOW, gone).otherwise(none)
    return rows.join(cut, F.col("node") == F.col("__node"), "left").withColumn("r", result).select(
        F.col("doc").alias(key), "n_bytes", "r.*")
