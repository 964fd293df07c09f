"""Passages that stand in very many documents with different surroundings."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cohortlens.llm import passages, suffix_merge


def test_more_shards_than_a_byte_can_number():
    rng = np.random.default_rng(3)
    strings = [bytes(rng.choice(list(b"abcd"), 12).astype(np.uint8)) for _ in range(600)]
    seen, expected = set(), []
    for s in strings:
        windows = [s[i:i + 6] for i in range(7)]
        expected.append([i for i, w in enumerate(windows) if w in seen or w in windows[:i]])
        seen.update(windows)
    got = suffix_merge.repeated_windows(strings, 6, shard_bytes=12, known=3)
    assert [g.tolist() for g in got] == expected


def test_windows_of_a_common_piece_are_dealt_out(spark):
    rng = np.random.default_rng(4)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8))
    common, ends = letters(95), [letters(8) for _ in range(3)]
    strings = [letters(8) + common + ends[i % 3] for i in range(30)]
    rows = [(1, i, None if i == 0 else i, i, 0, bytearray(s)) for i, s in enumerate(strings)]
    table = spark.createDataFrame(rows, "key long, string_id long, doc long, node long, start int, string binary")
    got = {r["string_id"]: [tuple(x) for x in r["ranges"]] for r in passages.repeats_by_window(table).collect()}
    expected = {i: passages._ranges(f) for i, f in enumerate(suffix_merge.repeated_windows(strings, 100, 150_000, 92)) if len(f)}
    assert got == {i: [(x["start"], x["end"]) for x in own] for i, own in expected.items()} and got


def test_only_strings_of_common_pieces_are_hashed(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i % 10, i, i, i, 0, bytearray(rng.integers(97, 123, 120).astype(np.uint8))) for i in range(200)]
    strings = spark.createDataFrame(rows, "key long, string_id long, doc long, node long, start int, string binary")
    hashed, hashes = spark.sparkContext.accumulator(0), passages._window_hashes

    def counted(strings: pd.Series) -> pd.Series:
        hashed.add(len(strings))
        return hashes(strings)

    monkeypatch.setattr(passages, "_window_hashes", counted)
    common = spark.createDataFrame([(3,)], "piece long")
    assert passages.repeats_by_window(strings.join(common, F.col("key") == F.col("piece"), "left_semi")).count() == 0
    assert hashed.value == 20


def test_every_text_is_cut_into_runs_once(spark, monkeypatch):
    texts = [chr(97 + i) * 3 + "0123456789" * 12 for i in range(20)] + ["short", ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").withColumn("node", F.xxhash64("text"))
    read, keys = spark.sparkContext.accumulator(0), passages._keys

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            read.add(len(batch))
            yield from keys(iter([batch]))

    monkeypatch.setattr(passages, "_keys", counted)
    assert passages.covered_ranges(documents).count() == 20
    assert read.value == 20


def test_common_pieces_give_the_same_ranges(spark, monkeypatch):
    rng = np.random.default_rng(6)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    line = letters(130)
    rows = [(i, letters(150) + line + letters(150) + (letters(140) if i % 2 else line[:110])) for i in range(12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(passages.remove_repeats(documents, "doc_id").collect())
    assert sum(r["n_spans"] for r in expected) == 11 + 6
    monkeypatch.setattr(passages, "COMMON", 3)
    monkeypatch.setattr(passages, "HOT_BYTES", 1_000)
    assert sorted(passages.remove_repeats(documents, "doc_id").collect()) == expected
