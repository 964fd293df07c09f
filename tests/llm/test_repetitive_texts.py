"""Texts with very many matches or repeated words: same results as plain search, in time that grows with their length."""

import random
import re
import time

from cohortlens.llm import personal_data
from cohortlens.llm.decontamination import Benchmark, tile


def plain_tiles(item, runs, least):
    """Greedy string tiling by comparing every pair of places at every length."""
    taken, used, tiles = set(), set(), []
    for size in range(len(item), least - 1, -1):
        for r, run in enumerate(runs):
            for t in range(len(run) - size + 1):
                for p in range(len(item) - size + 1):
                    own, other = set(range(p, p + size)), {(r, t + i) for i in range(size)}
                    if item[p:p + size] == run[t:t + size] and not own & taken and not other & used:
                        taken |= own
                        used |= other
                        tiles.append(size)
    return tiles


def test_tiles_equal_plain_search():
    dice = random.Random(3)
    for _ in range(300):
        letters = dice.choice([1, 2, 3, 8])
        some = lambda least, most: [dice.randint(1, letters) for _ in range(dice.randint(least, most))]
        item, runs = some(0, 22), [some(2, 15) for _ in range(dice.randint(0, 3))]
        assert tile(item, runs, 2) == plain_tiles(item, runs, 2)


def test_one_word_repeated_is_tiled_in_seconds():
    begin = time.monotonic()
    item, text = " ".join(["spam"] * 5_000), " ".join(["spam"] * 20_000)
    assert [m["covered"] for m in Benchmark([(1, item)]).matches(text, 0.8)] == [5_000]
    assert time.monotonic() - begin < 20


def test_items_under_five_words_match_whole_texts_only():
    block = Benchmark([(1, "Why not?"), (2, ""), (3, "why, not")])
    assert [m["item_id"] for m in block.matches("why not", 0.8)] == [1, 3]
    assert block.matches("why not now", 0.8) == block.matches("", 0.8) == block.matches(None, 0.8) == []


def test_places_in_a_text_of_200_000_numbers(spark):
    # Addresses and numbers are made up for the test.
    text = " ".join(f"10.0.{i % 300}.7" if i % 2 else f"555-201-{i % 9000 + 1000} " for i in range(200_000))
    begin = time.monotonic()
    docs = spark.createDataFrame([(1, text), (2, None), (3, "a@b.org \U0001F600 c@d.org")], "doc_id long, text string")
    found = {r["doc_id"]: r["base"] for r in personal_data.find_candidates(docs).collect()}
    assert time.monotonic() - begin < 120
    due = [m.span() for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if int(m[0].split(".")[2]) <= 255]
    assert [(s["start"], s["end"]) for s in found[1] if s["kind"] == 1] == due
    assert found[2] == [] and [(s["start"], s["end"]) for s in found[3]] == [(0, 7), (10, 17)]
