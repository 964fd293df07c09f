"""Training-text operators against brute-force versions, on made-up rows that include odd ones."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (
    decontamination, language, mixing, near_duplicates, passages, personal_data, preferences, quality, slots,
    suffix_merge, url_reputation,
)
from cohortlens.llm.text import word_count

SCHEMA = "doc_id long, text string, lang string, source string, kept string, shard string, n_words string"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeo"), rng.integers(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, an edited copy, repeats, nulls, empty and long texts, a repeated row."""
    base = prose(1, 300)
    edited = base.split()
    edited[100] = "changed"
    texts = [base, base, " ".join(edited), prose(2, 200), None, "", "   ", "a b", "word " * 400, prose(3, 30_000),
             prose(4, 80) + " " + base[300:700], "ünïcödé ÄÖ 漢字 " * 60, "x" * 5000]
    out = [(i, t, ("en", "de", None)[i % 3], ("s1", "s2", None)[i % 3], "k", "s", "w") for i, t in enumerate(texts)]
    return [*out, out[3]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_match_brute_force(documents, rows):
    got = sorted(tuple(r) for r in passages.remove_repeats(documents, "doc_id").collect())
    seen, expected = set(), []
    for doc, text in sorted((r[0], r[1] or "") for r in rows):
        data = text.encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                covered[at:at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, c in zip(data, covered) if not c)
        runs = len([r for r in bytes(covered).split(b"\0") if r])
        expected.append((doc, len(data), sum(covered), runs, hashlib.sha256(kept).hexdigest()))
    assert got == sorted(expected)


def test_merged_transforms_find_repeated_windows():
    rng = np.random.default_rng(0)
    for _ in range(60):
        strings = [bytes(rng.choice(list(b"ab\0"), rng.integers(1, 50)).astype(np.uint8)) for _ in range(9)] + [b"a" * 40]
        seen, expected = set(), []
        for s in strings:
            windows = [s[i:i + 6] for i in range(len(s) - 5)]
            expected.append([i for i, w in enumerate(windows) if w in seen or w in windows[:i]])
            seen.update(windows)
        got = suffix_merge.repeated_windows(strings, 6, shard_bytes=60, known=3)
        assert [g.tolist() for g in got] == expected


def test_near_duplicates(documents, rows):
    got = dict(near_duplicates.near_duplicate_classes(documents, "doc_id").distinct().collect())
    assert got[0] == got[1] == got[2] == 0
    assert all(got[i] == i for i in range(3, len(rows) - 1))


def test_similar_pair_among_many_texts_with_a_common_part(spark):
    common, texts = prose(50, 300).split(), []
    for i in range(40):  # each shares 80% of its words with all others, which makes them less than 0.8 alike
        texts.append(common + prose(100 + i, 75).split())
    texts.append(texts[7][:-10])
    texts.append([*texts[8][:-12], *prose(99, 12).split()])
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = dict(near_duplicates.near_duplicate_classes(documents, "doc_id").collect())
    assert got == {i: i for i in range(40)} | {40: 7, 41: 8}


def test_every_similar_pair_of_a_large_bucket_is_linked(spark):
    # Thirty regions shared by all, twenty by each pair: only the texts of a pair are similar, and none to the hub.
    rng = np.random.default_rng(5)
    common, rows = rng.integers(0, 2**32, 30), [(0, [1, 2], list(range(30)))]
    for pair in range(300):
        own = rng.integers(0, 2**32, 20)
        rows += [(2 * pair + side + 1, [1], [*common, *own, *rng.integers(0, 2**32, 2)]) for side in (0, 1)]
    rows.append((10_000, [2], [7, 8, 9]))
    signed = spark.createDataFrame([(n, b, bytearray(np.array(r, np.uint32).tobytes())) for n, b, r in rows], near_duplicates.SIGNED)
    got = {r["node"]: r["component"] for r in near_duplicates.text_classes(signed).collect()}
    assert got == {n: n - (n + 1) % 2 for n in range(1, 601)}


def test_joining_links_match_all_pairs():
    rng = np.random.default_rng(6)
    texts = [np.flatnonzero(rng.random(40) < 0.85).astype(np.uint32) for _ in range(150)]
    root = list(range(150))
    for a in range(150):
        for b in range(a):
            both = len(np.intersect1d(texts[a], texts[b]))
            if both >= 0.85 * (len(texts[a]) + len(texts[b]) - both):
                root = [root[b] if r == root[a] else r for r in root]
    classes = list(range(150))
    links = near_duplicates.joining_links(np.arange(150), np.arange(150), [t.tobytes() for t in texts], 0.85)
    for a, b in links:
        classes = [classes[b] if c == classes[a] else c for c in classes]
    assert len(links) == 150 - len(set(root)) and len(set(zip(root, classes))) == len(set(root)) == len(set(classes))


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(7)
    keys = near_duplicates.mix(np.arange(1, 201, dtype=np.uint64))
    a, b = rng.uniform(0.1, 3, 200), rng.uniform(0.1, 3, 200)
    signature = [near_duplicates.dart_signatures(*near_duplicates.weighted_regions(keys, w),
                                                 np.array([int(np.ceil(w).sum())]), 4000)[0] for w in (a, b)]
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.035


def test_language_marginalises_all_cuts():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    table, chance = language.PieceTable(pieces), np.linspace(0.05, 0.4, 8)

    def brute(text: str) -> float:
        return 1.0 if not text else sum(chance[i] * brute(text[len(p):]) for i, p in enumerate(pieces) if text.startswith(p))

    words = ["▁ab", "▁abba", "▁bab"]
    ahead = language.forward(table.edges(words), chance[:, None], len(words))
    for number, word in enumerate(words):
        assert ahead[number, len(word), 0] == pytest.approx(brute(word))


def test_language_accuracy_and_odd_rows(spark, documents):
    english = "the quick brown fox and the lazy dog went over there with those that were here before"
    german = "der schnelle braune fuchs und der faule hund gingen über die straße zu den anderen nach hause"
    rows = [(" ".join(np.random.default_rng(i).permutation(t.split())), lang) for i in range(30) for t, lang in ((english, "en"), (german, "de"))]
    pieces = language.read_pieces()
    models = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), pieces)
    asked = spark.createDataFrame([("the dog was over there",), ("der hund und die straße",), (None,), ("12 !",), ("",)], "text string")
    got = [r["p"]["lang_pred"] for r in asked.coalesce(1).select(language.predict_language(F.col("text"), spark, pieces, models).alias("p")).collect()]
    assert got == ["en", "de", "und", "und", "und"]
    none = language.fit_languages(spark.createDataFrame([], "text string, lang string"), pieces)
    scores = documents.select(language.predict_language(F.col("text"), spark, pieces, none)["score"].alias("s")).distinct().collect()
    assert [r["s"] for r in scores] == [0.0]


def test_reordered_benchmark_item_is_found(spark):
    item = prose(11, 40)
    words = item.split()
    shuffled = " ".join(words[20:] + ["between"] + words[:20])
    texts = [("x " + item.upper() + "! y",), (shuffled,), (" ".join(words[:20]),), (None,), ("",), (prose(12, 500),)]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, prose(13, 30))], "item_id long, text string")
    found = spark.createDataFrame(texts, "text string").coalesce(1).select(decontamination.leaks(F.col("text"), bench).alias("l")).collect()
    assert [[(m["item_id"], m["covered"], m["tiles"]) for m in r["l"]] for r in found] == [[(1, 40, 1)], [(1, 40, 2)], [], [], [], []]


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 7}" if i % 7 else None, int(5 + i * i % 50)) for i in range(7000)] + [(9, "s2", 0)] * 3
    measured = spark.createDataFrame(rows, "id long, source string, size long").withColumn("hash", mixing.mix_hash("id"))
    chosen = mixing.thresholds(measured, mixing.source_targets(measured))
    taken = mixing.with_copies(measured, chosen, F.col("hash"), "m").groupBy("source").agg(
        F.sum(F.col("m.copies") * F.col("size")).alias("taken"), F.first("m.target").alias("target"), F.max("m.copies").alias("most")).collect()
    names = sorted({r[1] for r in rows if r[1]}) + [None]
    size = Counter()
    for _, s, n in rows:
        size[s] += n
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, rest = {}, 1.5 * sum(size.values())
    while True:  # share out by weight, fix what overflows, share the excess again
        free = [s for s in names if s not in target]
        over = [s for s in free if rest * weight[s] / sum(weight[f] for f in free) > 2 * size[s]]
        if not over:
            target |= {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
            break
        target |= {s: 2.0 * size[s] for s in over}
        rest = 1.5 * sum(size.values()) - sum(target.values())
    for r in taken:
        assert r["target"] == pytest.approx(target[r["source"]])
        assert abs(r["taken"] - r["target"]) <= 55 and r["most"] <= 2


def test_slots_balance_and_move_little(spark, tmp_path):
    rng = np.random.default_rng(2)
    size = {slot: int(n) for slot, n in enumerate(rng.integers(50, 500, 512))}
    held = lambda m: np.bincount(m, [size[s] for s in range(512)], 8)
    first = slots.rebalance(slots.even_map(8, 512), size, 8)
    assert held(first).max() - held(first).min() <= 5
    size[3] += 3000
    second = slots.rebalance(first, size, 8)
    assert held(second).max() - held(second).min() <= 50
    assert sum(a != b for a, b in zip(first, second)) < 100
    slots.save_map(spark, first, str(tmp_path / "map"), 1)
    sizes = spark.createDataFrame(list(size.items()), "slot int, bytes long")
    assert slots.rebalance_stored(sizes, str(tmp_path / "map"), 8, 512) == 2
    assert [r["shard"] for r in slots.load_map(spark, str(tmp_path / "map")).orderBy("slot").collect()] == second


def test_shard_positions_have_no_gap(spark, documents):
    placed = documents.withColumn("v", slots.slot_of("doc_id", slots=8)).withColumn("shard", F.col("v") % 3)
    got = slots.position_in_shard(placed, "v", ["doc_id"], "at").groupBy("shard").agg(F.sort_array(F.collect_list("at")).alias("a")).collect()
    assert all(r["a"] == list(range(len(r["a"]))) for r in got)


def test_quality_counts_match_brute_force(documents, rows):
    got = {r["doc_id"]: r for r in quality.judge_quality(documents).collect()}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        assert (got[doc]["n_words"], got[doc]["word_chars"], got[doc]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert got[doc]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_personal_data_offsets_and_mask(spark):
    # Addresses and numbers are made up for this test.
    text = "é mail a.b@c.example.org or call (212) 555-0100, +1 (555) 010-0199; 10.0.0.1 999.1.1.1, 4111 1111 1111 1111 a@b.c_d@e.f"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    base = [(personal_data.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in found[1]["base"]]
    assert base == [("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.1"),
                    ("card", "4111 1111 1111 1111"), ("email", "a@b.c"), ("email", "_d@e.f")]
    assert "(212) 555-0100" in [text[s["start"]:s["end"]] for s in found[1]["spans"]]
    assert found[2]["spans"] == found[3]["spans"] == []
    spans = F.array(F.struct(F.lit(7).alias("start"), F.lit(0).alias("kind"), F.lit(24).alias("end")))
    masked = docs.where("doc_id = 1").select(personal_data.mask(F.col("text"), spans).alias("m")).first()["m"]
    assert masked == text[:7] + "[email]" + text[24:]


def test_labeler_reliability_is_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.4
    votes = [np.where(rng.random(20_000) < right, truth, ~truth).astype(int) for right in (0.95, 0.8, 0.7)]
    patterns = Counter(zip(*(v.tolist() for v in votes)))
    chance = personal_data.estimate_reliability(list(patterns.items()))
    for (pattern, _), p in zip(patterns.items(), chance):
        actual = truth[np.all([v == x for v, x in zip(votes, pattern)], axis=0)].mean()
        assert abs(p - actual) < 0.08


def test_url_rules_and_reputation(spark):
    bad = [("http://bad.example.com/x", True)] * 40 + [("http://good.example.com/x", False)] * 400
    odd = [("HTTPS://A.Example.NET/en/1?q", None), ("https://a.example.net/de", None), ("x://example.net", None), (None, None), ("nothing", None), ("a://new.example.com/", None)]
    pages = spark.createDataFrame([(u, b, "h") for u, b in bad + odd], "url string, bad boolean, host string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.judge_urls(pages.withColumn("url2", F.col("url")), "url", "bad").collect()}
    assert got["http://bad.example.com/x"][3] == "block" and got["http://good.example.com/x"][3] == "allow"
    assert got["HTTPS://A.Example.NET/en/1?q"] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got["https://a.example.net/de"][2:] == ("net/", "block") and got["x://example.net"][1:] == ("", None, "allow")
    assert got[None][:2] == got["nothing"][:2] == ("", "") and got["a://new.example.com/"][3] == "allow"


def test_preference_pairs_round_trip(spark):
    # Chat turns are made up for this test.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?"), (1, 3, "assistant", "because <|im_end|>"),
              (2, 0, "user", None), (2, 1, "assistant", "same"), (1, 0, "user", "hi"), (3, 0, None, "alone")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "why?"), (1, 3, "assistant", "no"),
                (2, 0, "user", None), (2, 1, "assistant", "same")]
    make = lambda rows: spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in preferences.preference_pairs(make(chosen), make(rejected)).collect()}
    assert set(got) == {1, 2} and got[1]["shared_turns"] == 3 and got[1]["trainable"] and not got[2]["trainable"]
    assert got[1]["prompt"].endswith("<|im_start|>user\nwhy?<|im_end|>\n") and got[2]["chosen"] == ""
    span = got[1]["chosen_spans"][0]
    assert got[1]["chosen"][span["start"]:span["end"]] == "because < |im_end|><|im_end|>"


def test_empty_tables(spark, nothing):
    assert passages.remove_repeats(nothing, "doc_id").count() == 0
    assert near_duplicates.near_duplicate_classes(nothing, "doc_id").count() == 0
    assert quality.judge_quality(nothing).count() == 0
    assert personal_data.find_personal_data(nothing.select("doc_id", "text")).count() == 0
    measured = nothing.select("source", word_count(F.col("text")).alias("size"), mixing.mix_hash("doc_id").alias("hash"))
    assert mixing.thresholds(measured, mixing.source_targets(measured)).count() == 0
    pages = spark.createDataFrame([], "url string, bad boolean")
    assert url_reputation.judge_urls(pages, "url", "bad").count() == 0


def test_pipeline_keeps_what_it_should(spark, documents, rows, tmp_path):
    import corpus_pipeline

    root = str(tmp_path)
    documents.write.parquet(root + "/documents.parquet")
    spark.createDataFrame([(1, rows[3][1][:400])], "item_id long, text string").write.parquet(root + "/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, root).select("doc_id").collect()}
    assert not kept & {1, 2, 3, 4, 5, 6}
    assert zlib.crc32(b"") == 0 and kept
