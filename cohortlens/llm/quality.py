"""Document quality: counting rules, and distance from how a language usually looks.

Two histograms describe a document: its characters by class, and its words by common word (all others in one
bin). Each is compared with the same histogram of the document's language over the whole table by
Jensen-Shannon distance (0: equal, 1: nothing in common). Short texts scatter, so the allowed distances widen
with few words, and texts below a minimum length are left to the counting rules.

Defined cases: a null text counts as empty; documents with a null language are compared with each other.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import SPACE, WORD
from cohortlens.sources import store

COMMON_SHARE = 0.005  # a common word makes up at least this share of its language's words
MIN_WORDS = 50
ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars", "common", "char_distance",
         "word_distance", "base_failed", "kept")
MOST_CHARS, MOST_WORDS = 0.2, 0.3


def repeated_window_words(hashes: Column, size: int = 3) -> Column:
    """Words lying in a window of ``size`` words that occurs twice or more, from the array of all word hashes.

    Windows are sorted by content, so repeats become neighbours; the union of their places is then summed up.
    """
    grams = hashes
    for step in range(1, size):
        grams = F.zip_with(grams, F.slice(hashes, F.lit(step + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(grams, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated_places(p: Column) -> Column:
        same = lambda x, j: (F.get(p, j - 1)["h"].eqNullSafe(x["h"])) | (F.get(p, j + 1)["h"].eqNullSafe(x["h"]))
        return F.sort_array(F.transform(F.filter(p, same), lambda x: x["i"]))

    places = F.get(F.transform(F.array(placed), repeated_places), F.lit(0))
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        places, start,
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(size), i - acc["last"])).alias("n")),
        lambda acc: acc["n"])


def measure(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``text`` by the counts that the rules and both histograms need."""
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    spaces, upper, digits, marks = count(f"[{SPACE}]"), count(r"\p{Lu}"), count(r"\p{Nd}"), count(r"[\p{P}\p{S}]")
    counted = documents.select(
        *[c for c in documents.columns if c != "text"], F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("__words"),
        lines.alias("__lines"), F.length(text).alias("__length"), spaces.alias("__spaces"), upper.alias("__upper"),
        digits.alias("__digits"), marks.alias("__marks"), count(r"[#*$%&|<>]").alias("n_symbols"))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary or [""], "__words", "__common").transform(counted)
    common = vector_to_array("__common")
    n_words = F.size("__words").cast("long")
    letters = F.col("__length") - F.col("__spaces") - F.col("__upper") - F.col("__digits") - F.col("__marks")
    hashed = vectors.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    return hashed.select(
        *[c for c in documents.columns if c != "text"], n_words.alias("n_words"),
        (F.col("__length") - F.col("__spaces")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("__hashes")).alias("n_repeat_words"),
        F.array(*[c.cast("double") for c in (F.col("__spaces"), F.col("__upper"), F.col("__digits"), F.col("__marks"), letters)]).alias("chars"),
        common.alias("common"))


def common_words(documents: DataFrame, share: float = COMMON_SHARE) -> list[str]:
    """Words that make up at least ``share`` of the words of some language, at most 1/share of them per language."""
    words = documents.select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = store(words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    whole = counts.groupBy(F.col("lang").alias("__lang")).agg(F.sum("n").alias("__all"))
    often = counts.join(whole, F.col("lang").eqNullSafe(F.col("__lang"))).where(F.col("n") >= share * F.col("__all"))
    return sorted(r["word"] for r in often.select("word").distinct().collect())


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (square root of the divergence in bits) of two arrays that each sum to 1."""
    half = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: half(a, (a + b) / 2) + half(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def _shares(counts: Column, whole: Column) -> Column:
    return F.transform(counts, lambda c: F.coalesce(F.try_divide(c, whole), F.lit(0.0)))


def histograms(measured: DataFrame) -> DataFrame:
    """Turn the counts into shares: ``chars`` by class, ``common`` by common word with a last bin for all others."""
    listed = F.aggregate("common", F.lit(0.0), lambda x, y: x + y)
    words = F.concat("common", F.array(F.col("n_words") - listed))
    return (measured.withColumn("chars", _shares(F.col("chars"), F.aggregate("chars", F.lit(0.0), lambda x, y: x + y)))
            .withColumn("common", _shares(words, F.col("n_words"))))


def language_references(shares: DataFrame, classes: int, words: int) -> DataFrame:
    """Mean histograms per language, each document weighing the same."""
    mean = lambda column, n: F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(n)])
    long_enough = shares.where(F.col("n_words") >= MIN_WORDS)
    return long_enough.groupBy(F.col("lang").alias("__lang")).agg(
        mean("chars", classes).alias("__chars"), mean("common", words).alias("__common"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Counts, distances and verdicts per document; ``documents`` needs ``text`` and ``lang``.

    The text is left out; input columns named like an output are replaced.

    ``base_failed``: under 50 words, or more than half of them in repeated three-word windows. ``kept`` is false
    for those and for documents too far from their language.
    """
    documents = documents.drop(*ADDED)
    vocabulary = common_words(documents)
    shares = store(histograms(measure(documents, vocabulary)), "quality-histograms")
    references = store(language_references(shares, 5, max(1, len(vocabulary)) + 1), "language-references")
    judged = shares.join(references, F.col("lang").eqNullSafe(F.col("__lang")), "left")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    chance = 1 / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    far = (F.col("char_distance") > MOST_CHARS + 0.5 * chance) | (F.col("word_distance") > MOST_WORDS + 1.2 * chance)
    return (judged.withColumn("char_distance", jensen_shannon(F.col("chars"), F.col("__chars")))
            .withColumn("word_distance", jensen_shannon(F.col("common"), F.col("__common")))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
            .drop("__lang", "__chars", "__common", "chars", "common"))
