"""The operators applied to a data set folder: one function of (spark, root) per job."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    decontamination, filter_audit, language, lexical_search, mixing, near_duplicates, passages, personal_data, quality, slots,
    subwords, url_reputation,
)
from cohortlens.llm.text import utf8_bytes, word_count
from cohortlens.session import shared_dir
from cohortlens.sources import read_table, store

SHARDS = 40
RECORD_OVERHEAD = 16


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by url rules and host reputation."""
    pages = read_table(spark, root, "pages").select("page_id", "url", url_reputation.page_is_junk(F.col("html")).alias("bad"))
    return url_reputation.judge_urls(store(pages, "page-outcomes"), "url", "bad").select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")


def stored_slot_map(spark: SparkSession, sizes: DataFrame, shards: int) -> DataFrame:
    """A new slot map, rebalanced once on the measured slot sizes and stored in the shared folder."""
    path = f"{shared_dir(spark)}/cohortlens-slot-maps/{uuid4().hex}"
    return slots.load_map(spark, path, slots.rebalance_stored(sizes, path, shards))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and position of every document, with shard sizes evened out through the slot map."""
    size = utf8_bytes(F.col("text")) + RECORD_OVERHEAD
    records = store(read_table(spark, root, "documents").select(
        "doc_id", size.alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        slots.slot_of("doc_id", "text").alias("virtual_slot")), "shard-records")
    slot_map = stored_slot_map(spark, slots.slot_sizes(records, "virtual_slot", "size"), SHARDS)
    placed = slots.place(records, "virtual_slot", slot_map)
    return slots.position_in_shard(placed, "virtual_slot", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document so that sources meet their target sizes."""
    measured = store(read_table(spark, root, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), mixing.mix_hash("doc_id", "text").alias("hash")),
        "mix-sizes")
    chosen = mixing.thresholds(measured, mixing.source_targets(measured))
    return mixing.with_copies(measured, chosen, F.col("hash"), "mix").select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the keep verdict of every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document: those of the fixed patterns, and all."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the fourth quarter (by the checksum of the id), on which accuracy can be measured.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    pieces = language.read_pieces()
    models = language.fit_languages(documents.where(~F.col("held_out")).select("text", "lang"), pieces)
    predicted = language.predict_language(F.col("text"), spark, pieces, models)
    return documents.select("doc_id", "held_out", predicted.alias("p")).select("doc_id", "held_out", "p.lang_pred", "p.score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row per document and benchmark item that the document contains."""
    found = decontamination.leaks(F.col("text"), read_table(spark, root, "benchmark"))
    rows = read_table(spark, root, "documents").select("doc_id", found.alias("leaks"))
    return rows.select("doc_id", F.inline("leaks")).withColumn("coverage", F.col("covered") / F.col("words"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document, named by its smallest document id."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(documents, "doc_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that occurred earlier are removed."""
    return passages.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), "doc_id")


FILTERS = {"A": "short", "B": "repetitive", "C": "shouting", "D": "markup", "E": "copy"}


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per source and filter order, and how many good and toxic documents among it."""
    documents = read_table(spark, root, "documents").select(
        "doc_id", "source", "text", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_hash"))
    marked = store(filter_audit.text_failures(documents).drop("text"), "filter-failures")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.mark_copies(marked, "doc_id", "text_hash").join(labels, "doc_id", "left")
    return filter_audit.audit_filters(rows, "source", FILTERS, {"good_lost": "good", "toxic_lost": "toxic"})


def document_subwords(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of the text they give back."""
    model = subwords.read_model()
    encoded = read_table(spark, root, "documents").select("doc_id", subwords.encode(F.col("text"), model).alias("e"))
    return encoded.select(
        "doc_id", F.size("e.ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("e.ids", ","), 256).alias("ids_sha256"),
        F.sha2("e.text", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
