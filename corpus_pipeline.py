"""Corpus preparation in five stages: language, near-duplicates, benchmark leaks, source mix, shards.

Every stage takes the documents that the stage before it kept and returns those it keeps, with the columns of
the documents table; the last one adds the shard. :func:`run` writes the result of each stage and reads it
again, so a lost executor costs tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, language, mixing, near_duplicates, slots
from cohortlens.llm.jobs import RECORD_OVERHEAD, SHARDS, stored_slot_map
from cohortlens.llm.text import utf8_bytes, word_count
from cohortlens.sources import read_table, store

CONFIDENT = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt."""
    pieces = language.read_pieces()
    models = language.fit_languages(docs.select("text", "lang"), pieces)
    predicted = docs.withColumn("__p", language.predict_language(F.col("text"), spark, pieces, models))
    sure = (F.col("__p.lang_pred") != language.UNKNOWN) & (F.col("__p.score") >= CONFIDENT)
    return predicted.where(sure).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class, and one row of it.

    Documents are told apart by id and text, so different texts under one id, or without an id, are all judged.
    One without an id is kept only if no other of its class has one.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    named = docs.withColumn("__own", own)
    classes = near_duplicates.near_duplicate_classes(named, "__own")
    kept = classes.where(F.col("__own") == F.col("class_id")).groupBy(F.col("__own").alias("__kept")).count()
    once = named.join(kept.where("count = 1"), F.col("__own") == F.col("__kept"), "left_semi")
    repeated = named.join(kept.where("count > 1"), F.col("__own") == F.col("__kept"), "left_semi")
    return once.unionByName(repeated.dropDuplicates(["__own"])).drop("__own")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.leaks(F.col("text"), read_table(spark, root, "benchmark"))
    return docs.withColumn("__leaks", found).where(F.size("__leaks") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that every source meets its target size."""
    hashed = mixing.mix_hash("doc_id", "text")
    measured = store(docs.select("source", word_count(F.col("text")).alias("size"), hashed.alias("hash")), "mix-sizes")
    chosen = mixing.thresholds(measured, mixing.source_targets(measured))
    mixed = mixing.with_copies(docs, chosen, hashed, "__mix").where("__mix.copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__mix.copies"))).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of every document, with shard sizes evened out."""
    placed = docs.withColumn("__slot_of", slots.slot_of("doc_id", "text"))
    sizes = slots.slot_sizes(placed.withColumn("__size", utf8_bytes(F.col("text")) + RECORD_OVERHEAD), "__slot_of", "__size")
    return slots.place(placed, "__slot_of", stored_slot_map(spark, sizes, SHARDS)).drop("__slot_of")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data set folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), f"corpus-{name}")
    return docs
