"""Preference pairs for training: one prompt, and a chosen and a rejected completion with loss masks.

The turns that both conversations begin with are rendered once as the prompt. What follows is rendered per side,
with the places of the assistant's words, the only ones that count towards the loss.

A conversation ends up as one record, so its turns must fit into one row; turns delivered twice are taken once
before they are gathered.

Defined cases: a null text is an empty turn; a null role is rendered as ``unknown``; rows with a null id form one
conversation; equal conversations give empty completions, and a pair is ``trainable`` only if both sides hold an
assistant turn. The opening of a turn mark inside a text is broken up, so that no text can pose as a turn.
Conversations present on one side only make no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"


def gather_turns(turns: DataFrame, key: str, out: str) -> DataFrame:
    """One row per conversation with its turns in order: array of (turn, role, text)."""
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    return turns.groupBy(key).agg(F.sort_array(F.collect_set(turn)).alias(out))


def common_turns(a: Column, b: Column) -> Column:
    """Length of the longest common prefix of two turn arrays, by role and text."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    first_other = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(same))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def render(turns: Column) -> Column:
    """Turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(CLOSE))), "")


def learned_spans(turns: Column) -> Column:
    """Places in the rendered turns that count towards the loss: array of (start, end) in code points.

    A span covers the words of an assistant turn and the mark that ends it.
    """
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.length(_head(t))
        end = start + F.length(t["text"]) + len(CLOSE) - 1
        spans = F.when(t["role"] == LEARNED, F.concat(acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Pairs from two turn tables (key, turn, role, text): prompt, completions, loss spans and turn counts."""
    other = gather_turns(rejected, key, "__b").withColumnRenamed(key, "__key")
    pairs = gather_turns(chosen, key, "__a").join(other, F.col(key).eqNullSafe(F.col("__key")))
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    split = pairs.withColumn("shared_turns", common_turns(F.col("__a"), F.col("__b"))).select(
        key, "shared_turns", F.slice("__a", F.lit(1), F.col("shared_turns")).alias("__prompt"),
        rest(F.col("__a")).alias("__a"), rest(F.col("__b")).alias("__b"))
    return split.select(
        key, "shared_turns", render(F.col("__prompt")).alias("prompt"),
        render(F.col("__a")).alias("chosen"), learned_spans(F.col("__a")).alias("chosen_spans"),
        render(F.col("__b")).alias("rejected"), learned_spans(F.col("__b")).alias("rejected_spans"),
    ).withColumn("trainable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0))
