"""Shared text conventions: what a word is, and how large a document counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space ends a word; everything else belongs to one.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_bytes(text: Column) -> Column:
    """UTF-8 length of a text as a long; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
