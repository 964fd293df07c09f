"""Subword ids and decoded texts against the SentencePiece library itself."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm import subwords

TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b   c ", "▁", "a▁b ▁ c", "tab\tand\nline\r\n", "<s> </s> <unk>", "\x00x", "漢字かな交じり文 " * 50,
         "ünïcödé é   　x", "👩‍👩‍👧 flags 🇩🇪", "word " * 30_000, "x" * 20_000, "numbers 1234567890 " * 3, "a"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], subwords.VOCABULARY))


def test_same_as_whole_texts(spark, library):
    model = subwords.read_model()
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").repartition(2)
    encoded = rows.select("id", subwords.encode(F.col("text"), model).alias("e"))
    again = subwords.decode(F.col("e.ids"), model).alias("again")
    got = {r.id: (r.ids, r.text, r.again) for r in encoded.select("id", "e.*", again).collect()}
    for at, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert got[at] == (ids, library.decode(ids), library.decode(ids))


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" ▁\nthea.'0"), st.characters(exclude_categories=["Cs"]))))
def test_words_are_segmented_as_in_the_text(library, text):
    [ids], [decoded] = subwords.WordTable(library).segment([text])
    assert ids.tolist() == library.encode(text) and decoded == library.decode(ids.tolist())


def test_no_rows(spark):
    model = subwords.read_model()
    assert spark.createDataFrame([], "text string").select(subwords.encode(F.col("text"), model)).count() == 0
