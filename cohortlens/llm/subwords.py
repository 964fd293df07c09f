"""Subword ids of texts and back, exactly as a public SentencePiece model gives them.

In the vocabulary a space is a visible marker, and no piece continues after a word into the next marker. So a text can be
cut before every run of markers, and the marked words are segmented on their own without changing the result. Words
repeat heavily: a task keeps a table of the distinct marked words it has met, segments each once, and joins the ids of a
text together by the positions of its words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
MARKED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
HELD_WORDS = 300_000  # a task starts its table anew beyond this many words
CHARS_TOGETHER = 2_000_000


def read_model(path: str | None = None) -> bytes:
    """The model file: ``path``, or the one in the folder that ``TOKENIZER_DIR`` names.

    Raises ValueError if a piece of the model reaches over a marker, or if the model changes texts before it cuts them;
    marked words can't be segmented on their own then.
    """
    from sentencepiece import SentencePieceProcessor

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        content = file.read()
    model = SentencePieceProcessor(model_proto=content)
    if any(re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError("a piece of this model reaches into the next word")
    if model.decode(model.encode("  ａ  b ")) != "  ａ  b ":
        raise ValueError("this model normalises texts")
    return content


def marked_words(text: str) -> list[str]:
    """The text in pieces that begin with their markers; the model puts one more marker before every text."""
    return MARKED_WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


class WordTable:
    """Marked words with their ids (as 32-bit numbers in a row) and the text that these decode to."""

    def __init__(self, model):
        self.model, self.marker = model, model.piece_to_id(SPACE)
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def learn(self, words: set[str]) -> None:
        """Segment the words that are new. A table that holds too many is emptied first."""
        if len(self.ids) > HELD_WORDS:
            self.ids, self.texts = {}, {}
        new = [word for word in words if word not in self.ids]
        # The model adds the first marker itself, but not to an empty text.
        found = [own or [self.marker] for own in self.model.encode([word[1:] for word in new], num_threads=1)]
        self.ids.update(zip(new, (array("i", own).tobytes() for own in found)))
        # Decoding drops the first marker of a text.
        self.texts.update(zip(new, self.model.decode([[self.marker, *own] for own in found], num_threads=1)))

    def segment(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """The ids of every text, and the texts that they give back."""
        split = [marked_words(text) for text in texts]
        self.learn(set().union(*split))
        return ([np.frombuffer(b"".join(map(self.ids.__getitem__, own)), dtype=np.int32) for own in split],
                ["".join(map(self.texts.__getitem__, own))[1:] for own in split])


def encode(text: Column, model: bytes) -> Column:
    """Struct of ``ids`` (array of int) and ``text``, which the ids decode to.

    Ids don't mark the begin and end of a text. A null or empty text has none and gives an empty text.
    """

    @F.pandas_udf("ids array<int>, text string")
    def segment(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        table = WordTable(SentencePieceProcessor(model_proto=model))
        for texts in batches:
            # Results are handed on in steps, so long texts never pile up.
            for _, some in texts.groupby(texts.str.len().cumsum() // CHARS_TOGETHER):
                ids, decoded = table.segment(some.tolist())
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series(decoded, dtype=object)})

    return segment(F.coalesce(text, F.lit("")))


def decode(ids: Column, model: bytes) -> Column:
    """The text of every list of ids; null or no ids give an empty text."""

    @F.pandas_udf("string")
    def join(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for lists in batches:
            yield pd.Series([processor.decode(own.tolist()) if len(own) else "" for own in lists], dtype=object)

    return join(F.coalesce(ids, F.array().cast("array<int>")))
