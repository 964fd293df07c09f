"""Language identification with segmentation-marginalised unigram models.

A language is a probability per piece of a fixed public vocabulary. A word's probability is the sum over all
ways to cut it into pieces, which a forward pass computes in one sweep; a text's is the product over its words.
The piece probabilities are fitted by expectation-maximisation on word counts of labelled documents.

Words are runs of letters in lower case. They are independent, so a task scores each distinct word once and reuses the result for every document it
holds. Runs of any length are summed over all their cuts. Characters outside the vocabulary cost the same in every
language.

Defined cases: a text that is null or has no letter gets ``und`` and score 0, as does every text when nothing
was learned; languages that fit equally well are decided by name.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
VOCABULARY = "piece_bpe_32k.model"
CHUNK = 32  # longer runs are cut for fitting, and rescaled while they are scored
RARE = 1e-7  # probability of a single character that no piece covers, and the least of any piece
START = "▁"  # marks the beginning of a word in the vocabulary
LETTERS = re.compile(r"[^\W\d_]+")  # also finds signs like ² and ½, which are no letters
CACHED_WORDS = 300_000
TOGETHER = 20_000  # new words scored at once


def read_pieces(path: str | None = None) -> list[str]:
    """The pieces of a public subword vocabulary file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return [model.id_to_piece(i) for i in ids]


class PieceTable:
    """Finds all pieces inside many words at once.

    The pieces form a prefix tree whose edges are kept as sorted numbers (node, character), so one binary search
    per step moves all words forward together.
    """

    def __init__(self, pieces: list[str]):
        nodes: dict[tuple[int, str], int] = {}
        ends = {}
        for number, piece in enumerate(pieces):
            node = 0
            for char in piece:
                node = nodes.setdefault((node, char), len(nodes) + 1)
            ends[node] = number
        keys = np.array([(node << 21) | ord(char) for node, char in nodes], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.next = keys[order], np.array(list(nodes.values()), dtype=np.int64)[order]
        self.piece = np.full(len(nodes) + 1, -1, dtype=np.int64)
        self.piece[list(ends)] = list(ends.values())
        self.size = len(pieces)

    def edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """All (word, start, end, piece) with a piece of the vocabulary at word[start:end].

        Characters that are no piece get the piece number ``size`` (unknown), so each word has a cut.
        """
        length = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), length)
        start = np.arange(len(chars)) - np.repeat(np.cumsum(length) - length, length)
        found, known = [], np.zeros(len(chars), bool)
        at, node, depth = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
        while len(at):
            key = (node << 21) | chars[at + depth]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[place] == key
            at, node, depth = at[hit], self.next[place[hit]], depth + 1
            piece = self.piece[node]
            whole = piece >= 0
            if depth == 1:
                known[at[whole]] = True
            found.append((word[at[whole]], start[at[whole]], start[at[whole]] + depth, piece[whole]))
            more = start[at] + depth < length[word[at]]
            at, node = at[more], node[more]
        rest = np.flatnonzero(~known)
        found.append((word[rest], start[rest], start[rest] + 1, np.full(len(rest), self.size)))
        return tuple(np.concatenate(part) for part in zip(*found))


def forward(edges: tuple[np.ndarray, ...], chance: np.ndarray, words: int) -> np.ndarray:
    """Probability of every prefix of every word, summed over all cuts: [word, prefix length, language].

    ``chance`` holds a row of probabilities per piece, the last one for unknown characters.
    """
    word, start, end, piece = edges
    width = int(end.max(initial=0)) + 1
    total = np.zeros((words, width, chance.shape[1]))
    total[:, 0] = 1
    order = np.argsort(end, kind="stable")
    cuts = np.searchsorted(end[order], np.arange(1, width + 1))
    for at in range(1, width):
        own = order[cuts[at - 1]:cuts[at]]
        mass = total[word[own], start[own]] * chance[piece[own]]
        for language in range(chance.shape[1]):
            total[:, at, language] = np.bincount(word[own], mass[:, language], words)
    return total


def log_forward(table: PieceTable, word: str, chance: np.ndarray) -> np.ndarray:
    """Log-probability of one long run per language, summed over all cuts.

    The prefix sums that a later piece can still start from are rescaled again and again, so they never underflow.
    """
    _, start, end, piece = table.edges([word])
    reach = int((end - start).max())
    order = np.argsort(end, kind="stable")
    cuts = np.searchsorted(end[order], np.arange(1, len(word) + 2))
    total, log = np.zeros((len(word) + 1, chance.shape[1])), np.zeros(chance.shape[1])
    total[0] = 1
    for at in range(1, len(word) + 1):
        own = order[cuts[at - 1]:cuts[at]]
        total[at] = (total[start[own]] * chance[piece[own]]).sum(axis=0)
        if at % CHUNK == 0 or at == len(word):
            log += np.log(total[at])
            total[max(0, at - reach):at + 1] /= total[at].copy()
    return log


def _backward(edges: tuple[np.ndarray, ...], chance: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Probability of every suffix of every word, for one language: [word, start]."""
    word, start, end, piece = edges
    width = int(end.max(initial=0)) + 1
    total = np.zeros((len(length), width))
    total[np.arange(len(length)), length] = 1
    order = np.argsort(start, kind="stable")
    cuts = np.searchsorted(start[order], np.arange(width + 1))
    for at in range(width - 2, -1, -1):
        own = order[cuts[at]:cuts[at + 1]]
        total[:, at] += np.bincount(word[own], total[word[own], end[own]] * chance[piece[own]], len(length))
    return total


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text in lower case."""
    runs = LETTERS.findall(text.lower()) if text else []
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


def chunks(word: str) -> list[str]:
    """A word as the models are fitted on it: marked at its start, and cut where it is very long."""
    marked = START + word
    return [marked[i:i + CHUNK] for i in range(0, len(marked), CHUNK)]


def fit_pieces(table: PieceTable, words: list[str], counts: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language from word counts, by expectation-maximisation over all cuts."""
    parts = [(part, n) for word, n in zip(words, counts) for part in chunks(word)]
    texts, weight = [p for p, _ in parts], np.array([n for _, n in parts], dtype=float)
    chance = np.full(table.size + 1, 1 / table.size)
    chance[-1] = RARE
    if not texts:
        return chance
    edges = table.edges(texts)
    word, start, end, piece = edges
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    for _ in range(rounds):
        ahead = forward(edges, chance[:, None], len(texts))[:, :, 0]
        behind = _backward(edges, chance, length)
        used = ahead[word, start] * chance[piece] * behind[word, end] * (weight / behind[:, 0])[word]
        expected = np.bincount(piece, used, table.size + 1)[:-1]
        chance[:-1] = np.maximum(expected / expected.sum(), RARE)
    return chance


def fit_languages(labelled: DataFrame, pieces: list[str], documents: int = 1500) -> dict[str, np.ndarray]:
    """Fit one model per language from (text, lang).

    Each language is fitted on about ``documents`` of its documents, chosen by the hash of their text; their word
    counts are made by Spark and fitted in one task per language.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = {r["lang"]: documents / r["count"] for r in known.groupBy("lang").count().collect()}
    if not shares:
        return {}
    chosen = F.lit(False)
    for lang, share in shares.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1))
    counts = known.where(chosen).select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")).groupBy(
        "lang", "word").agg(F.count(F.lit(1)).alias("n"))

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("word")  # the same sums in the same order on every run
        chance = fit_pieces(PieceTable(pieces), own["word"].tolist(), own["n"].to_numpy())
        return pd.DataFrame({"lang": [own["lang"].iloc[0]], "chance": [chance]})

    rows = counts.groupBy("lang").applyInPandas(fit, "lang string, chance array<double>").collect()
    return {r["lang"]: np.array(r["chance"]) for r in sorted(rows, key=lambda r: r["lang"])}


class Scorer:
    """Log-likelihoods of texts under every language, remembering the words seen so far."""

    def __init__(self, pieces: list[str], models: dict[str, np.ndarray]):
        self.languages = list(models)
        self.table, self.chance = PieceTable(pieces), np.stack(list(models.values()), axis=1)
        self.row: dict[str, int] = {}
        self.score = np.zeros((0, len(models)))

    def learn(self, words: set[str]) -> None:
        """Score words not seen before; the memory is emptied when it holds too many."""
        if len(self.row) > CACHED_WORDS:
            self.row, self.score = {}, self.score[:0]
        new = sorted((w for w in words if w not in self.row), key=len)
        short = sum(len(w) < CHUNK for w in new)
        scores = [self.score]
        for first in range(0, short, TOGETHER):
            texts = [START + w for w in new[first:min(short, first + TOGETHER)]]
            length = np.fromiter(map(len, texts), np.int64, len(texts))
            ahead = forward(self.table.edges(texts), self.chance, len(texts))
            scores.append(np.log(ahead[np.arange(len(texts)), length]))
        scores += [log_forward(self.table, START + w, self.chance)[None] for w in new[short:]]
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        self.score = np.concatenate(scores)

    def predict(self, words: list[str]) -> tuple[str, float]:
        """The most likely language of a text's words and its posterior probability."""
        if not words:
            return UNKNOWN, 0.0
        total = self.score[np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))].sum(axis=0)
        odds = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(odds.max() / odds.sum())


def predict_language(text: Column, spark, pieces: list[str], models: dict[str, np.ndarray]) -> Column:
    """Column struct(lang_pred, score) for a text column.

    The models are a number per piece and language: they grow with the vocabulary and not with the data.
    """
    shared = spark.sparkContext.broadcast((pieces, models))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(*shared.value) if shared.value[1] else None
        for texts in batches:
            rows = [(UNKNOWN, 0.0)] * len(texts) if scorer is None else []
            while len(rows) < len(texts):
                split = [words_of(t) for t in texts.iloc[len(rows):len(rows) + 500]]
                scorer.learn(set().union(*split))
                rows += [scorer.predict(words) for words in split]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)
