"""Languages of texts without spaces and without letters."""

import numpy as np

from cohortlens.llm import language


def test_long_runs_are_summed_over_all_cuts():
    pieces = ["▁", "a", "b", "ab", "ba", "aab", "abab"]
    table = language.PieceTable(pieces)
    rng = np.random.default_rng(4)
    chance = rng.random((len(pieces) + 1, 2)) / 4
    for length in (31, 32, 33, 64, 200):
        word = "▁" + "".join(rng.choice(list("abc"), length))
        whole = language.forward(table.edges([word]), chance, 1)[0, len(word)]
        assert np.allclose(language.log_forward(table, word, chance), np.log(whole))
    assert np.isfinite(language.log_forward(table, "▁" + "c" * 50_000, chance * 1e-6)).all()


def test_signs_are_no_letters():
    assert language.words_of("² ½ ③ 12 _ !") == []
    assert language.words_of("x² m½n Straße 漢字") == ["x", "m", "n", "straße", "漢字"]
