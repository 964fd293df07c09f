"""Which words count as common in a language."""

from cohortlens.llm import quality


def test_share_is_taken_of_all_words(spark):
    text = " ".join(["often"] * 10 + ["seldom"] * 2 + [f"once{i}" for i in range(988)])
    assert quality.common_words(spark.createDataFrame([(text, "en")], "text string, lang string").coalesce(1)) == ["often"]
