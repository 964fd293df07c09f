"""Near-duplicates among documents with missing and repeated ids."""

import corpus_pipeline


def test_documents_are_not_lost_by_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (5, text("c")), (5, text("d")), (5, text("d")), (None, text("d")), (7, text("c"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][0]) for r in kept) == [(0, "a"), (0, "b"), (5, "c"), (5, "d")]
