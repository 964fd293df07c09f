"""Lookback, code consolidation and training roles on made-up events."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cohortlens.plans import renal

START = datetime(2100, 5, 10, 12)


def test_lookback_and_code_map(spark):
    """Made-up readings: two old codes become one, a code outside the map goes, as does what lies too far back."""
    anchors = spark.createDataFrame([(1, 5, START)], "hadm_id long, subject_id long, starttime timestamp")
    rows = [(1, 10, START - timedelta(days=2), "1"), (1, 11, START - timedelta(days=1, hours=23), "2"),
            (1, 12, START, "3"), (1, 10, START + timedelta(days=40), "4"), (2, 10, START, "5")]
    events = spark.createDataFrame(rows, "hadm_id long, itemid long, charttime timestamp, value string")
    codes = spark.createDataFrame([(10, "pulse"), (11, "pulse")], "itemid long, item string")
    read = lambda **kw: sorted((r["item"], r["value"]) for r in renal.chart_rows(events, anchors, **kw).collect())
    assert read() == [("10", 1.0), ("10", 4.0), ("11", 2.0), ("12", 3.0)]
    assert read(code_map=codes) == [("pulse", 1.0), ("pulse", 2.0), ("pulse", 4.0)]
    assert read(lookback_days=2) == [("10", 4.0), ("11", 2.0), ("12", 3.0)]


def test_training_roles(spark):
    cohort = spark.range(40).select(F.col("id").alias("hadm_id"), (F.col("id") % 4 == 0).alias("outcome_death"))
    marked = renal.training_roles(cohort).collect()
    held = [r["outcome_death"] for r in marked if r["role"] == "holdout"]
    assert len(marked) == 40 and sorted(held) == [False, True]
    assert renal.training_roles(cohort).collect() == marked
    assert {r["hadm_id"] for r in renal.training_roles(cohort, seed=8).collect() if r["role"] == "holdout"} != {
        r["hadm_id"] for r in marked if r["role"] == "holdout"}
    listed = renal.training_roles(cohort, [3, 8, 99]).collect()
    assert sorted((r["hadm_id"], r["role"]) for r in listed) == [(3, "both"), (8, "both")]
    assert renal.training_roles(cohort, head=5).count() == 7
