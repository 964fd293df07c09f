"""Dense tables: every entity with every key, without a join that could broadcast the values."""
from cohortlens.plans.renal import flatten_panel


def test_flattened_steps_are_numbered_from_the_first(spark):
    rows = [(h, "after", s, f, float(s * h)) for h in (1, 2) for s in (3, 5, 8) for f in "ab"] + [(1, "const", 0, "c", 9.0)]
    panel = spark.createDataFrame(rows, "hadm_id long, side string, step int, feature string, value double")
    flat = flatten_panel(panel, spark.createDataFrame([(1, True)], "hadm_id long, outcome_death boolean"), head=2)
    assert sorted((r["j"], r["value"]) for r in flat.where("hadm_id = 2").collect()) == [(0, 1.0), (1, 1.0), (2, 1.0), (3, 1.0), (4, 0.0)]
