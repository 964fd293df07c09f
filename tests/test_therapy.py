"""Therapy reports against their reference SQL, and the panel report against panels that are really built."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import renal, therapy, therapy_sql
from cohortlens.sources import Tables
from tests.helpers import assert_same_rows, duck

CASES = [
    (therapy.therapy_outcomes, therapy_sql.THERAPY_OUTCOMES_SQL),
    (therapy.known_at_start, therapy_sql.KNOWN_AT_START_SQL),
    (therapy.latest_steps, therapy_sql.LATEST_STEPS_SQL),
    (therapy.fluid_balance, therapy_sql.FLUID_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sql, sf001))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(sql, odd))


def test_panel_report_equals_built_panels(spark, sf001):
    anchors = renal.renal_replacement_cohort(spark, sf001)
    events = renal.family_events(Tables(spark, sf001), anchors)
    rows = []
    for width in (6, 24):
        steps = 7 * 24 // width
        after = renal.panel_features(events, anchors, steps, width).where("side = 'after'")
        is_count = F.col("feature").endswith("_n")
        found = after.agg(
            F.countDistinct("hadm_id"), F.countDistinct("hadm_id", "step"), F.count(F.lit(1)),
            F.avg(F.when(is_count, (F.col("value") == 0).cast("double")))).first()
        rows.append((width, steps, *found))
    report = therapy.panel_width_report(spark, sf001, widths=(6, 24))
    assert rows[0][4] > 0
    assert_same_rows(report, pd.DataFrame(rows, columns=report.columns))


def test_panel_report_without_events(spark, sf001):
    anchors = renal.renal_replacement_cohort(spark, sf001)
    events = renal.family_events(Tables(spark, sf001), anchors).where("false")
    rows = therapy.panel_sizes(events, anchors, 7, (6, 12)).orderBy("width_hours").collect()
    assert [tuple(r) for r in rows] == [(6, 28, 0, 0, 0, None), (12, 14, 0, 0, 0, None)]
