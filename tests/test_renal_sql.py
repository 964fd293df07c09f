"""Renal-replacement queries against their reference SQL, on the generated tables and on the odd tables."""

import pytest

from cohortlens.plans import renal, renal_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    (renal.renal_replacement_cohort, renal_sql.RENAL_REPLACEMENT_COHORT_SQL),
    (renal.interval_extent, renal_sql.INTERVAL_EXTENT_SQL),
    (renal.renal_replacement_demographics, renal_sql.RENAL_REPLACEMENT_DEMOGRAPHICS_SQL),
    (renal.chart_extract_lookback, renal_sql.CHART_EXTRACT_LOOKBACK_SQL),
    (renal.lab_extract_lookback, renal_sql.LAB_EXTRACT_LOOKBACK_SQL),
    (renal.infusion_extract, renal_sql.INFUSION_EXTRACT_SQL),
    (renal.urine_output_extract, renal_sql.URINE_OUTPUT_EXTRACT_SQL),
    (renal.prescription_incidence, renal_sql.PRESCRIPTION_INCIDENCE_SQL),
    (renal.diagnosis_multi_hot, renal_sql.DIAGNOSIS_MULTI_HOT_SQL),
    (renal.before_after_split, renal_sql.BEFORE_AFTER_SPLIT_SQL),
    (renal.before_after_time_bins, renal_sql.BEFORE_AFTER_TIME_BINS_SQL),
    (renal.time_step_panel_chart, renal_sql.TIME_STEP_PANEL_SQL),
    (renal.constant_features, renal_sql.CONSTANT_FEATURES_SQL),
    (renal.consolidated_panel, renal_sql.CONSOLIDATED_PANEL_SQL),
    (renal.flattened_training_matrix, renal_sql.FLATTENED_TRAINING_MATRIX_SQL),
    (renal.next_step_pairs, renal_sql.NEXT_STEP_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sql, sf001))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(sql, odd))
