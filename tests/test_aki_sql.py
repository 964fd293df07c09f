"""Kidney-injury queries against their reference SQL, on the generated tables and on the odd tables."""

import pytest

from cohortlens.plans import aki, aki_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    (aki.cirrhosis_admissions, aki_sql.CIRRHOSIS_ADMISSIONS_SQL),
    (aki.creatinine_forward_pairs, aki_sql.CREATININE_FORWARD_PAIRS_SQL),
    (aki.creatinine_difference_criterion, aki_sql.CREATININE_DIFFERENCE_CRITERION_SQL),
    (aki.creatinine_ratio_criterion, aki_sql.CREATININE_RATIO_CRITERION_SQL),
    (aki.weight_extract, aki_sql.WEIGHT_EXTRACT_SQL),
    (aki.urine_rate_criterion, aki_sql.URINE_RATE_CRITERION_SQL),
    (aki.aki_onset, aki_sql.AKI_ONSET_SQL),
    (aki.aki_outcome_table, aki_sql.AKI_OUTCOME_TABLE_SQL),
    (aki.aki_persistence, aki_sql.AKI_PERSISTENCE_SQL),
    (aki.aki_cohort, aki_sql.AKI_COHORT_SQL),
    (aki.aki_dataset_extract, aki_sql.AKI_DATASET_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sql, sf001))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(sql, odd))
