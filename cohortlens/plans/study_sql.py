"""Reference SQL (DuckDB dialect) of the study tables, over the raw tables registered as views."""

from cohortlens.plans.aki_sql import AKI_COHORT_SQL, AKI_DATASET_EXTRACT_SQL
from cohortlens.plans.study import KEY_ITEMS

_ITEM_COLUMNS = ", ".join(
    f"median(value) FILTER (item = '{item}') AS {item}_median, "
    f"CASE WHEN count(*) FILTER (item = '{item}') > 1 THEN stddev_samp(value) FILTER (item = '{item}') END AS {item}_std"
    for item in KEY_ITEMS)

STUDY_FEATURE_TABLE_SQL = f"""
SELECT c.hadm_id, c.subject_id, c.outcome_death, c.outcome_dialysis, c.outcome_stage, c.outcome_aki_persistent,
       CASE WHEN p.subject_id IS NOT NULL THEN CAST(coalesce(p.gender = 'M', false) AS INTEGER) END AS gender_male,
       floor((epoch_us(a.admittime) - epoch_us(p.dob)) / 86400000000.0) / 365.0 AS raw_age,
       m.* EXCLUDE (hadm_id)
FROM ({AKI_COHORT_SQL}) c
LEFT JOIN admissions a ON a.hadm_id = c.hadm_id
LEFT JOIN patients p ON p.subject_id = a.subject_id
LEFT JOIN (SELECT hadm_id, {_ITEM_COLUMNS} FROM ({AKI_DATASET_EXTRACT_SQL}) GROUP BY hadm_id) m ON m.hadm_id = c.hadm_id
"""

STAGE_SURVIVAL_SQL = f"""
WITH persons AS (
  SELECT c.outcome_stage, p.dod IS NOT NULL AS died,
         epoch_us(coalesce(p.dod, s.seen)) - epoch_us(c.restriction_time) AS followed
  FROM ({AKI_COHORT_SQL}) c LEFT JOIN patients p ON p.subject_id = c.subject_id
  LEFT JOIN (SELECT subject_id, max(dischtime) AS seen FROM admissions GROUP BY subject_id) s ON s.subject_id = c.subject_id
),
days AS (SELECT outcome_stage, CAST(followed // 86400000000 AS INTEGER) AS day, died FROM persons WHERE followed >= 0),
fatal AS (
  SELECT d.outcome_stage, d.day, count(*) AS deaths,
         (SELECT count(*) FROM days r WHERE r.outcome_stage = d.outcome_stage AND r.day >= d.day) AS at_risk
  FROM days d WHERE died GROUP BY d.outcome_stage, d.day
)
SELECT outcome_stage, day, at_risk, deaths,
       (SELECT product(1 - e.deaths / e.at_risk) FROM fatal e
        WHERE e.outcome_stage = f.outcome_stage AND e.day <= f.day) AS survival
FROM fatal f
"""
