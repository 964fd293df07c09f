"""Reference SQL (DuckDB dialect) of the study's cohort flow."""

from cohortlens.plans.features_sql import BASE, CT_CTE, FILL_CTE, KNN_CTE, MATRIX_CTE, NN_CTE, SEQ_CTE

STUDY_COHORT_FLOW_SQL = f"""{BASE}, {CT_CTE}, {KNN_CTE}, {NN_CTE}, {SEQ_CTE}, {FILL_CTE}, {MATRIX_CTE},
s1 AS (SELECT hadm_id, subject_id, hospital_expire_flag FROM admissions),
s2 AS (SELECT * FROM s1 WHERE hadm_id IN (SELECT hadm_id FROM cirr)),
s3 AS (SELECT * FROM s2 WHERE hadm_id IN (SELECT hadm_id FROM difference UNION SELECT hadm_id FROM ratio
                                          UNION SELECT hadm_id FROM rate)),
s4 AS (SELECT * FROM s3 WHERE hadm_id IN (SELECT hadm_id FROM onset)),
s5 AS (SELECT * FROM s4 WHERE hadm_id IN (SELECT hadm_id FROM orows WHERE dus IS NULL OR dus > 2 * 86400000000)),
s6 AS (SELECT * FROM s5 WHERE hadm_id IN (SELECT hadm_id FROM outcomes)),
s7 AS (SELECT * FROM s6 WHERE hadm_id IN (SELECT hadm_id FROM sel_r)),
s8 AS (SELECT * FROM s7 WHERE hadm_id IN (SELECT hadm_id FROM matrix)),
counts AS (""" + " UNION ALL ".join(
    f"""
  SELECT {i} AS stage, '{name}' AS name, count(*) AS admissions, count(DISTINCT subject_id) AS patients,
         count(*) FILTER (WHERE hospital_expire_flag = 1) AS deaths FROM s{i}"""
    for i, name in enumerate(
        ["admitted", "cirrhosis", "measured", "injured", "survived", "anchored", "selected", "clustered"], 1)) + """
)
SELECT *, coalesce(lag(admissions) OVER (ORDER BY stage) - admissions, 0) AS excluded FROM counts
"""
