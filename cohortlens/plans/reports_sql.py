"""Reference SQL (DuckDB dialect) stating what the report queries return."""

CROSSTAB_SHARES_SQL = """
WITH a AS (SELECT admission_type, hospital_expire_flag FROM admissions WHERE admission_type IS NOT NULL),
counts AS (SELECT admission_type, hospital_expire_flag, count(*) AS n FROM a GROUP BY ALL),
grid AS (SELECT t.admission_type, f.hospital_expire_flag
         FROM (SELECT DISTINCT admission_type FROM a) t, (SELECT DISTINCT hospital_expire_flag FROM a) f),
full_ AS (SELECT g.admission_type, g.hospital_expire_flag, coalesce(c.n, 0) AS n FROM grid g
          LEFT JOIN counts c ON c.admission_type = g.admission_type
                            AND c.hospital_expire_flag IS NOT DISTINCT FROM g.hospital_expire_flag)
SELECT admission_type, hospital_expire_flag, n,
       coalesce(100.0 * n / sum(n) OVER (PARTITION BY admission_type), 0.0) AS row_pct,
       100.0 * n / (SELECT count(*) FROM a) AS population_pct
FROM full_
"""

ROC_CURVE_SQL = """
WITH s AS (
  SELECT CAST(hadm_id AS BIGINT) AS hadm_id, max(valuenum) AS score FROM lab_events
  WHERE itemid = 410012 AND valuenum IS NOT NULL AND hadm_id IS NOT NULL GROUP BY 1
),
sl AS (SELECT s.score, a.hospital_expire_flag AS label FROM s JOIN admissions a USING (hadm_id)
       WHERE a.hospital_expire_flag IS NOT NULL),
tot AS (SELECT sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS P, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS N FROM sl),
auc AS (
  SELECT CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0 THEN
    (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
     FROM sl p, sl n WHERE p.label = 1 AND n.label <> 1) / ((SELECT P FROM tot) * (SELECT N FROM tot)) END AS auc
),
pts AS (
  SELECT CAST(d.score AS DOUBLE) AS threshold,
         (SELECT count(*) FROM sl WHERE label <> 1 AND score >= d.score) AS fp,
         (SELECT count(*) FROM sl WHERE label = 1 AND score >= d.score) AS tp
  FROM (SELECT DISTINCT score FROM sl) d
)
SELECT threshold,
       CASE WHEN (SELECT N FROM tot) > 0 THEN fp / (SELECT N FROM tot) END AS fpr,
       CASE WHEN (SELECT P FROM tot) > 0 THEN tp / (SELECT P FROM tot) END AS tpr,
       (SELECT auc FROM auc) AS auc
FROM pts
UNION ALL
SELECT 'Infinity'::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END, (SELECT auc FROM auc) FROM tot
"""
