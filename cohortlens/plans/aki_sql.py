"""Reference SQL (DuckDB dialect) stating what the kidney-injury queries return.

Each constant is a complete query over the raw tables registered as views under their own names. The
tests run them next to the Spark jobs and compare the results. Shared pieces are CTE fragments.
"""


def number(col: str) -> str:
    """SQL for the plain decimal written in a text column, or NULL."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def whole(col: str) -> str:
    """SQL for the whole number written in a text column, or NULL."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


CIRRHOSIS_CTE = f"""
cirr AS (
  SELECT DISTINCT hadm_id, subject_id FROM diagnoses_icd WHERE {whole('icd9_code')} IN (5712, 5715, 5716)
)"""

SERIES_ALL_CTE = f"""
series_all AS (
  SELECT DISTINCT CAST(hadm_id AS BIGINT) AS hadm_id, charttime, {number('value')} AS value
  FROM lab_events
  WHERE itemid = 410012 AND hadm_id IS NOT NULL AND charttime IS NOT NULL AND {number('value')} IS NOT NULL
)"""

SERIES_CTE = SERIES_ALL_CTE + """,
series AS (SELECT * FROM series_all WHERE hadm_id IN (SELECT hadm_id FROM cirr))"""


def pairs_cte(source: str, hours: int, name: str = "pairs") -> str:
    """Each row of ``source`` with the first row at least ``hours`` later (by time, then value)."""
    return f"""
{name}_s AS (
  SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY charttime, value) AS seq FROM {source}
),
{name}_p AS (
  SELECT b.*, (SELECT min(x.seq) FROM {name}_s x
               WHERE x.hadm_id = b.hadm_id AND x.charttime >= b.charttime + INTERVAL {hours} HOUR) AS pseq
  FROM {name}_s b
),
{name} AS (
  SELECT p.hadm_id, p.charttime, p.value, p.seq, q.charttime AS partner_time, q.value AS partner_value
  FROM {name}_p p LEFT JOIN {name}_s q ON q.hadm_id = p.hadm_id AND q.seq = p.pseq
)"""


CIRRHOSIS_ADMISSIONS_SQL = f"""
WITH {CIRRHOSIS_CTE}
SELECT hadm_id, subject_id FROM cirr
"""

CREATININE_FORWARD_PAIRS_SQL = f"""
WITH {SERIES_ALL_CTE}, {pairs_cte('series_all', 48)}
SELECT hadm_id, charttime, value, partner_time, partner_value FROM pairs
"""

DIFFERENCE_CTE = pairs_cte("series", 48, "dpairs") + """,
dwin AS (
  SELECT hadm_id, partner_time, row_number() OVER (PARTITION BY hadm_id ORDER BY charttime, value) AS rn
  FROM dpairs WHERE partner_value - value >= 0.3
),
difference AS (
  SELECT a.hadm_id, w.hadm_id IS NOT NULL AS hit, w.partner_time AS criterion_time,
         CAST(CASE WHEN w.hadm_id IS NULL THEN -1 WHEN a.mx > 4 THEN 3 ELSE 1 END AS INTEGER) AS stage
  FROM (SELECT hadm_id, max(value) AS mx FROM series GROUP BY hadm_id) a
  LEFT JOIN (SELECT * FROM dwin WHERE rn = 1) w ON w.hadm_id = a.hadm_id
)"""

RATIO_CTE = pairs_cte("series", 168, "rpairs") + """,
rr AS (SELECT *, CASE WHEN value <> 0 THEN partner_value / value END AS r FROM rpairs),
rwin AS (
  SELECT hadm_id, partner_time, CASE WHEN r >= 3 THEN 3 WHEN r >= 2 AND r <= 2.9 THEN 2 ELSE 1 END AS st,
         row_number() OVER (PARTITION BY hadm_id ORDER BY charttime, value) AS rn
  FROM rr WHERE r >= 1.5
),
ratio AS (
  SELECT a.hadm_id, w.hadm_id IS NOT NULL AS hit, w.partner_time AS criterion_time,
         CAST(CASE WHEN w.hadm_id IS NULL THEN -1 WHEN a.mx > 4 THEN 3 ELSE w.st END AS INTEGER) AS stage
  FROM (SELECT hadm_id, max(value) AS mx FROM series GROUP BY hadm_id) a
  LEFT JOIN (SELECT * FROM rwin WHERE rn = 1) w ON w.hadm_id = a.hadm_id
)"""

WEIGHTS_CTE = f"""
wr AS (
  SELECT DISTINCT row_id, hadm_id, {number('value')} AS w FROM chart_events
  WHERE itemid = 310014 AND hadm_id IS NOT NULL
),
weights AS (SELECT hadm_id, avg(w) AS weight, count(*) AS n FROM wr WHERE w IS NOT NULL GROUP BY hadm_id)"""

RATE_CTE = """
u AS (
  SELECT o.row_id, o.hadm_id, o.charttime, o.value, w.weight FROM output_events o JOIN weights w USING (hadm_id)
  WHERE o.itemid BETWEEN 610001 AND 610004 AND o.value IS NOT NULL AND o.valueuom IS NOT NULL
    AND o.hadm_id IN (SELECT hadm_id FROM cirr)
),
us AS (
  SELECT *, row_number() OVER o AS seq, sum(value) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM u WINDOW o AS (PARTITION BY hadm_id ORDER BY charttime, value, row_id)
),
up AS (
  SELECT b.*, (SELECT min(x.seq) FROM us x
               WHERE x.hadm_id = b.hadm_id AND x.charttime >= b.charttime + INTERVAL 6 HOUR) AS pseq
  FROM us b
),
uq AS (
  SELECT p.hadm_id, p.seq, j.charttime AS pt, (epoch_us(j.charttime) - epoch_us(p.charttime)) / 3600000000.0 AS h,
         CASE WHEN p.weight <> 0 AND j.charttime <> p.charttime
              THEN (j.cum - p.cum) / p.weight / ((epoch_us(j.charttime) - epoch_us(p.charttime)) / 3600000000.0)
         END AS rate
  FROM up p JOIN us j ON j.hadm_id = p.hadm_id AND j.seq = p.pseq
),
uwin AS (
  SELECT hadm_id, pt, CASE WHEN h <= 24 AND rate <= 0.3 THEN 3 WHEN h <= 12 THEN 2 ELSE 1 END AS st,
         row_number() OVER (PARTITION BY hadm_id ORDER BY seq) AS rn
  FROM uq WHERE rate > 0 AND rate < 0.5
),
rate AS (
  SELECT a.hadm_id, w.hadm_id IS NOT NULL AS hit, w.pt AS criterion_time, CAST(coalesce(w.st, -1) AS INTEGER) AS stage
  FROM (SELECT DISTINCT hadm_id FROM u) a LEFT JOIN (SELECT * FROM uwin WHERE rn = 1) w ON w.hadm_id = a.hadm_id
)"""

ONSET_CTE = """
hits AS (
  SELECT hadm_id, criterion_time, 0 AS rk, 'difference' AS criterion, stage FROM difference WHERE hit
  UNION ALL SELECT hadm_id, criterion_time, 1, 'ratio', stage FROM ratio WHERE hit
  UNION ALL SELECT hadm_id, criterion_time, 2, 'rate', stage FROM rate WHERE hit
),
onset AS (
  SELECT h.hadm_id, c.subject_id, h.criterion_time AS onset_time, h.criterion, CAST(h.stage AS INTEGER) AS stage
  FROM (SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY criterion_time, rk) AS rn FROM hits) h
  JOIN cirr c ON c.hadm_id = h.hadm_id
  WHERE h.rn = 1
)"""

OUTCOME_CTE = f"""
dialysis AS (SELECT DISTINCT hadm_id FROM procedures_icd WHERE {whole('icd9_code')} IN (3995, 5498)),
orows AS (
  SELECT o.subject_id, o.hadm_id, o.onset_time AS restriction_time,
         epoch_us(p.dod) - epoch_us(o.onset_time) AS dus, o.stage
  FROM onset o LEFT JOIN patients p ON p.subject_id = o.subject_id
),
otab AS (
  SELECT subject_id, hadm_id, restriction_time, dus // 1000000 AS death_interval,
         coalesce(dus <= 28 * 86400000000, false) AS outcome_death,
         hadm_id IN (SELECT hadm_id FROM dialysis) AS outcome_dialysis,
         CAST(stage AS INTEGER) AS outcome_stage,
         row_number() OVER (PARTITION BY subject_id ORDER BY restriction_time DESC, hadm_id DESC) AS rn
  FROM orows WHERE dus IS NULL OR dus > 2 * 86400000000
),
outcomes AS (
  SELECT subject_id, hadm_id, restriction_time, death_interval, outcome_death, outcome_dialysis, outcome_stage
  FROM otab WHERE rn = 1
)"""

PERSISTENCE_CTE = """
pers AS (
  SELECT o.hadm_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM series s WHERE s.hadm_id = o.hadm_id) THEN NULL
              ELSE coalesce((SELECT min(s.value) FROM series s WHERE s.hadm_id = o.hadm_id
                               AND s.charttime > o.restriction_time
                               AND s.charttime < o.restriction_time + INTERVAL 7 DAY) <= 1.4, false)
         END AS outcome_aki_persistent
  FROM outcomes o
)"""

ALL_CTES = ",".join([CIRRHOSIS_CTE, SERIES_CTE, DIFFERENCE_CTE, RATIO_CTE, WEIGHTS_CTE, RATE_CTE, ONSET_CTE])

CREATININE_DIFFERENCE_CRITERION_SQL = f"""
WITH {CIRRHOSIS_CTE}, {SERIES_CTE}, {DIFFERENCE_CTE}
SELECT * FROM difference
"""

CREATININE_RATIO_CRITERION_SQL = f"""
WITH {CIRRHOSIS_CTE}, {SERIES_CTE}, {RATIO_CTE}
SELECT * FROM ratio
"""

WEIGHT_EXTRACT_SQL = f"""
WITH {WEIGHTS_CTE}
SELECT hadm_id, weight, n FROM weights
"""

URINE_RATE_CRITERION_SQL = f"""
WITH {CIRRHOSIS_CTE}, {WEIGHTS_CTE}, {RATE_CTE}
SELECT * FROM rate
"""

AKI_ONSET_SQL = f"""
WITH {ALL_CTES}
SELECT * FROM onset
"""

AKI_OUTCOME_TABLE_SQL = f"""
WITH {ALL_CTES}, {OUTCOME_CTE}
SELECT * FROM outcomes
"""

AKI_PERSISTENCE_SQL = f"""
WITH {ALL_CTES}, {OUTCOME_CTE}, {PERSISTENCE_CTE}
SELECT * FROM pers
"""

AKI_COHORT_SQL = f"""
WITH {ALL_CTES}, {OUTCOME_CTE}, {PERSISTENCE_CTE}
SELECT o.*, p.outcome_aki_persistent FROM outcomes o LEFT JOIN pers p USING (hadm_id)
"""

AKI_DATASET_EXTRACT_SQL = f"""
WITH {ALL_CTES}, {OUTCOME_CTE}
SELECT DISTINCT hadm_id, item, charttime, value FROM (
  SELECT hadm_id, 'c' || CAST(itemid AS VARCHAR) AS item, charttime, {number('value')} AS value
  FROM chart_events WHERE hadm_id IN (SELECT hadm_id FROM outcomes)
  UNION ALL
  SELECT CAST(hadm_id AS BIGINT), 'l' || CAST(itemid AS VARCHAR), charttime, {number('value')}
  FROM lab_events WHERE CAST(hadm_id AS BIGINT) IN (SELECT hadm_id FROM outcomes)
) x WHERE value IS NOT NULL AND charttime IS NOT NULL
"""
