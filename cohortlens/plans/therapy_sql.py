"""Reference SQL (DuckDB dialect) of the therapy reports, over the raw tables registered as views."""

from cohortlens.plans.aki_sql import SERIES_ALL_CTE, WEIGHTS_CTE, number
from cohortlens.plans.renal_sql import CHART_CTE, FAMILY_CTE, INFUSION_CTE, LAB_CTE, RRT_CTE, URINE_CTE

# Therapy of both bedside systems.
ALL_RRT_CTE = RRT_CTE.replace("FROM procedure_events", """FROM (
          SELECT hadm_id, subject_id, itemid, starttime, endtime FROM procedure_events
          UNION ALL SELECT hadm_id, subject_id, itemid, starttime, endtime FROM therapy_events)""")

THERAPY_OUTCOMES_SQL = f"""
WITH {RRT_CTE}, {SERIES_ALL_CTE},
creat AS (
  SELECT s.hadm_id, max(s.value) AS peak, max({{'t': s.charttime, 'v': s.value}}).v AS last
  FROM series_all s JOIN admissions a ON a.hadm_id = s.hadm_id WHERE s.charttime <= a.dischtime GROUP BY s.hadm_id
)
SELECT r.hadm_id, r.subject_id, r.outcome_death,
       a.hospital_expire_flag IS DISTINCT FROM 1 AS outcome_alive,
       r.endtime <= a.dischtime AS outcome_therapy_free,
       a.hospital_expire_flag IS DISTINCT FROM 1 AND r.endtime <= a.dischtime AS outcome_composite,
       c.peak AS peak_creatinine, c.last AS discharge_creatinine
FROM rrt r JOIN admissions a ON a.hadm_id = r.hadm_id LEFT JOIN creat c ON c.hadm_id = r.hadm_id
"""

KNOWN_AT_START_SQL = f"""
WITH {RRT_CTE},
starts AS (SELECT hadm_id, min(starttime) AS start FROM rrt GROUP BY hadm_id),
known AS (
  SELECT c.hadm_id, c.itemid, c.row_id, c.charttime, c.storetime, {number('c.value')} AS value, s.start
  FROM chart_events c JOIN starts s ON s.hadm_id = c.hadm_id
  WHERE c.charttime <= s.start AND c.storetime <= s.start AND {number('c.value')} IS NOT NULL
)
SELECT hadm_id, itemid, row_id, charttime, value, (epoch_us(start) - epoch_us(charttime)) / 3.6e9 AS hours_old
FROM known
QUALIFY row_number() OVER (PARTITION BY hadm_id, itemid ORDER BY charttime DESC, storetime DESC, row_id DESC) = 1
"""

LATEST_STEPS_SQL = f"""
WITH {ALL_RRT_CTE}, {CHART_CTE}, {LAB_CTE}, {INFUSION_CTE}, {URINE_CTE}, {FAMILY_CTE},
newest AS (
  SELECT hadm_id, max(step) AS last FROM bins
  WHERE side = 'after' AND CASE WHEN family = 'urine' THEN total <> 0 ELSE n > 0 END GROUP BY hadm_id
),
back AS (SELECT hadm_id, last, unnest(range(0, least(last, 7) + 1)) AS back FROM newest),
wanted AS (
  SELECT b.hadm_id, CAST(b.back AS INTEGER) AS back, CAST(b.last - b.back AS INTEGER) AS step, i.family, i.item
  FROM back b CROSS JOIN items i WHERE i.side = 'after'
),
found AS (
  SELECT w.*, coalesce(b.mean, 0.0) AS mean, coalesce(b.std, 0.0) AS std, coalesce(CAST(b.n AS DOUBLE), 0.0) AS n,
         coalesce(b.total, 0.0) AS total
  FROM wanted w LEFT JOIN bins b ON b.side = 'after' AND b.hadm_id = w.hadm_id AND b.family = w.family
                                AND b.item = w.item AND b.step = w.step
)
SELECT hadm_id, back, item || '_mean' AS feature, step, mean AS value FROM found WHERE family <> 'urine'
UNION ALL SELECT hadm_id, back, item || '_std', step, std FROM found WHERE family <> 'urine'
UNION ALL SELECT hadm_id, back, item || '_n', step, n FROM found WHERE family <> 'urine'
UNION ALL SELECT hadm_id, back, item || '_total', step, total FROM found WHERE family = 'urine'
"""

FLUID_BALANCE_SQL = f"""
WITH {ALL_RRT_CTE}, {URINE_CTE}, {WEIGHTS_CTE},
starts AS (SELECT hadm_id, epoch_us(min(starttime)) AS start FROM rrt GROUP BY hadm_id),
runs AS (
  SELECT i.hadm_id, i.amount, epoch_us(i.starttime) - s.start AS a,
         greatest(epoch_us(i.endtime), epoch_us(i.starttime)) - s.start AS b
  FROM input_events i JOIN starts s ON s.hadm_id = i.hadm_id
  WHERE i.amount IS NOT NULL AND lower(regexp_replace(i.amountuom, '^\\s+|\\s+$', '', 'g')) = 'ml'
),
spread AS (
  SELECT *, unnest(range(CAST(floor(a / 864e8) AS BIGINT), CAST(floor(greatest(a, b - 1) / 864e8) AS BIGINT) + 1)) AS day
  FROM runs
),
flows AS (
  SELECT hadm_id, day, 0.0 AS put_out, CASE WHEN b = a THEN amount
         ELSE amount * (least(b, (day + 1) * 86400000000) - greatest(a, day * 86400000000)) / (b - a) END AS taken
  FROM spread
  UNION ALL
  SELECT o.hadm_id, CAST(floor((epoch_us(o.charttime) - s.start) / 864e8) AS BIGINT), o.value, 0.0
  FROM (SELECT hadm_id, charttime, value FROM urine
        UNION ALL SELECT hadm_id, charttime, value FROM output_events
        WHERE itemid NOT BETWEEN 610001 AND 610004 AND value IS NOT NULL) o
  JOIN starts s ON s.hadm_id = o.hadm_id
),
days AS (SELECT hadm_id, day, sum(taken) AS intake_ml, sum(put_out) AS output_ml FROM flows GROUP BY hadm_id, day),
run AS (SELECT *, sum(intake_ml - output_ml) OVER (PARTITION BY hadm_id ORDER BY day) AS balance_ml FROM days)
SELECT r.hadm_id, CAST(r.day AS INTEGER) AS day, r.intake_ml, r.output_ml, r.balance_ml,
       CASE WHEN w.weight > 0 THEN r.balance_ml / (10 * w.weight) END AS overload_pct
FROM run r LEFT JOIN weights w ON w.hadm_id = r.hadm_id
"""
