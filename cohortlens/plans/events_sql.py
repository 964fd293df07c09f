"""Reference SQL (DuckDB dialect) stating what the cleaning, substitution and scaling queries return."""

from cohortlens.plans.aki_sql import number
from cohortlens.plans.events import COMA_SCALE

UNIQUE_CHART_CTE = "uchart AS (SELECT DISTINCT * FROM chart_events)"

EVENT_CLEAN_QUARANTINE_SQL = f"""
WITH {UNIQUE_CHART_CTE}
SELECT row_id, hadm_id, itemid, charttime, {number('value')} AS value FROM uchart
WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL AND {number('value')} IS NOT NULL
"""

CHART_QUARANTINE_SQL = f"""
WITH {UNIQUE_CHART_CTE}
SELECT row_id,
       CASE WHEN hadm_id IS NULL THEN 'no_admission' WHEN charttime IS NULL THEN 'no_time' ELSE 'no_number' END
         AS reason,
       value AS raw_value, hadm_id, itemid, charttime
FROM uchart
WHERE hadm_id IS NULL OR charttime IS NULL OR {number('value')} IS NULL
"""

_SCALE_ROWS = ",\n".join(
    f"({item}, '{text}', {float(score)})" for item, answers in COMA_SCALE.items() for text, score in answers.items()
)

CHART_VALUE_SUBSTITUTION_SQL = f"""
WITH {UNIQUE_CHART_CTE},
scale(itemid, answer, score) AS (VALUES {_SCALE_ROWS})
SELECT * FROM (
  SELECT c.row_id, c.hadm_id, c.itemid, c.charttime, coalesce(s.score, {number('c.value')}) AS value
  FROM uchart c
  LEFT JOIN scale s ON s.itemid = c.itemid AND s.answer = regexp_replace(c.value, '^\\s+|\\s+$', '', 'g')
  WHERE c.hadm_id IS NOT NULL
) WHERE value IS NOT NULL
"""

MIN_MAX_SCALE_SQL = """
SELECT row_id, itemid,
       CASE WHEN max(valuenum) OVER w = min(valuenum) OVER w THEN 0.0
            ELSE (valuenum - min(valuenum) OVER w) / (max(valuenum) OVER w - min(valuenum) OVER w) END AS scaled
FROM lab_events WHERE valuenum IS NOT NULL
WINDOW w AS (PARTITION BY itemid)
"""
