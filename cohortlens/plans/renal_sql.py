"""Reference SQL (DuckDB dialect) stating what the renal-replacement queries return.

Each constant is a complete query over the raw tables registered as views under their own names.
"""

from cohortlens.plans.aki_sql import number, whole

RRT_CTE = """
rrt AS (
  SELECT s.hadm_id, s.subject_id, s.starttime, s.endtime,
         coalesce(epoch_us(p.dod) - epoch_us(s.starttime) <= 28 * 86400000000, false) AS outcome_death
  FROM (SELECT hadm_id, subject_id, min(starttime) AS starttime, max(endtime) AS endtime FROM procedure_events
        WHERE itemid IN (710001, 710002, 710003) AND starttime IS NOT NULL AND endtime IS NOT NULL
        GROUP BY hadm_id, subject_id) s
  LEFT JOIN patients p ON p.subject_id = s.subject_id
)"""

DEMO_CTE = """
drows AS (
  SELECT r.hadm_id, r.starttime, a.ethnicity, p.gender, p.dob
  FROM rrt r JOIN admissions a ON a.hadm_id = r.hadm_id JOIN patients p ON p.subject_id = a.subject_id
),
dtop AS (
  SELECT ethnicity, row_number() OVER (ORDER BY n DESC, ethnicity ASC) AS rk
  FROM (SELECT ethnicity, count(*) AS n FROM drows WHERE ethnicity IS NOT NULL GROUP BY ethnicity)
  QUALIFY rk <= 4
),
demo AS (
  SELECT d.hadm_id, CAST(CASE WHEN d.gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender_male,
         (epoch_us(d.starttime) - epoch_us(d.dob)) / 1e6 AS age_seconds,
         CAST(coalesce(t.rk = 1, false) AS INTEGER) AS eth_1, CAST(coalesce(t.rk = 2, false) AS INTEGER) AS eth_2,
         CAST(coalesce(t.rk = 3, false) AS INTEGER) AS eth_3, CAST(coalesce(t.rk = 4, false) AS INTEGER) AS eth_4,
         CAST(t.rk IS NULL AS INTEGER) AS eth_other
  FROM drows d LEFT JOIN dtop t ON t.ethnicity = d.ethnicity
)"""

CHART_CTE = f"""
chart AS (
  SELECT DISTINCT hadm_id, CAST(itemid AS VARCHAR) AS item, charttime, {number('value')} AS value
  FROM chart_events
  WHERE hadm_id IN (SELECT hadm_id FROM rrt) AND charttime IS NOT NULL AND {number('value')} IS NOT NULL
)"""

LAB_CTE = f"""
lab AS (
  SELECT DISTINCT CAST(hadm_id AS BIGINT) AS hadm_id, CAST(itemid AS VARCHAR) AS item, charttime,
         {number('value')} AS value
  FROM lab_events
  WHERE CAST(hadm_id AS BIGINT) IN (SELECT hadm_id FROM rrt) AND charttime IS NOT NULL AND {number('value')} IS NOT NULL
)"""

INFUSION_CTE = """
infusion AS (
  SELECT DISTINCT hadm_id, CAST(itemid AS VARCHAR) AS item, starttime, amount, patientweight FROM input_events
  WHERE hadm_id IN (SELECT hadm_id FROM rrt) AND starttime IS NOT NULL AND amount IS NOT NULL
    AND patientweight IS NOT NULL
)"""

URINE_CTE = """
urine AS (
  SELECT DISTINCT hadm_id, 'UrineOutput' AS item, charttime, value FROM output_events
  WHERE itemid BETWEEN 610001 AND 610004 AND value IS NOT NULL AND charttime IS NOT NULL
    AND hadm_id IN (SELECT hadm_id FROM rrt)
)"""

INCIDENCE_CTE = f"""
incidence AS (
  SELECT DISTINCT hadm_id, {whole('ndc')} AS ndc, 1 AS flag FROM prescriptions
  WHERE {whole('ndc')} IS NOT NULL AND {whole('ndc')} <> 0 AND hadm_id IN (SELECT hadm_id FROM rrt)
)"""

HISTORY_CTE = """
hadm AS (SELECT hadm_id, subject_id, admittime FROM admissions),
first_seen AS (
  SELECT a.subject_id, regexp_replace(d.icd9_code, '^\\s+|\\s+$', '', 'g') AS code, min(a.admittime) AS first_time
  FROM diagnoses_icd d JOIN hadm a ON a.hadm_id = d.hadm_id WHERE d.icd9_code IS NOT NULL
  GROUP BY a.subject_id, code
),
history AS (
  SELECT a.hadm_id, f.code, 1 AS flag FROM hadm a JOIN first_seen f ON f.subject_id = a.subject_id
  WHERE f.first_time < a.admittime
)"""

DEMO_FEATURES = ["gender_male", "age_seconds", "eth_1", "eth_2", "eth_3", "eth_4", "eth_other"]

CONSTANTS_CTE = (
    """
demo_long AS ("""
    + " UNION ALL ".join(f"SELECT hadm_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM demo" for c in DEMO_FEATURES)
    + """),
present AS (
  SELECT * FROM demo_long
  UNION ALL SELECT hadm_id, 'ndc_' || CAST(ndc AS VARCHAR), 1.0 FROM incidence WHERE hadm_id IN (SELECT hadm_id FROM demo)
  UNION ALL SELECT hadm_id, 'pmh_' || code, 1.0 FROM history WHERE hadm_id IN (SELECT hadm_id FROM rrt)
),
cents AS (
  SELECT hadm_id FROM demo UNION SELECT hadm_id FROM history WHERE hadm_id IN (SELECT hadm_id FROM rrt)
),
cvocab AS (SELECT DISTINCT feature FROM present UNION SELECT unnest(["""
    + ", ".join(f"'{c}'" for c in DEMO_FEATURES)
    + """])),
consts AS (
  SELECT e.hadm_id, v.feature, coalesce(p.value, 0.0) AS value
  FROM cents e CROSS JOIN cvocab v LEFT JOIN present p ON p.hadm_id = e.hadm_id AND p.feature = v.feature
)"""
)


def bins_cte(source: str, keys: str) -> str:
    """Gap-filled 6-hour bins of ``source`` (columns keys..., side, off, value) per (keys, side)."""
    return f"""
b0 AS (SELECT *, (off - min(off) OVER (PARTITION BY {keys}, side)) // 21600000000 AS bin FROM {source}),
agg AS (
  SELECT {keys}, side, bin, avg(value) AS mean, stddev_samp(value) AS std, count(value) AS n, sum(value) AS total
  FROM b0 GROUP BY ALL
),
mx AS (SELECT {keys}, side, max(bin) AS mb FROM agg GROUP BY ALL),
spine AS (SELECT {keys}, side, unnest(range(0, mb + 1)) AS bin FROM mx),
bins AS (
  SELECT s.*, CAST(CASE WHEN s.side = 'before' THEN s.bin + 1 ELSE s.bin END AS INTEGER) AS step,
         a.mean, a.std, coalesce(a.n, 0) AS n, coalesce(a.total, 0.0) AS total
  FROM spine s LEFT JOIN agg a USING ({keys}, side, bin)
)"""


CHART_SPLIT_CTE = """
split AS (
  SELECT c.hadm_id, c.item, c.charttime, c.value,
         CASE WHEN c.charttime < r.starttime THEN 'before' ELSE 'after' END AS side,
         epoch_us(c.charttime) - epoch_us(r.starttime) AS off
  FROM chart c JOIN rrt r ON r.hadm_id = c.hadm_id WHERE c.charttime <> r.starttime
)"""

FAMILY_CTE = f"""
ev AS (
  SELECT 'chart' AS family, hadm_id, item, charttime AS ts, value FROM chart
  UNION ALL SELECT 'lab', hadm_id, item, charttime, value FROM lab
  UNION ALL SELECT DISTINCT 'infusion', hadm_id, item, starttime, amount FROM infusion
  UNION ALL SELECT 'urine', hadm_id, item, charttime, value FROM urine
),
fsplit AS (
  SELECT e.family, e.hadm_id, e.item, e.value, CASE WHEN e.ts < r.starttime THEN 'before' ELSE 'after' END AS side,
         epoch_us(e.ts) - epoch_us(r.starttime) AS off
  FROM ev e JOIN rrt r ON r.hadm_id = e.hadm_id WHERE e.ts <> r.starttime AND e.value IS NOT NULL
),
{bins_cte('fsplit', 'family, hadm_id, item')},
info AS (SELECT family, side, max(CASE WHEN side = 'before' THEN step ELSE step + 1 END) AS t FROM bins GROUP BY ALL),
items AS (SELECT DISTINCT family, side, item FROM bins),
ents AS (SELECT DISTINCT family, hadm_id, side FROM bins),
shared AS (
  SELECT e.hadm_id, e.side, least(min(i.t), 28) AS keep FROM ents e JOIN info i USING (family, side)
  GROUP BY e.hadm_id, e.side HAVING count(DISTINCT e.family) = 4
),
grid AS (
  SELECT e.family, e.hadm_id, e.side,
         unnest(CASE WHEN e.side = 'before' THEN range(1, s.keep + 1) ELSE range(0, s.keep) END) AS step
  FROM ents e JOIN shared s ON s.hadm_id = e.hadm_id AND s.side = e.side
),
cells AS (
  SELECT g.family, g.hadm_id, g.side, CAST(g.step AS INTEGER) AS step, it.item,
         coalesce(b.mean, 0.0) AS mean, coalesce(b.std, 0.0) AS std, coalesce(CAST(b.n AS DOUBLE), 0.0) AS n,
         coalesce(b.total, 0.0) AS total
  FROM grid g JOIN items it ON it.family = g.family AND it.side = g.side
  LEFT JOIN bins b ON b.family = g.family AND b.hadm_id = g.hadm_id AND b.side = g.side AND b.step = g.step
                  AND b.item = it.item
),
fpanel AS (
  SELECT hadm_id, side, step, item || '_mean' AS feature, mean AS value FROM cells WHERE family <> 'urine'
  UNION ALL SELECT hadm_id, side, step, item || '_std', std FROM cells WHERE family <> 'urine'
  UNION ALL SELECT hadm_id, side, step, item || '_n', n FROM cells WHERE family <> 'urine'
  UNION ALL SELECT hadm_id, side, step, item || '_total', total FROM cells WHERE family = 'urine'
),
panel AS (
  SELECT * FROM fpanel UNION ALL SELECT hadm_id, 'const', 0, feature, value FROM consts
)"""

PANEL_CTES = ",".join([RRT_CTE, DEMO_CTE, CHART_CTE, LAB_CTE, INFUSION_CTE, URINE_CTE, INCIDENCE_CTE, HISTORY_CTE,
                       CONSTANTS_CTE, FAMILY_CTE])

RENAL_REPLACEMENT_COHORT_SQL = f"WITH {RRT_CTE} SELECT * FROM rrt"

INTERVAL_EXTENT_SQL = """
SELECT hadm_id, itemid, min(starttime) AS first_start, max(endtime) AS last_end,
       count(*) FILTER (WHERE starttime IS NOT NULL AND endtime IS NOT NULL) AS n,
       count(*) FILTER (WHERE starttime IS NULL OR endtime IS NULL) AS n_missing
FROM procedure_events GROUP BY hadm_id, itemid
"""

RENAL_REPLACEMENT_DEMOGRAPHICS_SQL = f"WITH {RRT_CTE}, {DEMO_CTE} SELECT * FROM demo"

CHART_EXTRACT_LOOKBACK_SQL = f"WITH {RRT_CTE}, {CHART_CTE} SELECT * FROM chart"

LAB_EXTRACT_LOOKBACK_SQL = f"WITH {RRT_CTE}, {LAB_CTE} SELECT * FROM lab"

INFUSION_EXTRACT_SQL = f"WITH {RRT_CTE}, {INFUSION_CTE} SELECT * FROM infusion"

URINE_OUTPUT_EXTRACT_SQL = f"WITH {RRT_CTE}, {URINE_CTE} SELECT * FROM urine"

PRESCRIPTION_INCIDENCE_SQL = f"WITH {RRT_CTE}, {INCIDENCE_CTE} SELECT * FROM incidence"

DIAGNOSIS_MULTI_HOT_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

BEFORE_AFTER_SPLIT_SQL = f"""
WITH {RRT_CTE}, {CHART_CTE}, {CHART_SPLIT_CTE}
SELECT hadm_id, item, charttime, value, side, off // 1000000 AS offset_seconds FROM split
"""

BEFORE_AFTER_TIME_BINS_SQL = f"""
WITH {RRT_CTE}, {CHART_CTE}, {CHART_SPLIT_CTE}, {bins_cte('split', 'hadm_id, item')}
SELECT hadm_id, item, side, step, mean, std, n, total FROM bins
"""

TIME_STEP_PANEL_SQL = f"""
WITH {RRT_CTE}, {CHART_CTE}, {CHART_SPLIT_CTE}, {bins_cte('split', 'hadm_id, item')},
info AS (SELECT side, max(CASE WHEN side = 'before' THEN step ELSE step + 1 END) AS t FROM bins GROUP BY side),
items AS (SELECT DISTINCT side, item FROM bins),
ents AS (SELECT DISTINCT hadm_id, side FROM bins),
grid AS (
  SELECT e.hadm_id, e.side, unnest(CASE WHEN e.side = 'before' THEN range(1, i.t + 1) ELSE range(0, i.t) END) AS step
  FROM ents e JOIN info i ON i.side = e.side
)
SELECT g.hadm_id, g.side, CAST(g.step AS INTEGER) AS step, it.item, coalesce(b.mean, 0.0) AS value
FROM grid g JOIN items it ON it.side = g.side
LEFT JOIN bins b ON b.hadm_id = g.hadm_id AND b.side = g.side AND b.step = g.step AND b.item = it.item
"""

CONSTANT_FEATURES_SQL = f"""
WITH {RRT_CTE}, {DEMO_CTE}, {INCIDENCE_CTE}, {HISTORY_CTE}, {CONSTANTS_CTE}
SELECT * FROM consts
"""

CONSOLIDATED_PANEL_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"

FLATTEN_CTE = """
after AS (SELECT * FROM panel WHERE side = 'after'),
st AS (
  SELECT * FROM (SELECT hadm_id, step, row_number() OVER (PARTITION BY hadm_id ORDER BY step) AS k
                 FROM (SELECT DISTINCT hadm_id, step FROM after)) WHERE k <= {head}
),
tf AS (SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS f FROM (SELECT DISTINCT feature FROM after)),
cf AS (SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS f FROM (SELECT DISTINCT feature FROM consts)),
ns AS (SELECT max(k) AS n FROM st),
nf AS (SELECT count(*) AS n FROM tf),
fents AS (SELECT DISTINCT hadm_id FROM after),
fcells AS (
  SELECT a.hadm_id, (s.k - 1) * (SELECT n FROM nf) + t.f AS j, a.value
  FROM after a JOIN st s ON s.hadm_id = a.hadm_id AND s.step = a.step JOIN tf t ON t.feature = a.feature
  UNION ALL
  SELECT c.hadm_id, (SELECT n FROM ns) * (SELECT n FROM nf) + f.f, c.value
  FROM consts c JOIN cf f ON f.feature = c.feature WHERE c.hadm_id IN (SELECT hadm_id FROM fents)
),
pos AS (
  SELECT (k - 1) * (SELECT n FROM nf) + t.f AS j
  FROM tf t CROSS JOIN (SELECT unnest(range(1, (SELECT n FROM ns) + 1)) AS k)
  UNION ALL SELECT (SELECT n FROM ns) * (SELECT n FROM nf) + f FROM cf
),
fdense AS (
  SELECT e.hadm_id, p.j, coalesce(c.value, 0.0) AS value
  FROM fents e CROSS JOIN pos p LEFT JOIN fcells c ON c.hadm_id = e.hadm_id AND c.j = p.j
),
fstats AS (SELECT j, min(value) AS lo, max(value) AS hi FROM fdense GROUP BY j)"""

FLATTENED_TRAINING_MATRIX_SQL = f"""
WITH {PANEL_CTES}, {FLATTEN_CTE.format(head=28)}
SELECT d.hadm_id, CAST(d.j AS INTEGER) AS j,
       CASE WHEN s.hi = s.lo THEN 0.0 ELSE (d.value - s.lo) / (s.hi - s.lo) END AS value, r.outcome_death
FROM fdense d JOIN fstats s ON s.j = d.j LEFT JOIN rrt r ON r.hadm_id = d.hadm_id
"""

NEXT_STEP_PAIRS_SQL = f"""
WITH {PANEL_CTES},
after AS (SELECT * FROM panel WHERE side = 'after'),
mm AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM after GROUP BY feature),
sc AS (
  SELECT a.hadm_id, a.step, a.feature, CASE WHEN mm.hi = mm.lo THEN 0.0 ELSE (a.value - mm.lo) / (mm.hi - mm.lo) END AS v
  FROM after a JOIN mm ON mm.feature = a.feature
),
vec AS (SELECT hadm_id, step, list(v ORDER BY feature) AS x FROM sc GROUP BY hadm_id, step)
SELECT * FROM (SELECT hadm_id, step, x, lead(x) OVER (PARTITION BY hadm_id ORDER BY step) AS y FROM vec)
WHERE y IS NOT NULL
"""

# The incremental extract holds the same rows as one batch pass over the whole chart table, keyed by row_id.
CHART_EXTRACT_INCREMENTAL_SQL = f"""
WITH {RRT_CTE}
SELECT DISTINCT row_id, hadm_id, CAST(itemid AS VARCHAR) AS item, charttime, {number('value')} AS value
FROM chart_events
WHERE hadm_id IN (SELECT hadm_id FROM rrt) AND charttime IS NOT NULL AND {number('value')} IS NOT NULL
"""
