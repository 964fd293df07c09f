"""Reference SQL (DuckDB dialect) stating what the feature-building queries return.

The chain starts from the kidney-injury extract and anchor table; each step is a CTE, and every query
constant selects one step. Pairwise distances are written as plain self-joins: fine for a reference over
small test tables, which is exactly what the Spark jobs avoid at scale.
"""

from cohortlens.plans.aki_sql import ALL_CTES, OUTCOME_CTE, number


def presence_cte(src: str, name: str, threshold: float = 0.75) -> str:
    return f"""
{name}_pairs AS (SELECT DISTINCT hadm_id, item FROM {src}),
{name}_items AS (
  SELECT item FROM {name}_pairs GROUP BY item
  HAVING count(*) >= {threshold} * (SELECT count(DISTINCT hadm_id) FROM {name}_pairs)
),
{name}_adms AS (
  SELECT hadm_id FROM {name}_pairs WHERE item IN (SELECT item FROM {name}_items) GROUP BY hadm_id
  HAVING count(*) > {threshold} * (SELECT count(*) FROM {name}_items)
),
{name} AS (
  SELECT hadm_id, item, charttime, value FROM {src}
  WHERE item IN (SELECT item FROM {name}_items) AND hadm_id IN (SELECT hadm_id FROM {name}_adms)
)"""


EXTRACT_CTE = f"""
ext AS (
  SELECT DISTINCT hadm_id, item, charttime, value FROM (
    SELECT hadm_id, 'c' || CAST(itemid AS VARCHAR) AS item, charttime, {number('value')} AS value
    FROM chart_events WHERE hadm_id IN (SELECT hadm_id FROM outcomes)
    UNION ALL
    SELECT CAST(hadm_id AS BIGINT), 'l' || CAST(itemid AS VARCHAR), charttime, {number('value')}
    FROM lab_events WHERE CAST(hadm_id AS BIGINT) IN (SELECT hadm_id FROM outcomes)
  ) x WHERE value IS NOT NULL AND charttime IS NOT NULL
),
ext_r AS (
  SELECT e.* FROM ext e JOIN outcomes o USING (hadm_id) WHERE e.charttime <= o.restriction_time + INTERVAL 2 DAY
),""" + presence_cte("ext_r", "sel_r") + "," + presence_cte("ext", "sel_w")

CT_CTE = """
ct AS (SELECT hadm_id, item, median(value) AS median, stddev_samp(value) AS std FROM sel_r GROUP BY ALL)"""

KNN_CTE = """
tl AS (SELECT hadm_id, item || '_MEDIAN' AS feature, median AS value FROM ct
       UNION ALL SELECT hadm_id, item || '_STD', std FROM ct),
feats AS (SELECT DISTINCT feature FROM tl),
adms AS (SELECT DISTINCT hadm_id FROM tl),
obs AS (SELECT * FROM tl WHERE value IS NOT NULL),
dist AS (
  SELECT a.hadm_id AS a, b.hadm_id AS b, avg((a.value - b.value) * (a.value - b.value)) AS d
  FROM obs a JOIN obs b ON a.feature = b.feature AND a.hadm_id <> b.hadm_id GROUP BY 1, 2
),
missing AS (
  SELECT ad.hadm_id, f.feature FROM adms ad, feats f
  WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.hadm_id = ad.hadm_id AND o.feature = f.feature)
),
cand AS (
  SELECT m.hadm_id, m.feature, d.b, d.d, o.value,
         row_number() OVER (PARTITION BY m.hadm_id, m.feature ORDER BY d.d, d.b) AS r
  FROM missing m JOIN dist d ON d.a = m.hadm_id JOIN obs o ON o.hadm_id = d.b AND o.feature = m.feature
),
fill AS (
  SELECT hadm_id, feature,
         CASE WHEN min(d) = 0 THEN avg(value) FILTER (WHERE d = 0) ELSE sum(value / d) / sum(1 / d) END AS value
  FROM cand WHERE r <= 5 GROUP BY ALL
),
knn AS (
  SELECT ad.hadm_id, f.feature, coalesce(o.value, fl.value) AS value,
         (o.value IS NULL AND fl.value IS NOT NULL) AS imputed
  FROM adms ad CROSS JOIN feats f
  LEFT JOIN obs o ON o.hadm_id = ad.hadm_id AND o.feature = f.feature
  LEFT JOIN fill fl ON fl.hadm_id = ad.hadm_id AND fl.feature = f.feature
)"""

NN_CTE = """
imp_adm AS (SELECT DISTINCT hadm_id FROM knn WHERE imputed),
complete AS (SELECT hadm_id FROM knn GROUP BY hadm_id HAVING bool_and(NOT imputed AND value IS NOT NULL)),
nd AS (
  SELECT q.hadm_id, c.hadm_id AS neighbor, sqrt(sum((q.value - c.value) * (q.value - c.value))) AS distance
  FROM knn q JOIN knn c ON c.feature = q.feature
  WHERE q.hadm_id IN (SELECT hadm_id FROM imp_adm) AND c.hadm_id IN (SELECT hadm_id FROM complete)
  GROUP BY 1, 2 HAVING bool_and(q.value IS NOT NULL)
),
nn AS (
  SELECT hadm_id, CAST(rank AS INTEGER) AS rank, neighbor, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY distance, neighbor) AS rank FROM nd
  ) WHERE rank <= 5
)"""

SEQ_CTE = """
seq_len AS (
  SELECT CAST(floor(max(c) / 2) AS INTEGER) AS sequence_length FROM (
    SELECT item, floor(max(n) / 2) AS c FROM (SELECT item, hadm_id, count(*) AS n FROM sel_w GROUP BY ALL)
    GROUP BY item
  )
),
seqs AS (
  SELECT hadm_id, item,
         list_resize(list_slice(list(value ORDER BY charttime, value), 1, (SELECT sequence_length FROM seq_len)),
                     (SELECT sequence_length FROM seq_len), 0.0) AS seq
  FROM sel_w GROUP BY ALL
)"""

FILL_CTE = """
items AS (SELECT DISTINCT item FROM seqs),
lack AS (
  SELECT a.hadm_id, i.item FROM (SELECT DISTINCT hadm_id FROM nn) a, items i
  WHERE NOT EXISTS (SELECT 1 FROM seqs s WHERE s.hadm_id = a.hadm_id AND s.item = i.item)
),
donor AS (
  SELECT l.hadm_id, l.item, s.seq FROM lack l JOIN nn ON nn.hadm_id = l.hadm_id
  JOIN seqs s ON s.hadm_id = nn.neighbor AND s.item = l.item
),
donor_cells AS (
  SELECT hadm_id, item, generate_subscripts(seq, 1) AS pos, unnest(seq) AS v FROM donor
),
fillseq AS (
  SELECT hadm_id, item, list(m ORDER BY pos) AS seq FROM (
    SELECT hadm_id, item, pos, avg(v) AS m FROM donor_cells GROUP BY ALL
  ) GROUP BY ALL
),
filled AS (
  SELECT hadm_id, item, seq, false AS filled FROM seqs
  UNION ALL SELECT hadm_id, item, seq, true FROM fillseq
)"""

MATRIX_CTE = """
nitems AS (SELECT count(DISTINCT item) AS n FROM filled),
slen AS (SELECT max(len(seq)) AS l FROM filled),
complete_f AS (SELECT hadm_id FROM filled GROUP BY hadm_id HAVING count(*) = (SELECT n FROM nitems)),
ipos AS (SELECT item, row_number() OVER (ORDER BY item) - 1 AS i FROM (SELECT DISTINCT item FROM filled)),
fpos AS (SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS f FROM (SELECT DISTINCT feature FROM knn)),
seq_cells AS (
  SELECT f.hadm_id, ip.i * (SELECT l FROM slen) + generate_subscripts(f.seq, 1) - 1 AS j0, unnest(f.seq) AS value
  FROM filled f JOIN complete_f USING (hadm_id) JOIN ipos ip USING (item)
),
cells AS (
  SELECT * FROM seq_cells
  UNION ALL
  SELECT c.hadm_id, (SELECT n FROM nitems) * (SELECT l FROM slen) + fp.f, k.value
  FROM complete_f c CROSS JOIN fpos fp LEFT JOIN knn k ON k.hadm_id = c.hadm_id AND k.feature = fp.feature
),
keep AS (
  SELECT j0, row_number() OVER (ORDER BY j0) - 1 AS j FROM (
    SELECT j0 FROM cells GROUP BY j0 HAVING bool_or(value IS NULL OR isnan(value) OR value <> 0)
  )
),
kept AS (SELECT c.hadm_id, k.j, c.value FROM cells c JOIN keep k USING (j0)),
bad AS (SELECT DISTINCT hadm_id FROM kept WHERE value IS NULL OR isnan(value) OR isinf(value)),
matrix AS (SELECT hadm_id, CAST(j AS INTEGER) AS j, CAST(value AS DOUBLE) AS value FROM kept
           WHERE hadm_id NOT IN (SELECT hadm_id FROM bad))"""

BASE = f"WITH {ALL_CTES}, {OUTCOME_CTE}, {EXTRACT_CTE}"

PRESENCE_FEATURE_SELECTION_SQL = f"{BASE} SELECT * FROM sel_w"
CENTRAL_TENDENCY_FEATURES_SQL = f"{BASE}, {CT_CTE} SELECT * FROM ct"
KNN_IMPUTE_SQL = f"{BASE}, {CT_CTE}, {KNN_CTE} SELECT * FROM knn"
NEAREST_NEIGHBORS_SQL = f"{BASE}, {CT_CTE}, {KNN_CTE}, {NN_CTE} SELECT * FROM nn"
AUTO_SEQUENCE_LENGTH_SQL = f"{BASE}, {SEQ_CTE} SELECT * FROM seq_len"
FIXED_LENGTH_SEQUENCES_SQL = f"{BASE}, {SEQ_CTE} SELECT * FROM seqs"
NEIGHBOR_AVERAGE_FILL_SQL = f"{BASE}, {CT_CTE}, {KNN_CTE}, {NN_CTE}, {SEQ_CTE}, {FILL_CTE} SELECT * FROM filled"
ENCODER_FEATURE_MATRIX_SQL = (
    f"{BASE}, {CT_CTE}, {KNN_CTE}, {NN_CTE}, {SEQ_CTE}, {FILL_CTE}, {MATRIX_CTE} SELECT * FROM matrix"
)
