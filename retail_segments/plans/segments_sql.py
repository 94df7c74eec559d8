"""Reference SQL (DuckDB dialect) for the deterministic segmentation queries.

The fitted k-means queries have no fixed answer and no SQL here; queries on
the five given centres, the scaling and the feature distributions do.
"""

from retail_segments.plans.customers_sql import _FEATURES

_SCALED = _FEATURES + """,
ranges AS (
  SELECT min(recency) AS r_lo, max(recency) AS r_hi, min(frequency) AS f_lo, max(frequency) AS f_hi,
         min(avg_spend) AS a_lo, max(avg_spend) AS a_hi FROM features
),
scaled AS (
  SELECT user_id, recency, frequency, avg_spend,
    CASE WHEN r_hi = r_lo THEN 0.0 ELSE (recency - r_lo)::DOUBLE / (r_hi - r_lo) END AS recency_s,
    CASE WHEN f_hi = f_lo THEN 0.0 ELSE (frequency - f_lo)::DOUBLE / (f_hi - f_lo) END AS frequency_s,
    CASE WHEN a_hi = a_lo THEN 0.0 ELSE (avg_spend - a_lo) / (a_hi - a_lo) END AS avg_spend_s
  FROM features, ranges
)"""

# Nearest of the five given centres, ties to the lower id.
_ASSIGNED = _SCALED + """,
centres AS (
  SELECT * FROM (VALUES (0, 0.05, 0.02, 0.02), (1, 0.25, 0.01, 0.02), (2, 0.5, 0.01, 0.02),
                        (3, 0.8, 0.005, 0.02), (4, 0.2, 0.1, 0.1)) t(cluster, cr, cf, ca)
),
dists AS (
  SELECT s.*, c.cluster,
    (recency_s - cr) * (recency_s - cr) + (frequency_s - cf) * (frequency_s - cf)
      + (avg_spend_s - ca) * (avg_spend_s - ca) AS sq
  FROM scaled s, centres c
),
assigned AS (
  SELECT user_id, recency, frequency, avg_spend, recency_s, frequency_s, avg_spend_s,
         arg_min(cluster, [sq, cluster]) AS cluster, min(sq) AS sq
  FROM dists GROUP BY ALL
)"""

CLUSTER_FEATURES_SQL = "WITH " + _FEATURES + " SELECT user_id, recency, frequency, avg_spend FROM features"

FREQUENCY_VALUE_COUNTS_SQL = "WITH " + _FEATURES + """
SELECT frequency, CAST(count(*) AS BIGINT) AS customers FROM features GROUP BY frequency"""

SCALED_CLUSTER_FEATURES_SQL = "WITH " + _SCALED + """
SELECT user_id, recency_s, frequency_s, avg_spend_s FROM scaled"""

NEAREST_CENTRE_ASSIGNMENT_SQL = "WITH " + _ASSIGNED + """
SELECT user_id, CAST(cluster AS INTEGER) AS cluster, sqrt(sq) AS distance FROM assigned"""

INERTIA_FOR_CENTRES_SQL = "WITH " + _ASSIGNED + """
SELECT CAST(count(*) AS BIGINT) AS customers, sum(sq) AS inertia FROM assigned"""

_CLUSTER_MEANS = _ASSIGNED + """,
means AS (
  SELECT cluster, count(*) AS n, avg(recency_s) AS mr, avg(frequency_s) AS mf, avg(avg_spend_s) AS ma
  FROM assigned GROUP BY cluster
),
overall AS (SELECT avg(recency_s) AS gr, avg(frequency_s) AS gf, avg(avg_spend_s) AS ga, count(*) AS n FROM assigned),
bw AS (
  SELECT (SELECT count(*) FROM means) AS k, (SELECT n FROM overall) AS n,
    (SELECT sum(m.n * ((mr - gr) ^ 2 + (mf - gf) ^ 2 + (ma - ga) ^ 2)) FROM means m, overall) AS b,
    (SELECT sum((recency_s - mr) ^ 2 + (frequency_s - mf) ^ 2 + (avg_spend_s - ma) ^ 2)
       FROM assigned a JOIN means m USING (cluster)) AS w
)"""

CALINSKI_HARABASZ_FOR_CENTRES_SQL = "WITH " + _CLUSTER_MEANS + """
SELECT CAST(k AS INTEGER) AS k,
       CASE WHEN k < 2 OR n = k OR w = 0 THEN NULL ELSE (b / (k - 1)) / (w / (n - k)) END AS score
FROM bw"""

_PAIR_MEANS = _ASSIGNED + """,
pair AS (
  SELECT p.user_id, p.cluster AS own, q.cluster AS other,
         sum({dist}) AS dsum, count(*) AS cnt
  FROM assigned p, assigned q
  GROUP BY p.user_id, p.cluster, q.cluster
),
per_point AS (
  SELECT user_id,
    max(CASE WHEN other = own THEN cnt END) AS own_n,
    max(CASE WHEN other = own THEN dsum END) / NULLIF(max(CASE WHEN other = own THEN cnt END) - 1, 0) AS a,
    min(CASE WHEN other <> own THEN dsum / cnt END) AS b
  FROM pair GROUP BY user_id
),
s AS (
  SELECT CASE WHEN own_n <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0
              ELSE (b - a) / greatest(a, b) END AS s, b FROM per_point
)"""

SILHOUETTE_FOR_CENTRES_SQL = "WITH " + _PAIR_MEANS.replace("{dist}", "sqrt((p.recency_s - q.recency_s) ^ 2 + (p.frequency_s - q.frequency_s) ^ 2 + (p.avg_spend_s - q.avg_spend_s) ^ 2)") + """
SELECT CASE WHEN count(b) = 0 THEN NULL ELSE avg(s) END AS score FROM s"""

SILHOUETTE_SQUARED_FOR_CENTRES_SQL = "WITH " + _PAIR_MEANS.replace("{dist}", "(p.recency_s - q.recency_s) ^ 2 + (p.frequency_s - q.frequency_s) ^ 2 + (p.avg_spend_s - q.avg_spend_s) ^ 2") + """
SELECT CASE WHEN count(b) = 0 THEN NULL ELSE avg(s) END AS score FROM s"""

CLUSTER_SUMMARY_FOR_CENTRES_SQL = "WITH " + _ASSIGNED + """
SELECT CAST(cluster AS INTEGER) AS cluster, CAST(count(*) AS BIGINT) AS users,
       avg(recency_s) AS recency_s, avg(frequency_s) AS frequency_s, avg(avg_spend_s) AS avg_spend_s,
       avg(recency) AS recency, avg(frequency) AS frequency, avg(avg_spend) AS avg_spend
FROM assigned GROUP BY cluster"""

FEATURE_DENSITY_SQL = "WITH " + _FEATURES + """,
long AS (
  SELECT 'recency' AS feature, recency::DOUBLE AS v FROM features
  UNION ALL SELECT 'frequency', frequency::DOUBLE FROM features
  UNION ALL SELECT 'avg_spend', avg_spend FROM features
),
params AS (
  SELECT feature, count(*) AS n, min(v) AS lo, max(v) AS hi,
         stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM long GROUP BY feature HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
grid AS (
  SELECT feature, n, h, g AS point,
         (lo - 3 * h) + g * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x
  FROM params, range(0, 200) t(g)
)
SELECT g.feature, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - l.v) / g.h) ^ 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN long l USING (feature)
GROUP BY g.feature, g.point, g.x, g.n, g.h"""
