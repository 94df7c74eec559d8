"""Reference SQL (DuckDB dialect) stating what the customer-value jobs return.

Each constant is a complete query over views named after the shop tables.
The test suite runs them in DuckDB and compares with the Spark jobs.
"""

# Clean lines: every column present, positive quantity and price, real y/m/d date.
_CLEAN_LINES = """
clean AS (
  SELECT transaction_no, user_id,
         CAST(try_strptime(transaction_date, '%Y/%m/%d') AS DATE) AS transaction_day,
         quan, item_price, quan * item_price AS sales
  FROM retail_lines
  WHERE transaction_no IS NOT NULL AND transaction_date IS NOT NULL AND product_no IS NOT NULL
    AND product_name IS NOT NULL AND quan IS NOT NULL AND item_price IS NOT NULL
    AND user_id IS NOT NULL AND country IS NOT NULL
    AND quan > 0 AND item_price > 0
    AND regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
    AND try_strptime(transaction_date, '%Y/%m/%d') IS NOT NULL
)"""

_FEATURES = _CLEAN_LINES + """,
features AS (
  SELECT user_id,
         CAST(date_diff('day', max(transaction_day), DATE '2020-12-10') AS INTEGER) AS recency,
         CAST(count(*) AS BIGINT) AS frequency,
         CAST(sum(sales) AS DECIMAL(38,2)) AS monetary,
         CAST(sum(sales) AS DOUBLE) / count(*) AS avg_spend
  FROM clean GROUP BY user_id
)"""

CLEAN_SALES_LINES_SQL = "WITH " + _CLEAN_LINES + """
SELECT transaction_no, user_id, transaction_day, quan, item_price,
       CAST(sales AS DECIMAL(31,2)) AS sales FROM clean"""

RFM_FEATURES_SQL = "WITH " + _FEATURES + """
SELECT user_id, recency, frequency, monetary FROM features"""

CUSTOMER_RECENCY_SQL = "WITH " + _FEATURES + " SELECT user_id, recency FROM features"
CUSTOMER_FREQUENCY_SQL = "WITH " + _FEATURES + " SELECT user_id, frequency FROM features"
CUSTOMER_TOTAL_SPEND_SQL = "WITH " + _FEATURES + " SELECT user_id, monetary FROM features"
CUSTOMER_AVERAGE_SPEND_SQL = "WITH " + _FEATURES + " SELECT user_id, avg_spend FROM features"

# Nearest-rank quintile edges: value at zero-based position round_even((n - 1) * p).
_EDGES = _FEATURES + """,
n AS (SELECT count(*) AS n FROM features),
ranked AS (
  SELECT recency, frequency, monetary,
         row_number() OVER (ORDER BY recency) - 1 AS pos_r,
         row_number() OVER (ORDER BY frequency) - 1 AS pos_f,
         row_number() OVER (ORDER BY monetary) - 1 AS pos_m
  FROM features
),
probs AS (SELECT * FROM (VALUES (0.0), (0.2), (0.4), (0.6), (0.8), (1.0)) t(p)),
edges AS (
  SELECT p,
    (SELECT recency FROM ranked, n WHERE pos_r = round_even((n.n - 1) * p, 0)) AS e_r,
    (SELECT frequency FROM ranked, n WHERE pos_f = round_even((n.n - 1) * p, 0)) AS e_f,
    (SELECT monetary FROM ranked, n WHERE pos_m = round_even((n.n - 1) * p, 0)) AS e_m
  FROM probs
),
scores AS (
  SELECT user_id, recency, frequency, monetary,
    CAST(6 - (1 + (SELECT count(*) FROM edges WHERE p > 0 AND p < 1 AND e_r < recency)) AS INTEGER) AS r_score,
    CAST(1 + (SELECT count(*) FROM edges WHERE p > 0 AND p < 1 AND e_f < frequency) AS INTEGER) AS f_score,
    CAST(1 + (SELECT count(*) FROM edges WHERE p > 0 AND p < 1 AND e_m < monetary) AS INTEGER) AS m_score
  FROM features
),
scored AS (SELECT *, CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm FROM scores)"""

RFM_QUINTILE_EDGES_SQL = "WITH " + _EDGES + """
SELECT 'recency' AS feature, CAST(p AS DOUBLE) AS p, CAST(e_r AS DECIMAL(38,2)) AS edge FROM edges
UNION ALL SELECT 'frequency', CAST(p AS DOUBLE), CAST(e_f AS DECIMAL(38,2)) FROM edges
UNION ALL SELECT 'monetary', CAST(p AS DOUBLE), CAST(e_m AS DECIMAL(38,2)) FROM edges"""

RFM_SCORES_SQL = "WITH " + _EDGES + """
SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score, rfm FROM scored"""

_LEVELS = _EDGES + """,
ranked_rfm AS (SELECT rfm, row_number() OVER (ORDER BY rfm) - 1 AS pos FROM scored),
octiles AS (SELECT k / 8.0 AS p FROM range(0, 9) t(k)),
level_edges AS (
  SELECT p, (SELECT rfm FROM ranked_rfm, n WHERE pos = round_even((n.n - 1) * p, 0)) AS edge
  FROM octiles
),
tiers AS (
  SELECT s.*,
    CAST(1 + (SELECT count(*) FROM level_edges WHERE p > 0 AND p < 1 AND edge < s.rfm) AS INTEGER) AS level
  FROM scored s
),
named AS (
  SELECT *, CASE level WHEN 1 THEN 'potential' WHEN 2 THEN 'general_value'
    WHEN 3 THEN 'key_develop' WHEN 4 THEN 'general_develop' WHEN 5 THEN 'key_retain'
    WHEN 6 THEN 'general_retain' WHEN 7 THEN 'key_win_back' WHEN 8 THEN 'high_value' END AS tier
  FROM tiers
)"""

RFM_LEVEL_EDGES_SQL = "WITH " + _LEVELS + """
SELECT CAST(p AS DOUBLE) AS p, CAST(edge AS INTEGER) AS edge FROM level_edges"""

RFM_TIERS_SQL = "WITH " + _LEVELS + """
SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score, rfm, level, tier FROM named"""

TIER_COUNTS_SQL = "WITH " + _LEVELS + """
SELECT level, tier, CAST(count(*) AS BIGINT) AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM named GROUP BY level, tier"""

TOP_CUSTOMERS_BY_LEVEL_SQL = "WITH " + _LEVELS + """
SELECT CAST(row_number() OVER (ORDER BY level DESC, rfm DESC, monetary DESC, user_id) AS INTEGER) AS rank,
       user_id, level, tier, rfm, monetary
FROM named
ORDER BY rank LIMIT 100"""

UNMATCHED_PRODUCT_LINES_SQL = """
SELECT l.product_no, CAST(count(*) AS BIGINT) AS lines,
  min(CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
      THEN CAST(try_strptime(transaction_date, '%Y/%m/%d') AS DATE) END) AS first_day,
  max(CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
      THEN CAST(try_strptime(transaction_date, '%Y/%m/%d') AS DATE) END) AS last_day
FROM retail_lines l
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_no = l.product_no)
GROUP BY l.product_no"""

LAPSED_CUSTOMERS_SQL = "WITH " + _LEVELS + """
SELECT user_id, recency, frequency, monetary, level, tier FROM named WHERE recency > 90"""

# Country per customer: most clean lines, ties to the first normalised name.
COUNTRY_TIER_COUNTS_SQL = "WITH " + _LEVELS + """,
by_country AS (
  SELECT user_id, lower(trim(country)) AS country, count(*) AS lines
  FROM retail_lines
  WHERE transaction_no IS NOT NULL AND transaction_date IS NOT NULL AND product_no IS NOT NULL
    AND product_name IS NOT NULL AND quan IS NOT NULL AND item_price IS NOT NULL
    AND user_id IS NOT NULL AND country IS NOT NULL
    AND quan > 0 AND item_price > 0
    AND regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
    AND try_strptime(transaction_date, '%Y/%m/%d') IS NOT NULL
  GROUP BY 1, 2
),
home AS (
  SELECT user_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY lines DESC, country) AS rn
    FROM by_country) WHERE rn = 1
),
counted AS (
  SELECT h.country, n.level, n.tier, CAST(count(*) AS BIGINT) AS users
  FROM named n JOIN home h USING (user_id)
  GROUP BY 1, 2, 3
)
SELECT country, level, tier, users,
       users / sum(users) OVER (PARTITION BY country) AS share
FROM counted"""

PRODUCT_REPURCHASE_RATE_SQL = """
WITH clean AS (
  SELECT * FROM retail_lines
  WHERE transaction_no IS NOT NULL AND transaction_date IS NOT NULL AND product_no IS NOT NULL
    AND product_name IS NOT NULL AND quan IS NOT NULL AND item_price IS NOT NULL
    AND user_id IS NOT NULL AND country IS NOT NULL
    AND quan > 0 AND item_price > 0
    AND regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
    AND try_strptime(transaction_date, '%Y/%m/%d') IS NOT NULL
),
per_buyer AS (
  SELECT product_no, user_id, count(DISTINCT transaction_no) AS transactions
  FROM clean GROUP BY 1, 2
)
SELECT product_no, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE transactions > 1) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE transactions > 1) / count(*) AS repurchase_rate
FROM per_buyer GROUP BY product_no"""

# First-time buyers per Monday-start week, and those with a clean line 1..30 days later.
BUYER_RETENTION_BY_FIRST_WEEK_SQL = "WITH " + _CLEAN_LINES + """,
firsts AS (SELECT user_id, min(transaction_day) AS first_day FROM clean GROUP BY user_id),
per_buyer AS (
  SELECT f.user_id, f.first_day,
         max(CASE WHEN c.transaction_day > f.first_day
                   AND c.transaction_day <= f.first_day + 30 THEN 1 ELSE 0 END) AS returned
  FROM firsts f JOIN clean c USING (user_id)
  GROUP BY f.user_id, f.first_day
)
SELECT CAST(date_trunc('week', first_day) AS DATE) AS cohort_week,
       CAST(count(*) AS BIGINT) AS new_buyers,
       CAST(sum(returned) AS BIGINT) AS retained_buyers,
       CAST(sum(returned) AS DOUBLE) / count(*) AS retention_rate
FROM per_buyer GROUP BY 1"""

# Customers' clean lines grouped by first-purchase month and months elapsed since it.
COHORT_MONTHLY_SPEND_SQL = "WITH " + _CLEAN_LINES + """,
lines AS (
  SELECT user_id, CAST(date_trunc('month', transaction_day) AS DATE) AS month, sales FROM clean
),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM lines GROUP BY user_id),
per_month AS (
  SELECT l.user_id, f.cohort_month, l.month, sum(l.sales) AS spend
  FROM lines l JOIN firsts f USING (user_id)
  GROUP BY 1, 2, 3
)
SELECT cohort_month,
       CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month))
            AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_buyers,
       CAST(sum(spend) AS DECIMAL(38,2)) AS spend,
       CAST(s.cohort_buyers AS BIGINT) AS cohort_buyers,
       CAST(count(*) AS DOUBLE) / s.cohort_buyers AS active_share
FROM per_month
JOIN (SELECT cohort_month, count(*) AS cohort_buyers FROM firsts GROUP BY 1) s USING (cohort_month)
GROUP BY 1, 2, s.cohort_buyers"""
