"""Reference SQL (DuckDB dialect) stating what the jobs on value tiers return."""

from retail_segments.plans import behavior_sql, customers_sql, products_sql

CAMPAIGN_LIST_JOB_SQL = "WITH " + products_sql.CLEAN + """,
tiers AS (""" + customers_sql.RFM_TIERS_SQL + """),
baskets AS (SELECT user_id, count(DISTINCT transaction_no) AS transactions, max(day) AS last_day FROM clean GROUP BY 1),
spent AS (
  SELECT user_id, category, sum(quan * item_price) AS spend FROM clean JOIN products USING (product_no)
  WHERE category IS NOT NULL GROUP BY 1, 2),
best AS (SELECT user_id, category AS top_category FROM spent QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY spend DESC, category) = 1)
SELECT user_id, level, tier, monetary, transactions, CAST(monetary AS DOUBLE) / transactions AS avg_basket, last_day, top_category
FROM tiers JOIN baskets USING (user_id) LEFT JOIN best USING (user_id)"""

COUNT_TABLES_BY_SIZE_SQL = """
WITH tiers AS (""" + customers_sql.TIER_COUNTS_SQL + """),
repeats AS (""" + behavior_sql.REPURCHASE_DISTRIBUTION_SQL + """),
gaps AS (""" + behavior_sql.PURCHASE_GAP_DISTRIBUTION_SQL + """),
counts AS (
  SELECT 'tier' AS count_table, tier AS value, users AS n, users AS place, level AS tie FROM tiers
  UNION ALL SELECT 'repeats', CAST(repeats AS VARCHAR), pairs, -pairs, repeats FROM repeats
  UNION ALL SELECT 'gap_days', CAST(gap_days AS VARCHAR), n, -n, gap_days FROM gaps),
shares AS (SELECT *, CAST((20000 * n + sum(n) OVER w) // (2 * sum(n) OVER w) AS BIGINT) AS part FROM counts WINDOW w AS (PARTITION BY count_table))
SELECT count_table, CAST(row_number() OVER (PARTITION BY count_table ORDER BY place, tie) AS INTEGER) AS position, value, n,
       (part // 100) || '.' || lpad(CAST(part % 100 AS VARCHAR), 2, '0') || '%' AS share
FROM shares"""
