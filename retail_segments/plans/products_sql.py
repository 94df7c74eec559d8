"""Reference SQL (DuckDB dialect) stating what the product jobs return."""

# `dated` holds sales and returns that meet every cleaning rule, `clean` the sales alone.
CLEAN = """
dated AS (
  SELECT *, CAST(try_strptime(transaction_date, '%Y/%m/%d') AS DATE) AS day
  FROM retail_lines
  WHERE transaction_no IS NOT NULL AND product_no IS NOT NULL AND product_name IS NOT NULL
    AND user_id IS NOT NULL AND country IS NOT NULL AND item_price > 0 AND quan <> 0
    AND regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
    AND try_strptime(transaction_date, '%Y/%m/%d') IS NOT NULL
),
clean AS (SELECT * FROM dated WHERE quan > 0)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + CLEAN + """,
basket AS (SELECT DISTINCT transaction_no, product_no FROM clean WHERE product_no IN (SELECT product_no FROM products)),
held AS (SELECT product_no, count(*) AS n FROM basket GROUP BY 1),
pairs AS (
  SELECT a.product_no AS product_a, b.product_no AS product_b, count(*) AS transactions
  FROM basket a JOIN basket b ON a.transaction_no = b.transaction_no AND a.product_no < b.product_no GROUP BY 1, 2)
SELECT product_a, product_b, transactions, transactions / x.n AS a_to_b, transactions / y.n AS b_to_a,
       CAST(transactions AS DOUBLE) * (SELECT count(DISTINCT transaction_no) FROM basket) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN held x ON x.product_no = product_a JOIN held y ON y.product_no = product_b"""

PRODUCT_RECOMMENDATION_JOB_SQL = "WITH " + CLEAN + """,
bought AS (SELECT DISTINCT user_id, product_no FROM clean WHERE product_no IN (SELECT product_no FROM products)),
buyers AS (SELECT product_no, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_no AS p, b.product_no AS q, count(*) AS n
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_no <> b.product_no GROUP BY 1, 2),
similar_products AS (
  SELECT p, q, CAST(round(pairs.n / sqrt(CAST(x.n AS DOUBLE) * y.n), 9) AS DECIMAL(10,9)) AS similarity
  FROM pairs JOIN buyers x ON x.product_no = p JOIN buyers y ON y.product_no = q
  QUALIFY row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q) <= 20),
scored AS (
  SELECT user_id, q AS product_no, sum(similarity) AS total
  FROM bought JOIN similar_products ON p = product_no
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.user_id = bought.user_id AND o.product_no = q) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, product_no) AS INTEGER) AS rank,
       product_no, CAST(total AS DOUBLE) AS score
FROM scored QUALIFY rank <= 10"""

CATEGORY_SALES_BY_MONTH_SQL = "WITH " + CLEAN + """,
monthly AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, category, count(DISTINCT user_id) AS customers,
         CAST(sum(quan * item_price) AS DECIMAL(38,2)) AS spend
  FROM clean LEFT JOIN products USING (product_no) GROUP BY 1, 2)
SELECT m.month, m.category, m.customers, m.spend, CAST(m.spend AS DOUBLE) / CAST(sum(m.spend) OVER (PARTITION BY m.month) AS DOUBLE) AS share,
       CAST(m.spend AS DOUBLE) / CAST(b.spend AS DOUBLE) - 1 AS change
FROM monthly m LEFT JOIN monthly b ON b.category IS NOT DISTINCT FROM m.category AND b.month + INTERVAL 1 MONTH = m.month"""

RETURN_RATE_BY_PRODUCT_SQL = """
SELECT product_no, CAST(coalesce(sum(quan) FILTER (quan > 0), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(-sum(quan) FILTER (quan < 0), 0) AS BIGINT) AS units_returned,
       -sum(least(quan, 0)) / nullif(sum(greatest(quan, 0)), 0) AS return_rate
FROM retail_lines WHERE item_price > 0 AND quan <> 0 GROUP BY 1"""
