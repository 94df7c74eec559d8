"""Reference SQL (DuckDB dialect) for ingestion, deduplication and quality jobs."""

_VALID_HOUR = ("regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}') "
               "AND try_strptime(event_time, '%Y-%m-%d %H') IS NOT NULL")
_VALID_DAY = ("regexp_full_match(transaction_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') "
              "AND try_strptime(transaction_date, '%Y/%m/%d') IS NOT NULL")

INGEST_USER_ACTIONS_SQL = f"""
SELECT user_id, item_id, behavior_type AS behavior, user_geohash AS geohash,
       item_category AS category, try_strptime(event_time, '%Y-%m-%d %H') AS event_ts,
       CAST(try_strptime(event_time, '%Y-%m-%d %H') AS DATE) AS event_day,
       f1 AS purchase_key, load_ts
FROM user_actions
WHERE user_id IS NOT NULL AND behavior_type IN ('1', '2', '3', '4') AND {_VALID_HOUR}"""

INGEST_RETAIL_LINES_SQL = f"""
SELECT transaction_no, CAST(try_strptime(transaction_date, '%Y/%m/%d') AS DATE) AS transaction_day,
       product_no, product_name, quan, item_price, user_id, country,
       CAST(quan * item_price AS DECIMAL(31,2)) AS sales
FROM retail_lines WHERE {_VALID_DAY}"""

DEDUP_USER_ACTIONS_SQL = """
SELECT user_id, item_id, behavior_type, user_geohash, item_category, event_time, f1, min(load_ts) AS load_ts
FROM user_actions
GROUP BY user_id, item_id, behavior_type, user_geohash, item_category, event_time, f1"""

ACTION_NULL_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE item_id IS NULL) AS item_id,
         count(*) FILTER (WHERE behavior_type IS NULL) AS behavior_type,
         count(*) FILTER (WHERE user_geohash IS NULL) AS user_geohash,
         count(*) FILTER (WHERE item_category IS NULL) AS item_category,
         count(*) FILTER (WHERE event_time IS NULL) AS event_time,
         count(*) FILTER (WHERE f1 IS NULL) AS f1,
         count(*) FILTER (WHERE load_ts IS NULL) AS load_ts
  FROM user_actions
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, nulls / total AS null_ratio
FROM c UNPIVOT (nulls FOR column_name IN
  (user_id, item_id, behavior_type, user_geohash, item_category, event_time, f1, load_ts))"""

ACTION_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE user_id IS NULL) AS user_missing,
    count(*) FILTER (WHERE behavior_type IS NULL) AS behavior_missing,
    count(*) FILTER (WHERE behavior_type IS NOT NULL AND behavior_type NOT IN ('1', '2', '3', '4')) AS behavior_unknown,
    count(*) FILTER (WHERE event_time IS NULL) AS time_missing,
    count(*) FILTER (WHERE event_time IS NOT NULL AND NOT ({_VALID_HOUR})) AS time_invalid,
    count(*) FILTER (WHERE ({_VALID_HOUR})
                     AND load_ts > try_strptime(event_time, '%Y-%m-%d %H') + INTERVAL 2 HOUR) AS late_arrival
  FROM user_actions
)
SELECT check_name, CAST(n AS BIGINT) AS rows, n / total AS share
FROM c UNPIVOT (n FOR check_name IN
  (user_missing, behavior_missing, behavior_unknown, time_missing, time_invalid, late_arrival))"""

RETAIL_LINE_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE transaction_no IS NULL OR transaction_date IS NULL OR product_no IS NULL
      OR product_name IS NULL OR quan IS NULL OR item_price IS NULL OR user_id IS NULL
      OR country IS NULL) AS null_column,
    count(*) FILTER (WHERE quan <= 0) AS quantity_not_positive,
    count(*) FILTER (WHERE item_price <= 0) AS price_not_positive,
    count(*) FILTER (WHERE transaction_date IS NOT NULL AND NOT ({_VALID_DAY})) AS date_invalid,
    count(*) FILTER (WHERE transaction_no IS NOT NULL AND transaction_date IS NOT NULL
      AND product_no IS NOT NULL AND product_name IS NOT NULL AND quan IS NOT NULL
      AND item_price IS NOT NULL AND user_id IS NOT NULL AND country IS NOT NULL
      AND quan > 0 AND item_price > 0 AND {_VALID_DAY}) AS kept
  FROM retail_lines
)
SELECT rule, CAST(n AS BIGINT) AS lines, n / total AS share
FROM c UNPIVOT (n FOR rule IN (null_column, quantity_not_positive, price_not_positive, date_invalid, kept))"""

ACTIONS_IN_TIME_ORDER_SQL = f"""
SELECT user_id, item_id, behavior_type, try_strptime(event_time, '%Y-%m-%d %H') AS event_ts, load_ts
FROM user_actions WHERE user_id IS NOT NULL AND {_VALID_HOUR}
ORDER BY event_ts"""

LOAD_ACTIONS_FROM_DATABASE_SQL = """
SELECT user_id, item_id, behavior_type, user_geohash, item_category, event_time, f1, load_ts
FROM user_actions"""
