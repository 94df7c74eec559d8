"""Reference SQL (DuckDB dialect) stating what the behaviour-log jobs return."""

# Usable rows: a user and an event time that is a real 'yyyy-MM-dd HH' hour.
_USABLE = """
usable AS (
  SELECT *, try_strptime(event_time, '%Y-%m-%d %H') AS event_ts,
         CAST(try_strptime(event_time, '%Y-%m-%d %H') AS DATE) AS day
  FROM user_actions
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
    AND try_strptime(event_time, '%Y-%m-%d %H') IS NOT NULL
),
buys AS (SELECT * FROM usable WHERE behavior_type = '4')"""

DAILY_PAGE_VIEWS_SQL = "WITH " + _USABLE + """
SELECT day, CAST(count(*) AS BIGINT) AS pv FROM usable GROUP BY day"""

DAILY_UNIQUE_VISITORS_SQL = "WITH " + _USABLE + """
SELECT day, CAST(count(DISTINCT user_id) AS BIGINT) AS uv FROM usable GROUP BY day"""

USER_BEHAVIOR_COUNTS_SQL = "WITH " + _USABLE + """
SELECT day, user_id, behavior_type AS behavior, CAST(count(item_id) AS BIGINT) AS n
FROM usable WHERE behavior_type IS NOT NULL GROUP BY day, user_id, behavior_type"""

DAILY_PAYING_RATE_SQL = "WITH " + _USABLE + """
SELECT day, CAST(count(DISTINCT CASE WHEN behavior_type = '4' THEN user_id END) AS BIGINT) AS buyers,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       count(DISTINCT CASE WHEN behavior_type = '4' THEN user_id END) / count(DISTINCT user_id) AS paying_rate
FROM usable WHERE behavior_type IS NOT NULL GROUP BY day"""

HOURLY_TRAFFIC_SQL = "WITH " + _USABLE + """
SELECT event_ts AS hour_ts, CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM usable GROUP BY event_ts"""

PERIOD_TRAFFIC_SQL = "WITH " + _USABLE + """
SELECT DATE '2020-11-18' AS start_day, DATE '2020-12-18' AS end_day,
       CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM usable WHERE day BETWEEN DATE '2020-11-18' AND DATE '2020-12-18'"""

DAILY_CLICK_THROUGH_RATE_SQL = "WITH " + _USABLE + """
SELECT day, CAST(count(*) FILTER (WHERE behavior_type = '2') AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE behavior_type = '1') AS BIGINT) AS clicks,
       CASE WHEN count(*) FILTER (WHERE behavior_type = '2') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE behavior_type = '1') / count(*) FILTER (WHERE behavior_type = '2') END AS ctr
FROM usable GROUP BY day"""

_VISITS = _USABLE + """,
visits AS (
  SELECT day, user_id, count(*) AS n,
         bool_and(coalesce(behavior_type = '1', false)) AS bounced,
         bool_or(behavior_type IS NOT NULL) AS active,
         bool_or(behavior_type = '4') AS bought,
         count(*) FILTER (WHERE behavior_type = '2') AS shown, count(*) FILTER (WHERE behavior_type = '1') AS clicked
  FROM usable GROUP BY day, user_id
)"""

DAILY_BOUNCE_RATE_SQL = "WITH " + _VISITS + """
SELECT day, CAST(count(*) AS BIGINT) AS visits, CAST(count(*) FILTER (WHERE bounced) AS BIGINT) AS bounces,
       count(*) FILTER (WHERE bounced) / count(*) AS bounce_rate
FROM visits GROUP BY day"""

DAILY_KPI_SUMMARY_SQL = "WITH " + _VISITS + """
SELECT day, CAST(sum(n) AS BIGINT) AS pv, CAST(count(*) AS BIGINT) AS uv,
       CASE WHEN count(*) FILTER (WHERE active) = 0 THEN NULL ELSE count(*) FILTER (WHERE bought) / count(*) FILTER (WHERE active) END AS paying_rate,
       CASE WHEN sum(shown) = 0 THEN NULL ELSE sum(clicked) / sum(shown) END AS ctr,
       count(*) FILTER (WHERE bounced) / count(*) AS bounce_rate
FROM visits GROUP BY day"""

_PAIRS = _USABLE + """,
pairs AS (
  SELECT user_id, item_id, count(DISTINCT f1) + max(CASE WHEN f1 IS NULL THEN 1 ELSE 0 END) AS purchases
  FROM buys GROUP BY user_id, item_id
)"""

ITEM_PURCHASE_COUNTS_SQL = "WITH " + _PAIRS + """
SELECT user_id, item_id, CAST(purchases AS BIGINT) AS purchases FROM pairs"""

REPURCHASE_RATE_SQL = "WITH " + _PAIRS + """
SELECT CAST(coalesce(sum(purchases - 1), 0) AS BIGINT) AS repeats,
       CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
       100.0 * sum(purchases - 1) / sum(purchases) AS rate_pct
FROM pairs"""

REPEAT_PURCHASE_PAIRS_SQL = "WITH " + _PAIRS + """
SELECT user_id, item_id, CAST(purchases - 1 AS BIGINT) AS repeats FROM pairs WHERE purchases >= 2"""

REPURCHASE_DISTRIBUTION_SQL = "WITH " + _PAIRS + """
SELECT CAST(purchases - 1 AS BIGINT) AS repeats, CAST(count(*) AS BIGINT) AS pairs
FROM pairs WHERE purchases >= 2 GROUP BY purchases"""

REPURCHASE_RATE_BY_DAY_SQL = "WITH " + _USABLE + """,
pairs AS (SELECT user_id, item_id, count(DISTINCT day) AS purchases FROM buys GROUP BY user_id, item_id)
SELECT CAST(coalesce(sum(purchases - 1), 0) AS BIGINT) AS repeats,
       CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
       100.0 * sum(purchases - 1) / sum(purchases) AS rate_pct
FROM pairs"""

PURCHASE_DAYS_SQL = "WITH " + _USABLE + """
SELECT user_id, day, CAST(count(*) AS BIGINT) AS n FROM buys GROUP BY user_id, day"""

_GAPS = _USABLE + """,
days AS (SELECT DISTINCT user_id, day FROM buys),
gaps AS (
  SELECT user_id, day, CAST(date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) AS INTEGER) AS gap_days
  FROM days
)"""

PURCHASE_GAPS_SQL = "WITH " + _GAPS + """
SELECT user_id, day, gap_days FROM gaps WHERE gap_days IS NOT NULL"""

PURCHASE_GAP_DISTRIBUTION_SQL = "WITH " + _GAPS + """
SELECT gap_days, CAST(count(*) AS BIGINT) AS n FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days"""

BEHAVIOR_TOTALS_SQL = "WITH " + _USABLE + """
SELECT behavior_type AS behavior, CAST(count(*) AS BIGINT) AS events
FROM usable WHERE behavior_type IS NOT NULL GROUP BY behavior_type"""

CONVERSION_FUNNEL_SQL = "WITH " + _USABLE + """,
counts AS (
  SELECT c.funnel_order AS step, c.behavior_name AS stage, c.behavior_type,
         (SELECT count(*) FROM usable u WHERE u.behavior_type = c.behavior_type) AS events
  FROM behavior_codes c
)
SELECT CAST(step AS INTEGER) AS step, stage, CAST(events AS BIGINT) AS events,
       100.0 * events / NULLIF((SELECT events FROM counts WHERE behavior_type = '1'), 0) AS rate_pct
FROM counts"""

DAILY_FUNNEL_SQL = "WITH " + _USABLE + """,
days AS (SELECT DISTINCT day FROM usable),
counts AS (
  SELECT d.day, c.funnel_order AS step, c.behavior_name AS stage, c.behavior_type,
         (SELECT count(*) FROM usable u WHERE u.day = d.day AND u.behavior_type = c.behavior_type) AS events
  FROM days d, behavior_codes c
)
SELECT day, CAST(step AS INTEGER) AS step, stage, CAST(events AS BIGINT) AS events,
       100.0 * events / NULLIF(max(CASE WHEN behavior_type = '1' THEN events END) OVER (PARTITION BY day), 0) AS rate_pct
FROM counts"""

CATEGORY_FUNNEL_SQL = "WITH " + _USABLE + """
SELECT item_category,
       CAST(count(*) FILTER (WHERE behavior_type = '1') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE behavior_type = '2') AS BIGINT) AS favorites,
       CAST(count(*) FILTER (WHERE behavior_type = '3') AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE behavior_type = '4') AS BIGINT) AS buys,
       100.0 * count(*) FILTER (WHERE behavior_type = '4') / NULLIF(count(*) FILTER (WHERE behavior_type = '1'), 0) AS buy_rate_pct
FROM usable WHERE item_category IS NOT NULL GROUP BY item_category"""

_RF = _USABLE + """,
rf AS (
  SELECT user_id, max(day) AS last_day, max(event_ts) AS last_ts,
         CAST(date_diff('day', max(day), DATE '2020-12-19') AS INTEGER) AS recency,
         CAST(count(*) AS BIGINT) AS frequency
  FROM buys GROUP BY user_id
)"""

BUYER_RECENCY_SQL = "WITH " + _RF + " SELECT user_id, last_day, recency FROM rf"
BUYER_FREQUENCY_SQL = "WITH " + _RF + " SELECT user_id, frequency FROM rf"
LAST_PURCHASE_TIME_SQL = "WITH " + _RF + " SELECT user_id, last_ts FROM rf"
RF_FEATURES_SQL = "WITH " + _RF + " SELECT user_id, recency, frequency FROM rf"

_SEGMENTS = _RF + """,
med AS (SELECT median(recency) AS m_r, median(frequency) AS m_f FROM rf),
seg AS (
  SELECT user_id, recency, frequency,
         CASE WHEN recency <= m_r THEN '2' ELSE '1' END AS r,
         CASE WHEN frequency > m_f THEN '2' ELSE '1' END AS f
  FROM rf, med
),
named AS (
  SELECT *, r || f AS code,
         CASE r || f WHEN '22' THEN 'valuable' WHEN '12' THEN 'retain'
                     WHEN '21' THEN 'develop' WHEN '11' THEN 'win_back' END AS segment
  FROM seg
)"""

RF_SEGMENTS_SQL = "WITH " + _SEGMENTS + """
SELECT user_id, recency, frequency, r, f, code, segment FROM named"""

RF_SEGMENT_SHARES_SQL = "WITH " + _SEGMENTS + """
SELECT code, segment, CAST(count(*) AS BIGINT) AS users, count(*) / sum(count(*)) OVER () AS share
FROM named GROUP BY code, segment"""

BEHAVIOR_ANALYTICS_JOB_SQL = "WITH " + _USABLE + """
SELECT day, CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT user_id) AS BIGINT) AS uv,
       count(DISTINCT CASE WHEN behavior_type = '4' THEN user_id END)
         / NULLIF(count(DISTINCT CASE WHEN behavior_type IS NOT NULL THEN user_id END), 0) AS paying_rate
FROM usable GROUP BY day"""

HOUR_OF_DAY_TRAFFIC_SQL = "WITH " + _USABLE + """
SELECT CAST(hour(event_ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS pv,
       CAST(count(DISTINCT user_id) AS BIGINT) AS uv,
       CAST(count(DISTINCT CASE WHEN behavior_type = '4' THEN user_id END) AS BIGINT) AS buyers
FROM usable GROUP BY 1"""

CATEGORY_REPURCHASE_RATE_SQL = "WITH " + _USABLE + """,
cat_pairs AS (
  SELECT item_category, user_id, item_id,
         count(DISTINCT f1) + max(CASE WHEN f1 IS NULL THEN 1 ELSE 0 END) AS purchases
  FROM buys WHERE item_category IS NOT NULL GROUP BY item_category, user_id, item_id
)
SELECT item_category AS category, CAST(sum(purchases - 1) AS BIGINT) AS repeats,
       CAST(sum(purchases) AS BIGINT) AS purchases,
       100.0 * sum(purchases - 1) / sum(purchases) AS rate_pct
FROM cat_pairs GROUP BY item_category"""

# First view and first purchase hour per (user, item, category); whole days between them.
VIEW_TO_BUY_LAG_SQL = "WITH " + _USABLE + """,
items AS (
  SELECT item_id, min(item_category) AS item_category FROM usable WHERE item_id IS NOT NULL GROUP BY 1
),
views AS (
  SELECT user_id, item_id, min(event_ts) AS first_view
  FROM usable WHERE item_id IS NOT NULL AND behavior_type = '1' GROUP BY 1, 2
),
lags AS (
  SELECT v.item_id, v.first_view, min(b.event_ts) AS next_buy
  FROM views v JOIN usable b ON b.user_id IS NOT DISTINCT FROM v.user_id AND b.item_id = v.item_id
  WHERE b.behavior_type = '4' AND b.event_ts >= v.first_view GROUP BY v.user_id, v.item_id, v.first_view
)
SELECT item_category, CAST(date_diff('hour', first_view, next_buy) // 24 AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS pairs
FROM lags JOIN items USING (item_id) WHERE item_category IS NOT NULL GROUP BY 1, 2"""

# Each day's first cart hour per (user, item), and the next purchase of that item at or after it.
CART_ABANDONMENT_BY_DAY_SQL = "WITH " + _USABLE + """,
carts AS (
  SELECT user_id, item_id, day, min(event_ts) AS first_cart
  FROM usable WHERE item_id IS NOT NULL AND behavior_type = '3' GROUP BY 1, 2, 3
),
outcome AS (
  SELECT c.day, c.first_cart,
         (SELECT min(b.event_ts) FROM usable b
          WHERE b.behavior_type = '4' AND b.user_id = c.user_id AND b.item_id = c.item_id
            AND b.event_ts >= c.first_cart) AS next_buy
  FROM carts c
)
SELECT day, CAST(count(*) AS BIGINT) AS carted_pairs,
       CAST(sum(CASE WHEN next_buy IS NULL OR date_diff('hour', first_cart, next_buy) >= 7 * 24
                     THEN 1 ELSE 0 END) AS BIGINT) AS abandoned_pairs,
       sum(CASE WHEN next_buy IS NULL OR date_diff('hour', first_cart, next_buy) >= 7 * 24
                THEN 1 ELSE 0 END) / count(*) AS abandonment_rate
FROM outcome GROUP BY day"""
