"""Reference SQL (DuckDB dialect) stating what the shopper jobs return."""

_USABLE = """
usable AS (
  SELECT *, try_strptime(event_time, '%Y-%m-%d %H') AS hour, CAST(try_strptime(event_time, '%Y-%m-%d %H') AS DATE) AS day
  FROM user_actions
  WHERE user_id IS NOT NULL AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
    AND try_strptime(event_time, '%Y-%m-%d %H') IS NOT NULL)"""

_RUNS = """,
hours AS (SELECT DISTINCT user_id, hour FROM usable),
runs AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY user_id ORDER BY hour) AS run FROM hours)"""

SHOPPER_VISITS_SQL = "WITH " + _USABLE + _RUNS + """
SELECT user_id, min(hour) AS started_at, max(hour) AS ended_at, count(*) AS actions, count(DISTINCT item_id) AS items,
       coalesce(bool_or(behavior_type = '4'), false) AS bought
FROM usable JOIN runs USING (user_id, hour) GROUP BY user_id, run"""

STEPS_BEFORE_PURCHASE_SQL = "WITH " + _USABLE + """,
buys AS (SELECT user_id, item_id, min(hour) AS first_buy FROM usable WHERE behavior_type = '4' GROUP BY 1, 2),
pairs AS (
  SELECT user_id, item_id, first_buy,
         coalesce(bool_or(behavior_type = '1' AND (first_buy IS NULL OR hour <= first_buy)), false) AS clicked,
         coalesce(bool_or(behavior_type = '2' AND (first_buy IS NULL OR hour <= first_buy)), false) AS favorited,
         coalesce(bool_or(behavior_type = '3' AND (first_buy IS NULL OR hour <= first_buy)), false) AS carted
  FROM usable LEFT JOIN buys USING (user_id, item_id)
  WHERE behavior_type IN ('1', '2', '3', '4') GROUP BY 1, 2, 3)
SELECT clicked, favorited, carted, count(*) AS pairs, count(first_buy) AS bought, count(first_buy) / count(*) AS buy_rate
FROM pairs GROUP BY 1, 2, 3"""

ARRIVAL_DELAY_DISTRIBUTION_SQL = "WITH " + _USABLE + """
SELECT CAST(floor((epoch_us(load_ts) - epoch_us(hour)) / 3600000000) AS BIGINT) AS delay_hours, count(*) AS actions,
       sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS arrived_share
FROM usable GROUP BY delay_hours"""

WEEKLY_AUDIENCE_CHANGE_SQL = "WITH " + _USABLE + """,
seen AS (SELECT DISTINCT user_id, day FROM usable),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen),
state AS (
  SELECT d.day, user_id, bool_or(s.day = d.day) AS today, bool_or(s.day = d.day - 7) AS week_ago,
         bool_or(s.day BETWEEN d.day - 6 AND d.day) AS active, bool_or(s.day BETWEEN d.day - 7 AND d.day - 1) AS recent, bool_or(s.day < d.day) AS known
  FROM days d JOIN seen s ON s.day <= d.day GROUP BY 1, 2)
SELECT day, count(*) FILTER (active) AS active, count(*) FILTER (today AND NOT known) AS won,
       count(*) FILTER (today AND known AND NOT recent) AS won_back, count(*) FILTER (week_ago AND NOT active) AS lost
FROM state GROUP BY 1"""

TRAFFIC_BY_AREA_SQL = "WITH " + _USABLE + """,
placed AS (
  SELECT *, CASE WHEN regexp_full_match(lower(user_geohash), '[0-9b-hjkmnp-z]{5,}') AND regexp_full_match(user_geohash, '[0-9A-Za-z]*')
                 THEN lower(user_geohash) END AS cell FROM usable),
areas AS (
  SELECT CAST(zoom AS INTEGER) AS zoom, cell[1:zoom] AS area, user_id, behavior_type FROM placed, (SELECT unnest([1, 2, 3, 4, 5]) AS zoom) WHERE cell IS NOT NULL
  UNION ALL SELECT 0, NULL, user_id, behavior_type FROM placed WHERE cell IS NULL)
SELECT zoom, area, count(*) AS pv, count(DISTINCT user_id) AS uv, count(DISTINCT user_id) FILTER (behavior_type = '4') AS buyers
FROM areas GROUP BY 1, 2"""

CRAWLER_REMOVAL_JOB_SQL = "WITH " + _USABLE + _RUNS + """,
crawlers AS (SELECT user_id FROM runs GROUP BY user_id, run HAVING count(*) >= 72)
SELECT * FROM user_actions WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM crawlers)"""

OPEN_CARTS_SQL = "WITH " + _USABLE + """
SELECT user_id, item_id, max(hour) FILTER (behavior_type = '3') AS carted_at
FROM usable GROUP BY 1, 2
HAVING carted_at IS NOT NULL AND coalesce(max(hour) FILTER (behavior_type = '4') < carted_at, true)"""

TRENDING_ITEMS_SQL = "WITH " + _USABLE + """,
sights AS (SELECT DISTINCT user_id, item_id, hour FROM usable),
windows AS (SELECT DISTINCT user_id, item_id, hour + INTERVAL 1 HOUR * ahead AS hour_ts FROM sights, (SELECT unnest(range(24)) AS ahead))
SELECT hour_ts, CAST(row_number() OVER (PARTITION BY hour_ts ORDER BY count(*) DESC, item_id) AS INTEGER) AS rank, item_id, count(*) AS shoppers
FROM windows GROUP BY hour_ts, item_id QUALIFY rank <= 10"""
