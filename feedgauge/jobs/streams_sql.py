"""DuckDB reference queries for the output of the ``streams`` jobs once all data has arrived."""

from feedgauge.jobs.experiments_sql import LINEARIZED_TEST
from feedgauge.jobs.shared_sql import EVENTS, LIKES, VIEWS, unpivot_dimensions_sql

EXPERIMENT_MONITOR = (
    f"SELECT * FROM ({LINEARIZED_TEST}) WHERE n_control + n_treatment > 0"
)

HOURLY_SLICES = f"""
WITH {EVENTS},
both_products AS (SELECT * FROM feed UNION ALL BY NAME SELECT *, true AS is_message FROM messages)
SELECT date_trunc('hour', time) AS hour_start, dimension, dimension_value,
       count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
       count(is_message) AS messages_sent
FROM {unpivot_dimensions_sql("both_products")} GROUP BY ALL
"""

CTR_WINDOWS = f"""
WITH {EVENTS}
SELECT window_start, {VIEWS} AS views, {LIKES} AS likes, 100 * likes / nullif(views, 0) AS ctr,
       views >= 50 AND 20 * likes < views AS alert
FROM (
    SELECT action,
           time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM feed
)
GROUP BY window_start
"""

DISTINCT_EVENTS = """
SELECT DISTINCT user_id, post_id, action, time, gender, age, os, exp_group FROM feed_actions
"""

ATTRIBUTED_LIKES = f"""
WITH {EVENTS},
likes AS (
    SELECT user_id, post_id, time AS like_time, count(*) AS like_rows
    FROM feed WHERE action = 'like' AND post_id IS NOT NULL GROUP BY ALL
)
SELECT likes.*, max(feed.time) AS view_time,
       (epoch_us(like_time) - epoch_us(view_time)) // 1000000 AS delay_seconds
FROM likes LEFT JOIN (SELECT * FROM feed WHERE action = 'view') AS feed
  ON feed.user_id = likes.user_id AND feed.post_id = likes.post_id
 AND feed.time BETWEEN like_time - INTERVAL 1 HOUR AND like_time
GROUP BY likes.user_id, likes.post_id, like_time, like_rows
"""

FEED_SESSIONS = f"""
WITH {EVENTS},
gaps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS gap FROM feed
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY time)
        AS visit
    FROM gaps
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS row_count,
       {VIEWS} AS views, {LIKES} AS likes
FROM numbered GROUP BY user_id, visit
"""
