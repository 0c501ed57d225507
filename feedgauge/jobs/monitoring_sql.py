"""DuckDB reference queries for the jobs in ``monitoring``."""

from feedgauge.jobs.shared_sql import EVENTS, LIKES, VIEWS

_ALL_ROWS = """
all_rows AS (
    SELECT 'feed' AS source, time::DATE AS event_date, user_id, post_id AS target, action, time,
           gender, age, os, exp_group, loaded_at
    FROM feed_actions
    UNION ALL
    SELECT 'message', time::DATE, user_id, receiver_id, 'view', time,
           gender, age, os, NULL, loaded_at
    FROM message_actions
)"""

EVENT_QUALITY = f"""
WITH {_ALL_ROWS}
SELECT source, event_date, count(*) AS row_count,
       count(*) - count(user_id) AS null_users,
       count(*) - count(target) AS null_targets,
       count(*) - {LIKES} - {VIEWS} AS unknown_actions,
       count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL) AS null_attributes,
       count(*) FILTER (gender NOT IN (0, 1)) AS odd_genders,
       count(*) - count(DISTINCT (user_id, target, action, time, gender, age, os, exp_group))
           AS surplus_rows
FROM all_rows GROUP BY ALL
"""

LATE_ARRIVALS = f"""
WITH {_ALL_ROWS}
SELECT source, event_date, count(*) AS row_count, count(*) FILTER (missed) AS missed_rows,
       missed_rows / row_count AS missed_share,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT missed) AS missed_users,
       count(*) FILTER (loaded_at < time) AS early_rows,
       floor(max(epoch_us(loaded_at) - epoch_us(time)) * 0.000001)::BIGINT AS max_delay_seconds
FROM (SELECT *, loaded_at > event_date + INTERVAL 35 HOUR AS missed FROM all_rows)
GROUP BY source, event_date
"""

LIKES_BY_EXPLANATION = f"""
WITH {EVENTS},
views AS (SELECT * FROM feed WHERE action = 'view'),
judged AS (
    SELECT event_date, user_id,
           (SELECT bool_or(views.time <= liked.time) FROM views
            WHERE views.user_id = liked.user_id AND views.post_id = liked.post_id) AS in_time
    FROM feed AS liked WHERE action = 'like' AND post_id IS NOT NULL
)
SELECT event_date, count(*) AS likes, count(*) FILTER (in_time) AS viewed_before,
       count(*) FILTER (NOT in_time) AS viewed_later,
       count(*) FILTER (in_time IS NULL) AS never_viewed,
       count(DISTINCT user_id) FILTER (in_time IS NOT TRUE) AS unexplained_users
FROM judged GROUP BY event_date
"""

HEAVY_USERS = f"""
WITH {EVENTS},
users AS (
    SELECT event_date, user_id, count(*) AS row_count, {LIKES} AS likes, {VIEWS} AS views
    FROM feed GROUP BY ALL
)
SELECT event_date, user_id, row_count, median(row_count) OVER whole_day AS median_rows,
       row_count / sum(row_count) OVER whole_day AS row_share,
       likes / nullif(views, 0) AS user_ctr,
       sum(likes) OVER whole_day / nullif(sum(views) OVER whole_day, 0) AS day_ctr,
       (sum(likes) OVER whole_day - likes) / nullif(sum(views) OVER whole_day - views, 0)
           AS ctr_without
FROM users WINDOW whole_day AS (PARTITION BY event_date) QUALIFY row_count > 10 * median_rows
"""

HOURLY_ALERTS = f"""
WITH {EVENTS},
counts AS (
    SELECT date_trunc('hour', time) AS hour_start, 'users' AS metric,
           count(DISTINCT user_id) AS value
    FROM feed GROUP BY ALL
    UNION ALL SELECT date_trunc('hour', time), 'views', {VIEWS} FROM feed GROUP BY ALL
    UNION ALL SELECT date_trunc('hour', time), 'likes', {LIKES} FROM feed GROUP BY ALL
    UNION ALL SELECT date_trunc('hour', time), 'messages', count(*) FROM messages GROUP BY ALL
),
hours AS (
    SELECT event_date + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT event_date FROM feed UNION SELECT event_date FROM messages)
),
grid AS (
    SELECT hour_start, metric, coalesce(value, 0) AS value
    FROM (SELECT hour_start, unnest(['users', 'views', 'likes', 'messages']) AS metric FROM hours)
    LEFT JOIN counts USING (hour_start, metric)
),
judged AS (
    SELECT grid.hour_start, grid.metric, grid.value,
           median(past.value)::BIGINT AS expected, mad(past.value)::BIGINT AS spread
    FROM grid JOIN grid AS past
      ON past.metric = grid.metric AND hour(past.hour_start) = hour(grid.hour_start)
     AND grid.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7
    GROUP BY ALL HAVING count(*) = 7
)
SELECT *,
       CASE WHEN abs(value - expected) <= 5 * greatest(spread, sqrt(expected), 1) THEN 'none'
            WHEN value > expected THEN 'high' ELSE 'low' END AS alert
FROM judged
"""

BIGGEST_MOVERS = f"""
WITH {EVENTS},
days AS (SELECT event_date FROM feed INTERSECT SELECT event_date + 7 FROM feed),
segments AS (
    SELECT days.event_date, gender, age, os,
           count(DISTINCT user_id) FILTER (feed.event_date = days.event_date) AS users,
           count(DISTINCT user_id) FILTER (feed.event_date < days.event_date) AS users_week_ago
    FROM days JOIN feed ON days.event_date - feed.event_date IN (0, 7) GROUP BY ALL
)
SELECT event_date,
       row_number() OVER (
           PARTITION BY event_date
           ORDER BY abs(users - users_week_ago) DESC, gender, age, os NULLS FIRST
       )::INT AS place,
       gender, age, os, users, users_week_ago, users - users_week_ago AS user_change
FROM segments QUALIFY place <= 5
"""
