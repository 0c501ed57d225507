"""DuckDB reference queries for the jobs in ``loading``."""

from feedgauge.jobs.shared_sql import EVENTS, LIKES, VIEWS

GROUP_ACTIVITY = f"""
WITH {EVENTS},
senders AS (
    SELECT user_id FROM messages WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-07'
)
SELECT exp_group, count(DISTINCT user_id) AS users, {LIKES} AS likes, {VIEWS} AS views,
       count(DISTINCT user_id) FILTER (action = 'like') AS likers,
       count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM senders)) AS senders,
       max(user_views) AS max_user_views
FROM (
    SELECT *, {VIEWS} OVER (PARTITION BY exp_group, user_id) AS user_views FROM feed
    WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-07' AND exp_group IS NOT NULL
)
GROUP BY exp_group
"""

STORED_FEED = "SELECT *, time::DATE AS event_date FROM feed_actions"

STORED_MESSAGES = "SELECT *, time::DATE AS event_date FROM message_actions"

PARSED_EXPORT = r"""
WITH lines AS (
    SELECT line_id,
           list_transform(string_split(raw_line, chr(9)), lambda text: nullif(text, '\N')) AS fields
    FROM feed_export
),
judged AS (
    SELECT *, CASE
        WHEN len(fields) IS DISTINCT FROM 8 THEN 'bad_shape'
        WHEN regexp_full_match(fields[4], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
         AND try_cast(fields[4] AS TIMESTAMP)::VARCHAR = fields[4]
         AND list_bool_and(list_transform([1, 2, 5, 6, 8], lambda slot:
             fields[slot] IS NULL
             OR regexp_full_match(fields[slot], '-?[0-9]+')
                AND try_cast(fields[slot] AS BIGINT) IS NOT NULL
                AND (slot <= 2 OR try_cast(fields[slot] AS INT) IS NOT NULL)))
        THEN 'ok' ELSE 'bad_value' END AS status
    FROM lines
)
SELECT line_id, status, good[1]::BIGINT AS user_id, good[2]::BIGINT AS post_id, good[3] AS action,
       good[4]::TIMESTAMP AS time, good[5]::INT AS gender, good[6]::INT AS age, good[7] AS os,
       good[8]::INT AS exp_group
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS good FROM judged)
"""
