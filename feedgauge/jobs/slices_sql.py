"""DuckDB reference queries for the jobs in ``slices``."""

from feedgauge.jobs.shared_sql import EVENTS, LIKES, VIEWS, unpivot_dimensions_sql
from feedgauge.jobs.users_sql import (
    LATEST_FIRST,
    METRICS,
    PROFILES,
    PROFILE_OBSERVATIONS,
    user_activity_sql,
    message_stats_sql,
)

_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in METRICS)
_SLICES = f"""
SELECT event_date, dimension, dimension_value, {_SUMS} FROM {unpivot_dimensions_sql("labelled")} GROUP BY ALL
"""

ALL_DAILY_SLICES = f"""
WITH {EVENTS}, labelled AS (SELECT * FROM {user_activity_sql()} JOIN {PROFILES} USING (user_id)) {_SLICES}
"""

YESTERDAYS_SLICES = (
    f"SELECT * FROM ({ALL_DAILY_SLICES}) WHERE event_date = DATE '2023-01-14'"
)

SLICES_OF_BOTH_PRODUCTS = f"""
WITH {EVENTS},
readers AS (
    SELECT time::DATE AS event_date, user_id, os,
           CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS gender,
           CASE WHEN age >= 66 THEN 'old' WHEN age >= 20 THEN 'adult' ELSE 'young' END AS age,
           {LIKES} AS likes, {VIEWS} AS views
    FROM feed_actions WHERE time::DATE = DATE '2023-01-14' AND os IS NOT NULL GROUP BY ALL
),
labelled AS (
    SELECT * FROM readers JOIN {message_stats_sql("messages", "event_date")} USING (event_date, user_id)
    WHERE messages_sent > 0
)
{_SLICES}
"""

SLICES_AS_LOADED = f"""
WITH {EVENTS},
runs AS (
    SELECT run_date - 1 AS loads, max(started_at) AS started_at
    FROM etl_runs WHERE outcome = 'success' GROUP BY ALL
),
seen_feed AS (SELECT * FROM feed JOIN runs ON loaded_at <= started_at),
seen_messages AS (SELECT * FROM messages JOIN runs ON loaded_at <= started_at),
days_feed AS (SELECT * FROM seen_feed WHERE event_date = loads),
days_messages AS (SELECT * FROM seen_messages WHERE event_date = loads),
profiles AS (
    SELECT loads AS event_date, user_id, gender, age, os FROM seen_feed
    UNION
    SELECT loads, user_id, gender, age, os
    FROM seen_messages ANTI JOIN seen_feed USING (loads, user_id)
),
labelled AS (
    SELECT * FROM {user_activity_sql("days_feed", "days_messages")} JOIN profiles USING (event_date, user_id)
)
{_SLICES}
"""

SLICES_BY_PROFILE_OF_THE_DAY = f"""
WITH {EVENTS},
daily_profiles AS (
    SELECT * FROM {PROFILE_OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY user_id, event_date ORDER BY {LATEST_FIRST}) = 1
),
labelled AS (SELECT * FROM {user_activity_sql()} ASOF JOIN daily_profiles USING (user_id, event_date))
SELECT event_date, dimension, dimension_value, count(*) AS users, {_SUMS}
FROM {unpivot_dimensions_sql("labelled")} GROUP BY ALL
"""

WEEKLY_CUBE = f"""
WITH {EVENTS}
SELECT week_start,
       ['gender+age+os', 'gender+age', 'gender+os', 'gender', 'age+os', 'age', 'os', 'all']
           [grouping(gender, age, os) + 1] AS dimensions,
       gender, age, os, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
       likes / nullif(views, 0) AS ctr
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM feed)
GROUP BY week_start, CUBE (gender, age, os)
"""

EXACT_WEEKLY_REACH = f"""
WITH {EVENTS}
SELECT date_trunc('week', event_date)::DATE AS week_start, dimension, dimension_value,
       count(*) AS messages, count(DISTINCT user_id) AS senders,
       count(DISTINCT receiver_id) AS receivers, count(DISTINCT (user_id, receiver_id)) AS pairs
FROM {unpivot_dimensions_sql("messages")} WHERE receiver_id IS NOT NULL GROUP BY ALL
"""
