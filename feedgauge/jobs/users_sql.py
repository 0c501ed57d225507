"""DuckDB reference queries for the jobs in ``users``."""

from feedgauge.jobs.shared_sql import EVENTS, LIKES, VIEWS

METRICS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def message_stats_sql(messages: str, key: str) -> str:
    """Build a subquery that computes the four message metrics per user and ``key``."""
    return f"""(
    SELECT {key}, user_id,
           coalesce(messages_sent, 0) AS messages_sent,
           coalesce(messages_received, 0) AS messages_received,
           coalesce(users_sent, 0) AS users_sent,
           coalesce(users_received, 0) AS users_received
    FROM (
        SELECT {key}, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM {messages} GROUP BY ALL
    ) FULL JOIN (
        SELECT {key}, receiver_id AS user_id, count(*) AS messages_received,
               count(DISTINCT sent.user_id) AS users_received
        FROM {messages} AS sent WHERE receiver_id IS NOT NULL GROUP BY ALL
    ) USING ({key}, user_id)
)"""


def user_activity_sql(feed: str = "feed", messages: str = "messages") -> str:
    """Build a subquery that computes the six activity metrics per user and date."""
    return f"""(
    SELECT event_date, user_id, {", ".join(f"coalesce({name}, 0) AS {name}" for name in METRICS)}
    FROM (SELECT event_date, user_id, {LIKES} AS likes, {VIEWS} AS views FROM {feed} GROUP BY ALL)
    FULL JOIN {message_stats_sql(messages, "event_date")} USING (event_date, user_id)
)"""


PROFILES = """(
    SELECT DISTINCT user_id, gender, age, os, 'feed' AS source FROM feed
    UNION ALL
    SELECT DISTINCT user_id, gender, age, os, 'message' FROM messages ANTI JOIN feed USING (user_id)
)"""

PROFILE_OBSERVATIONS = """(
    SELECT user_id, event_date, time, gender, age, os FROM feed
    UNION ALL
    SELECT user_id, event_date, time, gender, age, os FROM messages
)"""

LATEST_FIRST = "time DESC, gender DESC, age DESC, os DESC NULLS LAST"

USER_PROFILES = f"WITH {EVENTS} SELECT * FROM {PROFILES}"

PROFILE_HISTORY = f"""
WITH {EVENTS},
moments AS (
    SELECT * FROM {PROFILE_OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY {LATEST_FIRST}) = 1
),
changes AS (
    SELECT * FROM moments
    WINDOW history AS (PARTITION BY user_id ORDER BY time)
    QUALIFY gender IS DISTINCT FROM lag(gender) OVER history
         OR age IS DISTINCT FROM lag(age) OVER history
         OR os IS DISTINCT FROM lag(os) OVER history
)
SELECT user_id, time AS valid_from,
       lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to, gender, age, os
FROM changes
"""

CURRENT_PROFILES = f"""
WITH {EVENTS}
SELECT user_id, gender, age, os,
       min(time) OVER (PARTITION BY user_id) AS first_seen, time AS last_seen
FROM {PROFILE_OBSERVATIONS}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {LATEST_FIRST}) = 1
"""

MESSAGE_ONLY_USERS = f"""
WITH {EVENTS}
SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
       min(time) AS first_sent, max(time) AS last_sent
FROM messages WHERE user_id NOT IN (SELECT user_id FROM feed) GROUP BY user_id
"""

DAILY_MESSAGE_STATS = (
    f"WITH {EVENTS} SELECT * FROM {message_stats_sql('messages', 'event_date')}"
)

DAILY_SENDER_STATS = f"{DAILY_MESSAGE_STATS} WHERE messages_sent > 0"

SENDER_PREVIEW = f"""
SELECT * EXCLUDE (event_date) FROM ({DAILY_MESSAGE_STATS})
WHERE event_date = DATE '2023-01-14' AND messages_sent > 0 ORDER BY user_id LIMIT 5
"""

USER_ACTIVITY = f"WITH {EVENTS} SELECT * FROM {user_activity_sql()}"

ACTIVITY_IN_BOTH_PRODUCTS = f"""
{USER_ACTIVITY} SEMI JOIN feed USING (event_date, user_id) WHERE messages_sent > 0
"""

PROFILED_ACTIVITY = f"""
WITH {EVENTS}
SELECT event_date, user_id, gender, age, os, {", ".join(METRICS)}
FROM {user_activity_sql()} LEFT JOIN {PROFILES} USING (user_id)
"""

PRODUCT_OVERLAP = f"""
WITH {EVENTS}
SELECT event_date, count(*) AS users,
       count(*) FILTER (has_read AND has_sent) AS feed_and_sent,
       count(*) FILTER (has_read AND has_sent IS NULL) AS feed_only,
       count(*) FILTER (has_read IS NULL AND has_sent) AS sent_only,
       count(*) FILTER (has_read IS NULL AND has_sent IS NULL) AS received_only
FROM (SELECT DISTINCT event_date, user_id, true AS has_read FROM feed)
FULL JOIN (SELECT DISTINCT event_date, user_id, true AS has_sent FROM messages)
    USING (event_date, user_id)
FULL JOIN (SELECT DISTINCT event_date, receiver_id AS user_id FROM messages)
    USING (event_date, user_id)
WHERE user_id IS NOT NULL GROUP BY event_date
"""

CONVERSATION_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT user_id, receiver_id AS partner FROM message_actions WHERE user_id <> receiver_id
    INTERSECT
    SELECT receiver_id, user_id FROM message_actions
),
everyone AS (
    SELECT user_id FROM message_actions UNION SELECT receiver_id FROM message_actions
),
smallest (user_id, cluster_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM everyone WHERE user_id IS NOT NULL
    UNION ALL
    SELECT links.partner, min(smallest.cluster_id)
    FROM smallest
    JOIN links ON links.user_id = smallest.user_id
    JOIN recurring.smallest AS known ON known.user_id = links.partner
    WHERE smallest.cluster_id < known.cluster_id
    GROUP BY links.partner
)
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       coalesce(partners, 0) AS partners
FROM smallest
LEFT JOIN (SELECT user_id, count(*) AS partners FROM links GROUP BY user_id) USING (user_id)
"""
