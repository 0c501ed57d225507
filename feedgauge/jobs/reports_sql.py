"""DuckDB reference queries for the jobs in ``reports``."""

from feedgauge.jobs.shared_sql import EVENTS, LIKES, VIEWS, unpivot_dimensions_sql

_TRACKED_KPIS = ("dau", "likes", "views", "ctr", "posts", "lpu")
_KPIS = f"""
    count(DISTINCT user_id) AS dau, {LIKES} AS likes, {VIEWS} AS views,
    100 * likes / nullif(views, 0) AS ctr, likes / dau AS lpu,
    count(DISTINCT post_id) AS posts, likes + views AS events"""


def _build_series_sql(metrics: tuple[str, ...], keys: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT event_date, {keys} '{name}' AS metric, {name}::DOUBLE AS value FROM daily"
        for name in metrics
    )


def _build_changes_sql(daily_sql: str, metrics: tuple[str, ...], keys: str = "") -> str:
    return f"""
WITH daily AS ({daily_sql}), series AS ({_build_series_sql(metrics, keys)})
SELECT event_date, {keys} metric, value,
       (value - day_ago) / nullif(day_ago, 0) AS day_change,
       (value - week_ago) / nullif(week_ago, 0) AS week_change
FROM series
LEFT JOIN (SELECT event_date + 1 AS event_date, {keys} metric, value AS day_ago FROM series)
    USING (event_date, {keys} metric)
LEFT JOIN (SELECT event_date + 7 AS event_date, {keys} metric, value AS week_ago FROM series)
    USING (event_date, {keys} metric)
"""


def _build_report_line_sql(label: str, kpi: str, value_format: str) -> str:
    def format_value(fmt: str, value: str) -> str:
        return f"coalesce(printf('{fmt}', {value}), 'n/a')"

    return (
        f"rpad('{label}', 16, ' ') || {format_value(value_format, kpi)}"
        f" || ' (' || {format_value('%+.2f%%', f'{kpi}_dod * 100')} || ' to day ago, '"
        f" || {format_value('%+.2f%%', f'{kpi}_wow * 100')} || ' to week ago)'"
    )


ALL_DAILY_KPIS = (
    f"WITH {EVENTS} SELECT event_date, {_KPIS} FROM feed GROUP BY event_date"
)

RECENT_KPIS = f"""
SELECT * FROM ({ALL_DAILY_KPIS}) WHERE event_date BETWEEN DATE '2023-01-07' AND DATE '2023-01-14'
"""

_REPORT_CHANGES = ", ".join(
    f"(today.{kpi} - {period}.{kpi}) / nullif({period}.{kpi}, 0) AS {kpi}_{period}"
    for kpi in _TRACKED_KPIS
    for period in ("dod", "wow")
)

KPI_REPORT = f"""
WITH daily AS ({ALL_DAILY_KPIS})
SELECT today.event_date AS report_date, today.* EXCLUDE (event_date), {_REPORT_CHANGES}
FROM daily AS today
LEFT JOIN daily AS dod ON dod.event_date = today.event_date - 1
LEFT JOIN daily AS wow ON wow.event_date = today.event_date - 7
WHERE today.event_date = DATE '2023-01-14'
"""

REPORT_LINES = f"""
SELECT unnest(range(1, 9))::INT AS line_no,
       unnest([
           rpad('Report for', 16, ' ') || report_date,
           rpad('Events:', 16, ' ') || events,
           {_build_report_line_sql("DAU:", "dau", "%d")},
           {_build_report_line_sql("Likes:", "likes", "%d")},
           {_build_report_line_sql("Views:", "views", "%d")},
           {_build_report_line_sql("CTR:", "ctr", "%.2f%%")},
           {_build_report_line_sql("Posts:", "posts", "%d")},
           {_build_report_line_sql("Likes per user:", "lpu", "%.2f")}
       ]) AS line
FROM ({KPI_REPORT})
"""

KPI_SERIES = f"WITH daily AS ({RECENT_KPIS}) {_build_series_sql(_TRACKED_KPIS)}"

KPI_CHANGES = _build_changes_sql(ALL_DAILY_KPIS, _TRACKED_KPIS)

SEGMENT_KPI_CHANGES = _build_changes_sql(
    f"""
    WITH {EVENTS} SELECT event_date, dimension, dimension_value, {_KPIS}
    FROM {unpivot_dimensions_sql("feed")} GROUP BY event_date, dimension, dimension_value
    """,
    _TRACKED_KPIS,
    keys="dimension, dimension_value,",
)

MESSENGER_KPI_CHANGES = _build_changes_sql(
    f"""
    WITH {EVENTS},
    talks AS (
        SELECT event_date, count(DISTINCT user_id) AS writers FROM messages
        WHERE user_id <> receiver_id
        GROUP BY event_date, least(user_id, receiver_id), greatest(user_id, receiver_id)
    )
    SELECT event_date, count(*) AS messages, count(DISTINCT user_id) AS senders,
           count(DISTINCT receiver_id) AS receivers, count(*) / senders AS messages_per_sender,
           (SELECT count(*) FROM talks WHERE event_date = sent.event_date) AS conversations,
           (SELECT count(*) FROM talks WHERE event_date = sent.event_date AND writers = 2)
               AS answered
    FROM messages AS sent GROUP BY event_date
    """,
    (
        "messages",
        "senders",
        "receivers",
        "messages_per_sender",
        "conversations",
        "answered",
    ),
)

KPIS_WITH_LAST_BATCH = f"""
WITH {EVENTS}
SELECT event_date, {_KPIS},
       max(CASE WHEN loaded_at < DATE '2023-01-08' THEN 1
                WHEN loaded_at < DATE '2023-01-15' THEN 2 ELSE 3 END) AS last_batch
FROM feed GROUP BY event_date
"""

TOP_POSTS = f"""
WITH {EVENTS},
posts AS (
    SELECT event_date, post_id, {VIEWS} AS views, {LIKES} AS likes,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM feed WHERE post_id IS NOT NULL GROUP BY ALL HAVING views > 0
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY views DESC, likes DESC, post_id)::INT
           AS place,
       post_id, views, likes, viewers, likes / views AS ctr
FROM posts QUALIFY place <= 10
"""


def _build_rolling_active_users_sql(key: str) -> str:
    return f"""
WITH {EVENTS},
visits AS (SELECT DISTINCT user_id, event_date AS visited, {key} AS part FROM feed)
SELECT event_date, days.part,
       count(DISTINCT user_id) FILTER (visited = event_date) AS dau,
       count(DISTINCT user_id) FILTER (visited > event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau
FROM (SELECT DISTINCT visited AS event_date, part FROM visits) AS days
JOIN visits ON visits.part = days.part AND visited BETWEEN event_date - 27 AND event_date
GROUP BY ALL
"""


ROLLING_ACTIVE_USERS = f"""
WITH first_days AS (
    SELECT min(time)::DATE AS first_day FROM feed_actions WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT event_date, dau, wau, mau,
       (SELECT count(*) FROM first_days WHERE first_day = event_date) AS new_users,
       dau / mau AS stickiness
FROM ({_build_rolling_active_users_sql("'everyone'")})
"""

EXACT_ACTIVE_USERS_BY_OS = (
    f"SELECT * RENAME (part AS os) FROM ({_build_rolling_active_users_sql('os')})"
)

RETENTION_COHORTS = f"""
WITH {EVENTS},
members AS (
    SELECT user_id, min(event_date) AS cohort_date,
           count(*) OVER (PARTITION BY min(event_date)) AS cohort_users
    FROM feed GROUP BY user_id
)
SELECT cohort_date, (event_date - cohort_date)::INT AS day_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM feed JOIN members USING (user_id) GROUP BY cohort_date, day_offset, cohort_users
"""

WEEKLY_GROWTH = f"""
WITH {EVENTS},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS active FROM feed),
calendar AS (
    SELECT unnest(generate_series(min(active), max(active), INTERVAL 7 DAY))::DATE AS week_start
    FROM weeks
),
states AS (
    SELECT week_start, user_id, bool_or(active = week_start) AS now,
           bool_or(active = week_start - 7) AS last_week, bool_or(active < week_start) AS ever
    FROM calendar JOIN weeks ON active <= week_start
    GROUP BY ALL
)
SELECT week_start, count(*) FILTER (now) AS users, count(*) FILTER (NOT ever) AS new_users,
       count(*) FILTER (now AND last_week) AS retained,
       count(*) FILTER (now AND ever AND NOT last_week) AS resurrected,
       count(*) FILTER (last_week AND NOT now) AS churned
FROM states GROUP BY week_start
"""

ACTIVATION_FUNNEL = """
WITH letters AS (FROM message_actions WHERE user_id != receiver_id),
viewed AS (
    SELECT user_id AS id, min(time) AS t1, t1 + INTERVAL 168 HOUR AS deadline
    FROM feed_actions WHERE action = 'view' AND user_id IS NOT NULL GROUP BY user_id
),
liked AS (
    SELECT *, (SELECT min(time) FROM feed_actions
               WHERE user_id = id AND action = 'like' AND time > t1 AND time <= deadline) AS t2
    FROM viewed
),
sent AS (
    SELECT *, (SELECT min(time) FROM letters
               WHERE user_id = id AND time > t2 AND time <= deadline) AS t3
    FROM liked
),
heard AS (
    SELECT id, min(reply.time) AS t4
    FROM sent JOIN letters AS own ON own.user_id = id AND own.time >= t3
    JOIN letters AS reply ON reply.user_id = own.receiver_id AND reply.receiver_id = id
    WHERE reply.time > own.time AND reply.time <= deadline GROUP BY id
),
steps AS (
    SELECT t1::DATE AS cohort_date, unnest([1, 2, 3, 4]) AS step,
           date_diff('microsecond', t1, unnest([t1, t2, t3, t4])) / 1e6 AS seconds
    FROM sent LEFT JOIN heard USING (id)
)
SELECT cohort_date, step, count(seconds) AS users, users / count(*) AS conversion,
       median(seconds) AS median_seconds
FROM steps GROUP BY cohort_date, step
"""
