"""DuckDB reference queries for the ``comparisons`` jobs that do not use random sampling."""

from feedgauge.jobs.shared_sql import (
    EVENTS,
    LIKES,
    VIEWS,
    unpivot_dimensions_sql,
    welch_test_sql,
)

_TEST_WEEK_FILTER = "event_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-07'"

LINEARIZATION_REPORT = f"""
WITH {EVENTS},
pairs (control_group, treatment_group) AS (VALUES (0, 3), (1, 2)),
units AS (
    SELECT control_group, if(exp_group = control_group, 'control', 'treatment') AS arm, user_id,
           {LIKES} AS likes, {VIEWS} AS views
    FROM feed JOIN pairs ON exp_group IN (control_group, treatment_group)
    WHERE {_TEST_WEEK_FILTER} GROUP BY ALL
),
sizes AS (
    SELECT control_group, treatment_group, count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'treatment') AS n_treatment,
           sum(likes) FILTER (arm = 'control')
               / nullif(sum(views) FILTER (arm = 'control'), 0) AS control_ctr
    FROM pairs LEFT JOIN units USING (control_group) GROUP BY ALL
),
ctrs AS (SELECT *, likes / nullif(views, 0) AS value FROM units),
residuals AS (
    SELECT control_group, arm, likes - control_ctr * views AS value
    FROM units JOIN sizes USING (control_group)
)
SELECT sizes.*, raw.t_stat AS t_raw, raw.p_value AS p_raw,
       linearized.t_stat AS t_linearized, linearized.p_value AS p_linearized
FROM sizes
LEFT JOIN {welch_test_sql("FROM ctrs", "control_group")} AS raw USING (control_group)
LEFT JOIN {welch_test_sql("FROM residuals", "control_group")} AS linearized USING (control_group)
"""

SEGMENT_TESTS = f"""
WITH {EVENTS},
samples AS (
    SELECT dimension, dimension_value, if(exp_group = 1, 'control', 'treatment') AS arm, user_id,
           {LIKES} / nullif({VIEWS}, 0) AS value
    FROM {unpivot_dimensions_sql("feed")} WHERE {_TEST_WEEK_FILTER} AND exp_group IN (1, 2) GROUP BY ALL
),
tests AS MATERIALIZED (
    SELECT *, p_value * count(p_value) OVER () / row_number() OVER (ORDER BY p_value) AS scaled
    FROM {welch_test_sql("FROM samples", "dimension, dimension_value")}
)
SELECT dimension, dimension_value, n_control, n_treatment, t_stat, p_value,
       (SELECT min(scaled) FROM tests AS other WHERE other.p_value >= tests.p_value) AS p_adjusted
FROM tests
"""

REQUIRED_SAMPLE_SIZES = f"""
WITH {EVENTS},
lengths AS (SELECT unnest(range(1, 15))::INT AS test_days),
users AS (
    SELECT test_days, user_id, {LIKES} AS likes, {VIEWS} AS views
    FROM feed JOIN lengths ON event_date - DATE '2022-12-18' BETWEEN 0 AND test_days - 1
    WHERE exp_group BETWEEN 0 AND 3 GROUP BY ALL
),
rated AS (
    SELECT *, sum(likes) OVER test / nullif(sum(views) OVER test, 0) AS ctr
    FROM users WINDOW test AS (PARTITION BY test_days)
)
SELECT test_days, count(user_id) AS users, ctr,
       stddev_samp(likes - ctr * views) / avg(views) AS unit_sd,
       2 * pow(2.801585 * unit_sd / nullif(0.05 * ctr, 0), 2) AS users_needed
FROM lengths LEFT JOIN rated USING (test_days) GROUP BY test_days, ctr
"""
