"""DuckDB reference query for the rollout verdicts."""

from feedgauge.jobs.shared_sql import LIKES, VIEWS, normal_p_value_sql, welch_test_sql

ROLLOUT_VERDICTS = f"""
WITH events AS (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM feed_actions WHERE user_id IS NOT NULL
),
users AS (
    SELECT experiment_id, user_id, count(DISTINCT exp_group) > 1 AS excluded,
           bool_and(exp_group = control_group) AS control,
           bool_and(exp_group = treatment_group) AS treatment, {LIKES} AS likes, {VIEWS} AS views
    FROM events JOIN experiments
      ON time::DATE BETWEEN start_date AND end_date
     AND exp_group IN (control_group, treatment_group)
    GROUP BY experiment_id, user_id
),
totals AS (
    SELECT experiment_id, kind, count(*) FILTER (excluded) AS excluded_users,
           count(*) FILTER (control) AS n_control, count(*) FILTER (treatment) AS n_treatment,
           sum(likes) FILTER (control) / nullif(sum(views) FILTER (control), 0) AS ctr_control,
           sum(likes) FILTER (treatment) / nullif(sum(views) FILTER (treatment), 0)
               AS ctr_treatment,
           abs(n_control - n_treatment) / sqrt(nullif(n_control + n_treatment, 0)) AS z
    FROM experiments LEFT JOIN users USING (experiment_id) GROUP BY experiment_id, kind
),
samples AS (
    SELECT experiment_id, likes - ctr_control * views AS value,
           unnest([if(control, 'control', NULL), if(treatment, 'treatment', NULL)]) AS arm
    FROM users JOIN totals USING (experiment_id)
),
tests AS (SELECT experiment_id, p_value FROM {welch_test_sql("FROM samples", "experiment_id")})
SELECT * EXCLUDE (kind, z),
       CASE WHEN p_value IS NULL THEN 'no_data' WHEN p_split <= 0.05 THEN 'invalid'
            WHEN p_value > 0.05 THEN 'no_difference' WHEN kind = 'aa' THEN 'invalid'
            WHEN ctr_treatment > ctr_control THEN 'roll_out' ELSE 'reject' END AS verdict
FROM (SELECT *, {normal_p_value_sql("z")} AS p_split FROM totals) LEFT JOIN tests USING (experiment_id)
"""
