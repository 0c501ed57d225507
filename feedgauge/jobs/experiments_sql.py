"""DuckDB reference queries for the jobs in ``experiments``."""

from feedgauge.jobs.shared_sql import (
    EXPOSURES,
    LIKES,
    SAMPLE_SIZES,
    UNIT_COUNTS,
    UNITS,
    VIEWS,
    normal_p_value_sql,
    rank_sum_test_sql,
    unpivot_dimensions_sql,
    welch_test_sql,
)
from feedgauge.jobs.users_sql import METRICS, message_stats_sql

_ID = "experiment_id"

# The five primes of the XXH64 hash function.
_PRIME_1 = "11400714785074694791::UHUGEINT"
_PRIME_2 = "14029467366897019727::UHUGEINT"
_PRIME_3 = "1609587929392839161::UHUGEINT"
_PRIME_4 = "9650029242287828579::UHUGEINT"
_PRIME_5 = "2870177450012600261::UHUGEINT"
_UINT64_MODULUS = f"{2**64}::UHUGEINT"

_BUCKETS = f"""{UNITS},
hashed AS (
    SELECT *,
           (user_id::HUGEINT + {2**64})::UHUGEINT % {_UINT64_MODULUS} * {_PRIME_2} % {_UINT64_MODULUS} AS lane,
           xor({_PRIME_5} + 8, ((lane << 31) | (lane >> 33)) % {_UINT64_MODULUS} * {_PRIME_1} % {_UINT64_MODULUS})
               AS merged,
           (((merged << 27) | (merged >> 37)) % {_UINT64_MODULUS} * {_PRIME_1} + {_PRIME_4}) % {_UINT64_MODULUS} AS h1,
           xor(h1, h1 >> 33) * {_PRIME_2} % {_UINT64_MODULUS} AS h2,
           xor(h2, h2 >> 29) * {_PRIME_3} % {_UINT64_MODULUS} AS h3
    FROM units
),
buckets AS (
    SELECT experiment_id, exp_group, (xor(h3, h3 >> 32) % 50)::INT AS bucket, count(*) AS users,
           sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
           sum(likes) / nullif(sum(views), 0) AS bucket_ctr
    FROM hashed GROUP BY ALL
)"""

_USER_CTRS = "SELECT experiment_id, arm, ctr AS value FROM arm_units"
_BUCKET_CTRS = """
SELECT experiment_id, arm, bucket_ctr AS value
FROM buckets JOIN arms USING (experiment_id, exp_group)"""
_LINEARIZED = """
SELECT experiment_id, arm, likes - ctr_control * views AS value
FROM arm_units JOIN ctrs USING (experiment_id)"""
_CUMULATIVE_UNITS = f"""{EXPOSURES},
units AS (
    SELECT days.experiment_id, days.event_date, arm, user_id, {LIKES} AS likes, {VIEWS} AS views
    FROM exposures JOIN arms USING (experiment_id, exp_group)
    JOIN (SELECT DISTINCT experiment_id, event_date FROM exposures) AS days
      ON days.experiment_id = exposures.experiment_id AND exposures.event_date <= days.event_date
    GROUP BY ALL
)"""


def _build_lift_sql(units: str, keys: str) -> str:
    """Build SQL for each arm's global CTR and the difference's confidence interval, per key."""
    return f"""(
    SELECT {keys}, max(own_ctr) FILTER (arm = 'control') AS ctr_control,
           max(own_ctr) FILTER (arm = 'treatment') AS ctr_treatment,
           ctr_treatment - ctr_control AS diff, diff / nullif(ctr_control, 0) AS lift,
           if(count(variance) = 2, sqrt(sum(variance)), NULL) AS std_error,
           diff - 1.959964 * std_error AS ci_low, diff + 1.959964 * std_error AS ci_high
    FROM (
        SELECT {keys}, arm, own_ctr,
               count(*) / nullif(count(*) - 1, 0) * sum(pow(likes - own_ctr * views, 2))
                   / pow(sum(views), 2) AS variance
        FROM (
            SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS own_ctr
            FROM {units} WINDOW own AS (PARTITION BY {keys}, arm)
        ) GROUP BY ALL
    ) GROUP BY {keys}
)"""


USER_CTR = f"WITH {UNITS} SELECT * FROM units"

GROUP_SUMMARY = f"""
WITH {UNITS}
SELECT experiment_id, arm, exp_group, count(user_id) AS users, count(ctr) AS rated_users,
       coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(views), 0)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(ctr) AS mean_ctr
FROM arms LEFT JOIN units USING (experiment_id, exp_group) GROUP BY ALL
"""

SMOOTHED_CTR = f"""
WITH {UNITS}
SELECT * EXCLUDE (ctr), sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS group_ctr,
       (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr
FROM units WINDOW own AS (PARTITION BY experiment_id, exp_group)
"""

CTR_HISTOGRAM = f"""
WITH smoothed AS ({SMOOTHED_CTR}),
ranged AS (
    SELECT *, min(value) OVER shared AS low, max(value) OVER shared AS high
    FROM (
        SELECT *, 'ctr' AS metric, likes / nullif(views, 0) AS value FROM smoothed
        UNION ALL SELECT *, 'smoothed', smoothed_ctr FROM smoothed
    )
    WHERE value IS NOT NULL WINDOW shared AS (PARTITION BY experiment_id, metric)
)
SELECT experiment_id, metric, exp_group, bin, low + (bin - 1) * (high - low) / 50 AS bin_low,
       low + bin * (high - low) / 50 AS bin_high, count(*) AS users
FROM (
    SELECT *, if(high = low, 1, least(50, 1 + floor(50 * (value - low) / (high - low))))::INT AS bin
    FROM ranged
)
GROUP BY ALL
"""

WELCH_TEST = f"""
WITH {UNITS}
SELECT experiment_id, {SAMPLE_SIZES}, mean_control, mean_treatment, t_stat, dof, p_value
FROM experiments LEFT JOIN {welch_test_sql(_USER_CTRS, _ID)} USING (experiment_id)
"""

RANK_SUM_TEST = f"""
WITH {UNITS}
SELECT experiment_id, {SAMPLE_SIZES}, u_stat, z, p_value
FROM experiments LEFT JOIN {rank_sum_test_sql(_USER_CTRS, _ID)} USING (experiment_id)
"""

SMOOTHED_TEST = f"""
WITH {UNITS},
sides AS (
    SELECT experiment_id, 'own' AS population, arm, likes, views FROM arm_units
    UNION ALL
    SELECT experiment_id, 'pooled', arm, likes, views FROM units JOIN arms USING (experiment_id)
),
samples AS (
    SELECT *, (likes + 5 * if(arm = 'control', ctr_control, ctr_treatment)) / (views + 5) AS value
    FROM sides JOIN ctrs USING (experiment_id)
)
SELECT experiment_id, population, {SAMPLE_SIZES}, t_stat, p_value
FROM (SELECT experiment_id, unnest(['own', 'pooled']) AS population FROM experiments)
LEFT JOIN {welch_test_sql("FROM samples", "experiment_id, population")} USING (experiment_id, population)
"""

LINEARIZED_LIKES = f"""
WITH {UNITS}
SELECT experiment_id, exp_group, user_id, likes, views, ctr_control AS control_ctr,
       likes - ctr_control * views AS linearized_likes
FROM units JOIN ctrs USING (experiment_id)
"""

LINEARIZED_TEST = f"""
WITH {UNITS}
SELECT experiment_id, {UNIT_COUNTS}, ctr_control, ctr_treatment, t_stat, p_value
FROM experiments
LEFT JOIN ctrs USING (experiment_id)
LEFT JOIN {welch_test_sql(_LINEARIZED, _ID)} USING (experiment_id)
"""

BUCKET_CTR = f"WITH {_BUCKETS} SELECT * FROM buckets"

BUCKET_TESTS = f"""
WITH {_BUCKETS}
SELECT experiment_id, {SAMPLE_SIZES}, t_stat, p_value AS p_welch, u_stat, p_mann_whitney
FROM experiments
LEFT JOIN {welch_test_sql(_BUCKET_CTRS, _ID)} USING (experiment_id)
LEFT JOIN (
    SELECT experiment_id, u_stat, p_value AS p_mann_whitney FROM {rank_sum_test_sql(_BUCKET_CTRS, _ID)}
) USING (experiment_id)
"""

LIFT_INTERVAL = f"""
WITH {UNITS}
SELECT * FROM (SELECT experiment_id FROM experiments)
LEFT JOIN {_build_lift_sql("arm_units", _ID)} USING (experiment_id)
"""

LIFT_BY_EXPOSURE_DAY = f"""
WITH {EXPOSURES},
aged AS (
    SELECT experiment_id, arm, {LIKES} AS likes, {VIEWS} AS views,
           (event_date - min(event_date) OVER (PARTITION BY experiment_id, arm, user_id))::INT
               AS exposure_day
    FROM exposures JOIN arms USING (experiment_id, exp_group)
    GROUP BY experiment_id, arm, user_id, event_date
)
SELECT * FROM {_build_lift_sql("aged", "experiment_id, exposure_day")}
"""

SEQUENTIAL_TEST = f"""
WITH {_CUMULATIVE_UNITS},
looks AS (
    SELECT *, nullif(std_error * std_error, 0) AS noise, 0.02 * 0.02 AS prior,
           sqrt((noise + prior) / noise)
               * exp(-prior * diff * diff / (2 * noise * (noise + prior))) AS single_p
    FROM {_build_lift_sql("units", "experiment_id, event_date")}
)
SELECT experiment_id, event_date, diff, std_error,
       min(if(single_p > 1, 1, single_p)) OVER (PARTITION BY experiment_id ORDER BY event_date)
           AS p_value,
       p_value <= 0.05 AS may_stop
FROM looks
"""

CAPPED_LINEARIZED_TEST = f"""
WITH {UNITS},
caps AS (
    SELECT experiment_id, view_cap, count(*) FILTER (views > view_cap) AS capped_users
    FROM (SELECT *, quantile_disc(views, 0.99) OVER (PARTITION BY experiment_id) AS view_cap
          FROM units)
    GROUP BY ALL
),
capped AS (
    SELECT experiment_id, arm, if(views > view_cap, ctr * view_cap, likes) AS likes,
           least(views, view_cap) AS views
    FROM arm_units JOIN caps USING (experiment_id)
),
capped_ctrs AS {_build_lift_sql("capped", _ID)},
samples AS (
    SELECT *, likes - ctr_control * views AS value
    FROM capped JOIN capped_ctrs USING (experiment_id)
)
SELECT experiment_id, view_cap, coalesce(capped_users, 0) AS capped_users, {UNIT_COUNTS},
       ctr_control, ctr_treatment, t_stat, p_value
FROM experiments
LEFT JOIN caps USING (experiment_id)
LEFT JOIN capped_ctrs USING (experiment_id)
LEFT JOIN {welch_test_sql("FROM samples", _ID)} USING (experiment_id)
"""

CUMULATIVE_LINEARIZED_TEST = f"""
WITH {_CUMULATIVE_UNITS},
ctrs AS {_build_lift_sql("units", "experiment_id, event_date")},
samples AS (
    SELECT *, likes - ctr_control * views AS value
    FROM units JOIN ctrs USING (experiment_id, event_date)
)
SELECT experiment_id, event_date, {UNIT_COUNTS}, ctr_control, ctr_treatment, t_stat, p_value
FROM ctrs
JOIN {welch_test_sql("FROM samples", "experiment_id, event_date")} USING (experiment_id, event_date)
"""

PREPERIOD_ADJUSTED_TEST = f"""
WITH {UNITS},
past AS (
    SELECT experiment_id, user_id, {LIKES} AS past_likes, {VIEWS} AS past_views
    FROM feed JOIN experiments ON event_date BETWEEN start_date - 7 AND start_date - 1 GROUP BY ALL
),
points AS (
    SELECT experiment_id, exp_group, likes - ctr_control * views AS y,
           coalesce(past_likes, 0) - ctr_control * coalesce(past_views, 0) AS x
    FROM units JOIN ctrs USING (experiment_id) LEFT JOIN past USING (experiment_id, user_id)
),
adjusted AS (
    SELECT *, covar_samp(x, y) OVER pooled / nullif(var_samp(x) OVER pooled, 0) AS theta,
           y - theta * x AS value
    FROM points WINDOW pooled AS (PARTITION BY experiment_id)
)
SELECT experiment_id, theta, variance_ratio, t_stat, p_value
FROM experiments
LEFT JOIN (
    SELECT experiment_id, max(theta) AS theta,
           var_samp(value) / nullif(var_samp(y), 0) AS variance_ratio
    FROM adjusted GROUP BY ALL
) USING (experiment_id)
LEFT JOIN {welch_test_sql("FROM adjusted JOIN arms USING (experiment_id, exp_group)", _ID)}
    USING (experiment_id)
"""

GUARDRAIL_TESTS = f"""
WITH {UNITS},
during AS (
    SELECT experiment_id, user_id, receiver_id
    FROM messages JOIN experiments ON event_date BETWEEN start_date AND end_date
),
samples AS (
    SELECT experiment_id, arm, unnest({list(METRICS)}) AS metric,
           coalesce(unnest([{", ".join(METRICS)}]), 0) AS value
    FROM arm_units LEFT JOIN {message_stats_sql("during", _ID)} USING (experiment_id, user_id)
)
SELECT experiment_id, metric, {SAMPLE_SIZES}, mean_control, mean_treatment, t_stat, p_value
FROM (SELECT experiment_id, unnest({list(METRICS)}) AS metric FROM experiments)
LEFT JOIN {welch_test_sql("FROM samples", "experiment_id, metric")} USING (experiment_id, metric)
"""

SAMPLE_RATIO_CHECK = f"""
WITH {UNITS},
sizes AS (
    SELECT experiment_id, count(*) FILTER (arm = 'control') AS n_control,
           count(*) FILTER (arm = 'treatment') AS n_treatment,
           pow(n_control - n_treatment, 2) / nullif(n_control + n_treatment, 0) AS chi_square
    FROM experiments LEFT JOIN arm_units USING (experiment_id) GROUP BY experiment_id
)
SELECT *, p_value <= 0.05 AS mismatch
FROM (SELECT *, {normal_p_value_sql("sqrt(chi_square)")} AS p_value FROM sizes)
"""

GROUP_BALANCE = f"""
WITH {EXPOSURES},
arm_rows AS (SELECT * FROM exposures JOIN arms USING (experiment_id, exp_group)),
sizes AS (
    SELECT experiment_id, count(DISTINCT user_id) FILTER (arm = 'control') AS all_control,
           count(DISTINCT user_id) FILTER (arm = 'treatment') AS all_treatment
    FROM arm_rows GROUP BY ALL
),
counts AS (
    SELECT experiment_id, dimension, dimension_value,
           count(DISTINCT user_id) FILTER (arm = 'control') AS n_control,
           count(DISTINCT user_id) FILTER (arm = 'treatment') AS n_treatment
    FROM {unpivot_dimensions_sql("arm_rows")} GROUP BY ALL
)
SELECT counts.*, n_control / nullif(all_control, 0) AS share_control,
       n_treatment / nullif(all_treatment, 0) AS share_treatment,
       (share_treatment - share_control) / nullif(sqrt(
           (share_control * (1 - share_control) + share_treatment * (1 - share_treatment)) / 2
       ), 0) AS std_diff
FROM counts JOIN sizes USING (experiment_id)
"""

CROSSOVER_USERS = f"""
WITH {EXPOSURES}
SELECT experiment_id, user_id,
       count(*) FILTER (arm = 'control') AS control_rows,
       count(*) FILTER (arm = 'treatment') AS treatment_rows,
       min(time) FILTER (arm = 'control') AS first_control,
       min(time) FILTER (arm = 'treatment') AS first_treatment
FROM exposures JOIN arms USING (experiment_id, exp_group)
GROUP BY ALL HAVING count(DISTINCT arm) = 2
"""

MESSAGE_SPILLOVER = f"""
WITH {EXPOSURES},
members AS (
    SELECT experiment_id, user_id, if(count(DISTINCT arm) = 2, 'both', min(arm)) AS arm
    FROM exposures JOIN arms USING (experiment_id, exp_group) GROUP BY ALL
),
flows AS (
    SELECT experiments.experiment_id,
           coalesce(sender.arm, 'outside') AS sender_arm,
           coalesce(receiver.arm, 'outside') AS receiver_arm,
           count(*) AS messages, count(DISTINCT (messages.user_id, receiver_id)) AS pairs
    FROM messages JOIN experiments ON event_date BETWEEN start_date AND end_date
    LEFT JOIN members AS sender
      ON sender.experiment_id = experiments.experiment_id AND sender.user_id = messages.user_id
    LEFT JOIN members AS receiver
      ON receiver.experiment_id = experiments.experiment_id AND receiver.user_id = receiver_id
    WHERE messages.user_id <> receiver_id AND coalesce(sender.arm, receiver.arm) IS NOT NULL
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY experiment_id, sender_arm) AS message_share
FROM flows
"""
