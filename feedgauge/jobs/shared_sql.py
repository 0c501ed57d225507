"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries implement each definition with explicit joins and repeated scans. They share no code
with the jobs, so they are an independent check. Each input table must be registered as a view.
"""

LABELS = """
    CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS gender,
    CASE WHEN age >= 60 THEN 'old' WHEN age >= 20 THEN 'adult' ELSE 'young' END AS age"""

EVENTS = f"""
feed AS (
    SELECT * REPLACE ({LABELS}), time::DATE AS event_date
    FROM feed_actions WHERE user_id IS NOT NULL
),
messages AS (
    SELECT * REPLACE ({LABELS}), time::DATE AS event_date
    FROM message_actions WHERE user_id IS NOT NULL
)"""

LIKES = "count(*) FILTER (action = 'like')"
VIEWS = "count(*) FILTER (action = 'view')"

EXPOSURES = f"""{EVENTS},
arms AS (
    SELECT experiment_id, 'control' AS arm, control_group AS exp_group FROM experiments
    UNION ALL
    SELECT experiment_id, 'treatment', treatment_group FROM experiments
),
exposures AS (
    SELECT experiment_id, feed.*
    FROM feed JOIN experiments
      ON event_date BETWEEN start_date AND end_date
     AND exp_group IN (control_group, treatment_group)
)"""

UNITS = f"""{EXPOSURES},
units AS (
    SELECT experiment_id, exp_group, user_id, {LIKES} AS likes, {VIEWS} AS views,
           likes / nullif(views, 0) AS ctr
    FROM exposures GROUP BY experiment_id, exp_group, user_id
),
arm_units AS (SELECT * FROM units JOIN arms USING (experiment_id, exp_group)),
ctrs AS (
    SELECT experiment_id,
           sum(likes) FILTER (arm = 'control')
               / nullif(sum(views) FILTER (arm = 'control'), 0) AS ctr_control,
           sum(likes) FILTER (arm = 'treatment')
               / nullif(sum(views) FILTER (arm = 'treatment'), 0) AS ctr_treatment
    FROM arm_units GROUP BY experiment_id
)"""

SAMPLE_SIZES = (
    "coalesce(n_control, 0) AS n_control, coalesce(n_treatment, 0) AS n_treatment"
)
UNIT_COUNTS = "coalesce(control_units, 0) AS n_control, coalesce(treatment_units, 0) AS n_treatment"


def unpivot_dimensions_sql(table: str) -> str:
    """Build SQL that unpivots each row of ``table`` into one row per non-null dimension."""
    queries = (
        f"SELECT *, '{name}' AS dimension, {name} AS dimension_value FROM {table}"
        f" WHERE {name} IS NOT NULL"
        for name in ("gender", "age", "os")
    )
    return f"({' UNION ALL '.join(queries)})"


def _two_sided_p_value_sql(statistic: str, log_density: str) -> str:
    """Build SQL for twice the tail probability by the trapezoid rule, with x = statistic + exp(u)."""
    log_density_expr = log_density.format(x=f"({statistic} + exp(step / 20))")
    integrand_values = f"list_transform(range(-800, 801), lambda step: exp({log_density_expr} + step / 20))"
    return f"CASE WHEN {statistic} <= 0 THEN 1 WHEN {statistic} > 0 THEN list_sum({integrand_values}) / 10 END"


def normal_p_value_sql(z: str) -> str:
    return _two_sided_p_value_sql(z, "-pow({x}, 2) / 2 - ln(2 * pi()) / 2")


def welch_test_sql(samples: str, keys: str) -> str:
    """Build SQL for Welch's t-test per key from a query with the keys, ``arm`` and ``value``."""
    t_log_density = (
        "lgamma((dof + 1) / 2) - lgamma(dof / 2) - ln(dof * pi()) / 2"
        " - (dof + 1) / 2 * ln(1 + pow({x}, 2) / dof)"
    )
    return f"""(
    SELECT *, {_two_sided_p_value_sql("abs(t_stat)", t_log_density)} AS p_value
    FROM (
        SELECT *,
               CASE WHEN a + b > 1e-26 THEN (mean_control - mean_treatment) / sqrt(a + b) END
                   AS t_stat,
               CASE WHEN a + b > 1e-26
                    THEN pow(a + b, 2) / (a * a / (n_control - 1) + b * b / (n_treatment - 1))
               END AS dof
        FROM (
            SELECT {keys},
                   count(*) FILTER (arm = 'control') AS control_units,
                   count(*) FILTER (arm = 'treatment') AS treatment_units,
                   count(value) FILTER (arm = 'control') AS n_control,
                   count(value) FILTER (arm = 'treatment') AS n_treatment,
                   avg(value) FILTER (arm = 'control') AS mean_control,
                   avg(value) FILTER (arm = 'treatment') AS mean_treatment,
                   var_samp(value) FILTER (arm = 'control') / n_control AS a,
                   var_samp(value) FILTER (arm = 'treatment') / n_treatment AS b
            FROM ({samples}) GROUP BY {keys}
        )
    )
)"""


def rank_sum_test_sql(samples: str, keys: str) -> str:
    """Build SQL for a Mann-Whitney test per key from a query with the keys, ``arm`` and ``value``."""
    return f"""(
    SELECT *, {normal_p_value_sql("z")} AS p_value
    FROM (
        SELECT *,
               nullif(n_control * n_treatment, 0) AS pairs,
               CASE WHEN pairs > 0 THEN ranks - n_control * (n_control + 1) / 2 END AS u_stat,
               (abs(u_stat - pairs / 2) - 0.5)
                   / nullif(sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1)))), 0) AS z
        FROM (
            SELECT {keys}, count(*) AS n, sum(tied * tied - 1) AS ties,
                   count(*) FILTER (arm = 'control') AS n_control,
                   count(*) FILTER (arm = 'treatment') AS n_treatment,
                   sum(first_rank + (tied - 1) / 2) FILTER (arm = 'control') AS ranks
            FROM (
                SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY value) AS first_rank,
                       count(*) OVER (PARTITION BY {keys}, value) AS tied
                FROM ({samples}) WHERE value IS NOT NULL
            ) GROUP BY {keys}
        )
    )
)"""
