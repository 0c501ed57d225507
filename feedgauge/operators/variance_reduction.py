"""Variance reduction for linearized t-tests: CUPED adjustment and outlier capping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import count_actions
from feedgauge.functions.ratios import ratio
from feedgauge.operators.experiments import ARMS, EXPERIMENT_KEYS, Experiments
from feedgauge.operators.moments import Moments
from feedgauge.operators.ratio_metrics import (
    SCALED_ACTION_MOMENTS,
    linearized_from_sums,
    welch_sample_columns,
    sums_per_arm,
    with_arm_ctrs,
)
from feedgauge.operators.significance import with_welch_test
from feedgauge.plans.checkpoints import materialize


def units_with_history(
    feed: DataFrame, experiments: Experiments, lookback_days: int
) -> DataFrame:
    """Return units with each user's pre-period ``past_likes`` and ``past_views`` across all groups.

    Every experiment's pre-period covers all groups, so the feed is pre-aggregated by user and date
    before being replicated per experiment. One aggregation per user then covers both periods and arms.
    """
    daily_counts = (
        feed.groupBy("user_id", "exp_group", "event_date")
        .agg(F.count("*").alias("rows"), *count_actions())
        .repartition("user_id")
    )
    period_conditions = {"past": "event_date < start_date"} | {
        arm: f"event_date >= start_date AND exp_group = {arm}_group" for arm in ARMS
    }
    sums = [
        F.expr(f"sum(if({condition}, {name}, 0)) AS {period}_{name}")
        for period, condition in period_conditions.items()
        for name in ("rows", "likes", "views")
    ]
    user_totals = (
        experiments.during(daily_counts, lead_days=lookback_days)
        .filter(" OR ".join(period_conditions.values()))
        .groupBy(
            *EXPERIMENT_KEYS,
            F.expr("control_group = treatment_group AS one_group"),
            "user_id",
        )
        .agg(*sums)
    )
    return user_totals.selectExpr(
        *EXPERIMENT_KEYS,
        "user_id",
        "past_likes",
        "past_views",
        "stack(2,"
        " control_rows > 0, true, one_group, control_likes, control_views,"
        " treatment_rows > 0 AND NOT one_group, false, true, treatment_likes, treatment_views"
        ") AS (is_unit, in_control, in_treatment, likes, views)",
    ).filter("is_unit")


def preperiod_adjusted_ttest(units: DataFrame) -> DataFrame:
    """Run the linearized t-test adjusted for a pre-period covariate (CUPED, Deng et al. 2013)."""
    moments = Moments(("likes", "views", "past_likes", "past_views"), whole=True)
    outcome = {"likes": "1", "views": "-ctr_control"}
    covariate = {"past_likes": "1", "past_views": "-ctr_control"}
    adjusted = outcome | {"past_likes": "-theta", "past_views": "theta * ctr_control"}
    columns = {
        "variance_ratio": ratio(moments.variance(adjusted), moments.variance(outcome))
    }
    for arm in ARMS:
        columns |= welch_sample_columns(arm, moments.of(arm), adjusted)
    sample_stats = (
        with_arm_ctrs(
            units.groupBy(*EXPERIMENT_KEYS).agg(*sums_per_arm(moments), *moments.sums())
        )
        .withColumn(
            "theta",
            ratio(moments.covariance(covariate, outcome), moments.variance(covariate)),
        )
        .withColumns(columns)
    )
    return with_welch_test(sample_stats).select(
        *EXPERIMENT_KEYS, "theta", "variance_ratio", "t_stat", "p_value"
    )


def capped_ttest(
    units: DataFrame, experiments: Experiments, quantile: float
) -> DataFrame:
    """Run the linearized t-test after scaling each unit down to at most ``view_cap`` views.

    The cap is a quantile of views across both groups. Capping preserves a unit's CTR but reduces
    its weight, so a single bot account cannot dominate its group's CTR.
    """
    units = materialize(units.drop("user_id", "ctr"))
    view_cap = F.expr(
        f"bigint(percentile_disc({quantile}) WITHIN GROUP (ORDER BY views)) AS view_cap"
    )
    is_capped = F.col("views") > F.col("view_cap")
    scale = F.when(is_capped, ratio("view_cap", "views")).otherwise(1)
    keys = [*EXPERIMENT_KEYS, "view_cap"]
    sums = (
        units.join(
            experiments.small(units.groupBy(*EXPERIMENT_KEYS).agg(view_cap)),
            "experiment_id",
        )
        .withColumn("is_capped", is_capped)
        .withColumns(
            {name: scale * F.col(name) for name in SCALED_ACTION_MOMENTS.columns}
        )
        .groupBy(keys)
        .agg(
            F.count_if("is_capped").alias("capped_users"),
            *sums_per_arm(SCALED_ACTION_MOMENTS),
        )
    )
    return linearized_from_sums(sums, [*keys, "capped_users"], SCALED_ACTION_MOMENTS)
