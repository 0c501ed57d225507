"""Significance tests for CTR, a ratio metric, in experiments randomized by user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import sum_columns
from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.ratios import SMOOTHING_VIEWS, ratio, smooth_ctr
from feedgauge.operators.experiments import (
    ARMS,
    EXPERIMENT_KEYS,
    GROUP_ARM_KEYS,
    GROUP_KEYS,
    Experiments,
    in_arm,
)
from feedgauge.operators.moments import Moments, Weights
from feedgauge.operators.significance import (
    SIZES,
    mann_whitney,
    welch_ttest,
    with_welch_test,
)
from feedgauge.sources.literals import explode_literals

BUCKETS = 50
# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964

ACTION_MOMENTS = Moments(("likes", "views"), whole=True)
# The same moments for scaled or capped counts, which are no longer integers.
SCALED_ACTION_MOMENTS = Moments(ACTION_MOMENTS.columns)
# A smoothed CTR is own_part + prior * prior_part.
SMOOTHING_MOMENTS = Moments(("own_part", "prior_part"))


def welch_sample_columns(
    arm: str, moments: Moments, weights: Weights
) -> dict[str, Column]:
    """Build one arm's size, mean and variance columns for a Welch test on a linear combination."""
    return {
        f"n_{arm}": moments.count(),
        f"mean_{arm}": moments.mean(weights),
        f"var_{arm}": moments.variance(weights),
    }


def sums_per_arm(*moments: Moments, times: str = "1") -> list[Column]:
    """Build per-arm sums with frequency weight ``times``. An arm's moments share one count."""
    terms = {}
    for spec in moments:
        for arm in ARMS:
            terms |= spec.of(arm).terms()
    return [F.expr(f"sum({term} * {times}) AS {name}") for name, term in terms.items()]


def with_arm_ctrs(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {f"ctr_{arm}": ACTION_MOMENTS.of(arm).ratio("likes", "views") for arm in ARMS}
    )


def global_ratio(units: DataFrame, by: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Aggregate user counts, totals, the ratio of sums and the mean of ratios per group."""
    return units.groupBy(*by).agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("rated_users"),
        *sum_columns("likes", "views"),
        ratio(F.sum("likes"), F.sum("views")).alias("global_ctr"),
        F.avg("ctr").alias("mean_ctr"),
    )


def arm_summary(units: DataFrame, experiments: Experiments) -> DataFrame:
    """Return ``global_ratio`` for both arms of every experiment, including arms with no users."""
    arms = experiments.table.unpivot(
        "experiment_id",
        [F.col(f"{arm}_group").alias(arm) for arm in ARMS],
        "arm",
        "exp_group",
    )
    summary = arms.join(
        experiments.small(global_ratio(units), len(ARMS)), list(GROUP_KEYS), "left"
    )
    return summary.fillna(0, ["users", "rated_users", "likes", "views"]).select(
        *arms.columns, *[name for name in summary.columns if name not in arms.columns]
    )


def attach_group_ratio(units: DataFrame, experiments: Experiments) -> DataFrame:
    """Add each unit's ``group_ctr`` and its experiment's ``control_ctr``."""
    ctrs = [
        ratio(
            *[F.sum(F.when(in_arm(arm), F.col(name))) for name in ("likes", "views")]
        ).alias(f"{arm}_ctr")
        for arm in ARMS
    ]
    group_ctr = F.when(in_arm("control"), F.col("control_ctr")).otherwise(
        F.col("treatment_ctr")
    )
    return (
        units.join(
            experiments.small(units.groupBy(*EXPERIMENT_KEYS).agg(*ctrs)),
            "experiment_id",
        )
        .withColumn("group_ctr", group_ctr)
        .drop("treatment_ctr")
    )


def smoothed_ratio(
    units: DataFrame, experiments: Experiments, alpha: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Add ``smoothed_ctr``: each unit's CTR shrunk toward its group's."""
    return attach_group_ratio(units, experiments).withColumn(
        "smoothed_ctr", smooth_ctr("likes", "views", "group_ctr", alpha)
    )


def with_smoothing_parts(units: DataFrame, alpha: float = SMOOTHING_VIEWS) -> DataFrame:
    """Add the two ``SMOOTHING_MOMENTS`` input columns, which do not depend on the prior."""
    if alpha <= 0:
        raise ValueError("The smoothing strength must be positive")
    weight = F.col("views") + alpha
    return units.withColumns(
        {"own_part": F.col("likes") / weight, "prior_part": alpha / weight}
    )


def smoothed_samples(sums: DataFrame) -> DataFrame:
    """Add per-arm sample statistics for smoothed CTR; an arm with no views has sample size 0."""
    columns = {}
    for arm in ARMS:
        moments = SMOOTHING_MOMENTS.of(arm)
        columns |= welch_sample_columns(
            arm, moments, {"own_part": "1", "prior_part": f"ctr_{arm}"}
        )
        columns[f"n_{arm}"] = F.when(F.isnull(f"ctr_{arm}"), 0).otherwise(
            moments.count()
        )
    return with_arm_ctrs(sums).withColumns(columns)


def smoothed_ttest(
    units: DataFrame, experiments: Experiments, alpha: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Run Welch's t-test on smoothed CTR for two populations.

    In ``own``, each sample contains its group's units. In ``pooled``, both samples contain all
    units and differ only in their prior, so that row measures the effect of the priors and must
    not be read as a comparison of the groups.
    """
    sums = (
        with_smoothing_parts(units, alpha)
        .groupBy(*EXPERIMENT_KEYS)
        .agg(
            *sums_per_arm(ACTION_MOMENTS, SMOOTHING_MOMENTS), *SMOOTHING_MOMENTS.sums()
        )
    )
    populations = explode_literals(
        experiments.complete(sums), "population", ["own", "pooled"]
    )
    population_sums = {
        arm_col: F.expr(f"if(population = 'own', {arm_col}, {pooled_col})")
        for arm in ARMS
        for arm_col, pooled_col in zip(
            SMOOTHING_MOMENTS.of(arm).terms(), SMOOTHING_MOMENTS.terms()
        )
    }
    return with_welch_test(smoothed_samples(populations.withColumns(population_sums)))


def linearize(units: DataFrame, experiments: Experiments) -> DataFrame:
    """Add ``linearized_likes``: likes minus those expected at control CTR (Budylin et al. 2018)."""
    return attach_group_ratio(units, experiments).withColumn(
        "linearized_likes", F.expr("likes - control_ctr * views")
    )


def linearized_samples(sums: DataFrame, actions: Moments = ACTION_MOMENTS) -> DataFrame:
    """Add per-arm sample statistics for linearized likes from the ``ACTION_MOMENTS`` sums."""
    columns = {}
    for arm in ARMS:
        columns |= welch_sample_columns(
            arm, actions.of(arm), {"likes": "1", "views": "-ctr_control"}
        )
    return with_arm_ctrs(sums).withColumns(columns)


def linearized_from_sums(
    sums: DataFrame, keys: Sequence[str], actions: Moments = ACTION_MOMENTS
) -> DataFrame:
    """Run the linearized t-test on each row of per-arm ``ACTION_MOMENTS`` sums."""
    results = with_welch_test(linearized_samples(sums, actions))
    return results.select(
        *keys, *SIZES, "ctr_control", "ctr_treatment", "t_stat", "p_value"
    )


def linearized_ttest(
    units: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run Welch's t-test on linearized likes in a single pass over all units."""
    return linearized_from_sums(
        units.groupBy(*by).agg(*sums_per_arm(ACTION_MOMENTS)), by
    )


def lift_from_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the CTR difference and its CI for each row of per-arm ``ACTION_MOMENTS`` sums."""

    def ctr_variance(arm: str) -> Column:
        moments = ACTION_MOMENTS.of(arm)
        residual_variance = moments.variance({"likes": "1", "views": f"-ctr_{arm}"})
        return ratio(
            moments.count() * residual_variance, F.pow(moments.name("views"), 2)
        )

    diff = F.col("diff")
    margin = Z_95 * F.col("std_error")
    return (
        with_arm_ctrs(sums)
        .withColumn("diff", F.expr("ctr_treatment - ctr_control"))
        .select(
            *keys,
            "ctr_control",
            "ctr_treatment",
            diff,
            ratio(diff, "ctr_control").alias("lift"),
            F.sqrt(ctr_variance("control") + ctr_variance("treatment")).alias(
                "std_error"
            ),
        )
        .withColumns({"ci_low": diff - margin, "ci_high": diff + margin})
    )


def lift_interval(units: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Estimate the change in global CTR with a 95% CI using the delta method (Deng et al. 2018)."""
    return lift_from_sums(units.groupBy(*by).agg(*sums_per_arm(ACTION_MOMENTS)), by)


def bucket_ratio(units: DataFrame, num_buckets: int = BUCKETS) -> DataFrame:
    """Hash each group's units into buckets and compute each bucket's CTR as a ratio of sums."""
    return (
        units.groupBy(
            *GROUP_ARM_KEYS, hash_bucket("user_id", num_buckets).alias("bucket")
        )
        .agg(F.count("*").alias("users"), *sum_columns("likes", "views"))
        .withColumn("bucket_ctr", ratio("likes", "views"))
    )


def bucket_tests(bucket_ctrs: DataFrame) -> DataFrame:
    """Run the Welch and Mann-Whitney U tests on the unweighted rows of ``bucket_ratio``."""
    # An experiment has only two rows per bucket, so shuffle once and reuse the partitioning.
    ctrs = bucket_ctrs.repartition(*EXPERIMENT_KEYS)
    welch_results = welch_ttest(ctrs, "bucket_ctr").select(
        *EXPERIMENT_KEYS, *SIZES, "t_stat", F.col("p_value").alias("p_welch")
    )
    mann_whitney_results = mann_whitney(ctrs, "bucket_ctr").select(
        *EXPERIMENT_KEYS, "u_stat", F.col("p_value").alias("p_mann_whitney")
    )
    return welch_results.join(mann_whitney_results, "experiment_id")
