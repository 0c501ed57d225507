"""Jobs that analyze all experiments in the ``experiments`` table in a single run.

A unit is a user in an experiment's control or treatment group, with likes and views aggregated
over the experiment's date range. A unit's CTR is likes / views, or null if it has no views. Tests
are two-sided, and the t-statistic has the sign of control minus treatment. ``only`` restricts a
job to the given experiment IDs and limits the scan to their dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.ratios import SMOOTHING_VIEWS
from feedgauge.operators import (
    breakdowns,
    histograms,
    ratio_metrics,
    significance,
    timelines,
    validity,
    variance_reduction,
)
from feedgauge.operators.experiments import GROUP_KEYS, Experiments
from feedgauge.operators.significance import SIZES
from feedgauge.plans.sizing import materialize_with_bounded_tasks
from feedgauge.sources.tables import read_events, read_feed, scan_table

ExperimentIds = Sequence[int] | None

_UNIT_COLUMNS = (*GROUP_KEYS, "user_id", "likes", "views")


def _load_experiments(
    spark: SparkSession, source: str, only: ExperimentIds
) -> Experiments:
    table = scan_table(spark, source, "experiments")
    return Experiments.from_table(
        table.filter(table.experiment_id.isin(*only)) if only else table
    )


def _load_units(
    spark: SparkSession, source: str, only: ExperimentIds
) -> tuple[DataFrame, Experiments]:
    experiments = _load_experiments(spark, source, only)
    return experiments.units(read_feed(spark, source)), experiments


def _load_daily_units(
    spark: SparkSession, source: str, only: ExperimentIds
) -> DataFrame:
    return _load_experiments(spark, source, only).units(
        read_feed(spark, source), by=["event_date"]
    )


def user_ctr(spark: SparkSession, source: str, only: ExperimentIds = None) -> DataFrame:
    """Compute likes, views and CTR per experiment, group and user, the input to every test."""
    units, _ = _load_units(spark, source, only)
    return units.select(*_UNIT_COLUMNS, "ctr")


def group_summary(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Summarize each arm's size, totals, global CTR and mean user CTR (the two CTRs differ)."""
    return ratio_metrics.arm_summary(*_load_units(spark, source, only))


def ctr_histogram(
    spark: SparkSession,
    source: str,
    bins: int = histograms.BINS,
    only: ExperimentIds = None,
) -> DataFrame:
    """Build raw and smoothed user CTR histograms on shared bins to reveal heterogeneous effects."""
    return histograms.ctr_histogram(*_load_units(spark, source, only), bins)


def approx_ctr_quantiles(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Compute approximate quantiles of user CTR and views per group to compare distributions."""
    units, _ = _load_units(spark, source, only)
    return histograms.approximate_quantiles(units, ["ctr", "views"])


def welch_ttest(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Run Welch's t-test on user CTR and return each p-value with its underlying statistics."""
    units, experiments = _load_units(spark, source, only)
    return experiments.complete(significance.welch_ttest(units, "ctr"), zero=SIZES)


def mann_whitney(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR.

    It can detect a change in the distribution's shape even when the mean is unchanged.
    """
    units, experiments = _load_units(spark, source, only)
    return experiments.complete(significance.mann_whitney(units, "ctr"), zero=SIZES)


def smoothed_ctr(
    spark: SparkSession,
    source: str,
    alpha: float = SMOOTHING_VIEWS,
    only: ExperimentIds = None,
) -> DataFrame:
    """Shrink each user's CTR toward the group CTR to reduce noise from users with few views."""
    smoothed = ratio_metrics.smoothed_ratio(*_load_units(spark, source, only), alpha)
    return smoothed.select(*_UNIT_COLUMNS, "group_ctr", "smoothed_ctr")


def smoothed_ttest(
    spark: SparkSession,
    source: str,
    alpha: float = SMOOTHING_VIEWS,
    only: ExperimentIds = None,
) -> DataFrame:
    """Run t-tests on smoothed CTR, using each group's own users and both groups' users pooled."""
    tests = ratio_metrics.smoothed_ttest(*_load_units(spark, source, only), alpha)
    return tests.select("experiment_id", "population", *SIZES, "t_stat", "p_value")


def linearized_likes(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Compute ``likes - control_ctr * views`` per user, a metric suitable for a standard t-test."""
    linearized = ratio_metrics.linearize(*_load_units(spark, source, only))
    return linearized.select(*_UNIT_COLUMNS, "control_ctr", "linearized_likes")


def linearized_ttest(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Run a t-test on linearized likes to compare global CTR without resampling."""
    units, experiments = _load_units(spark, source, only)
    return experiments.complete(ratio_metrics.linearized_ttest(units), zero=SIZES)


def bucket_ctr(
    spark: SparkSession,
    source: str,
    buckets: int = ratio_metrics.BUCKETS,
    only: ExperimentIds = None,
) -> DataFrame:
    """Hash each group's users into buckets and compute the global CTR per bucket."""
    units, _ = _load_units(spark, source, only)
    return ratio_metrics.bucket_ratio(units, buckets).drop("in_control", "in_treatment")


def bucket_tests(
    spark: SparkSession,
    source: str,
    buckets: int = ratio_metrics.BUCKETS,
    only: ExperimentIds = None,
) -> DataFrame:
    """Run a t-test and a Mann-Whitney U test on bucket CTRs."""
    units, experiments = _load_units(spark, source, only)
    tests = ratio_metrics.bucket_tests(ratio_metrics.bucket_ratio(units, buckets))
    return experiments.complete(tests, zero=SIZES)


def ctr_lift_interval(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Estimate global CTR lift with a 95% confidence interval, without the cost of resampling."""
    units, experiments = _load_units(spark, source, only)
    return experiments.complete(ratio_metrics.lift_interval(units))


def ab_cumulative_by_day(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Run each experiment's linearized t-test on cumulative data as of the end of each day."""
    return timelines.cumulative_linearized_ttest(_load_daily_units(spark, source, only))


def sequential_test(
    spark: SparkSession,
    source: str,
    effect_size: float = 0.02,
    only: ExperimentIds = None,
) -> DataFrame:
    """Test the CTR difference daily, allowing early stopping without inflating false positives."""
    return timelines.sequential_test(
        _load_daily_units(spark, source, only), effect_size
    )


def novelty_effect(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Compute CTR lift by days since a user's first exposure to check whether the effect decays."""
    return timelines.lift_by_exposure_day(_load_daily_units(spark, source, only))


def capped_ctr_test(
    spark: SparkSession, source: str, quantile: float = 0.99, only: ExperimentIds = None
) -> DataFrame:
    """Run the linearized t-test, capping the most active users' weight so bots cannot dominate."""
    units, experiments = _load_units(spark, source, only)
    tests = variance_reduction.capped_ttest(units, experiments, quantile)
    return experiments.complete(tests, zero=["capped_users", *SIZES])


def preperiod_adjusted_test(
    spark: SparkSession, source: str, days: int = 7, only: ExperimentIds = None
) -> DataFrame:
    """Run the linearized t-test, using each user's pre-experiment activity to reduce variance."""
    experiments = _load_experiments(spark, source, only)
    units = variance_reduction.units_with_history(
        read_feed(spark, source), experiments, days
    )
    return experiments.complete(variance_reduction.preperiod_adjusted_ttest(units))


def guardrail_scorecard(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Run t-tests on all six activity metrics to detect side effects on feed and message volume."""
    experiments = _load_experiments(spark, source, only)
    return breakdowns.guardrail_tests(*read_events(spark, source), experiments).drop(
        "dof"
    )


def sample_ratio_check(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Check for sample ratio mismatch against an even split; run before relying on other tests."""
    return validity.sample_ratio_check(*_load_units(spark, source, only))


def group_balance(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Check that both groups have the same distribution of gender, age band and OS."""
    feed = read_feed(spark, source)
    return materialize_with_bounded_tasks(
        validity.group_balance(feed, _load_experiments(spark, source, only)), feed
    )


def crossover_users(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Find users assigned to both groups of the same experiment."""
    return validity.crossover_users(
        read_feed(spark, source), _load_experiments(spark, source, only)
    )


def message_spillover(
    spark: SparkSession, source: str, only: ExperimentIds = None
) -> DataFrame:
    """Measure messaging between each experiment's groups, which can dilute the measured effect."""
    experiments = _load_experiments(spark, source, only)
    return validity.message_spillover(*read_events(spark, source), experiments)
