"""A/A and A/B analyses of traffic groups over a given date range.

Groups are passed as (control, treatment). All random sampling is determined by ``seed`` alone.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.defaults import (
    AA_END,
    AA_GROUPS,
    AA_START,
    AB_END,
    AB_GROUPS,
    AB_PAIRS,
    AB_START,
    PLANNING_START,
    SEED,
    TRAFFIC_GROUPS,
)
from feedgauge.operators import (
    comparison,
    histograms,
    ratio_metrics,
    resampling,
    significance,
    validity,
)
from feedgauge.operators.breakdowns import segment_tests
from feedgauge.operators.calibration import RESPLITS, rejection_rates
from feedgauge.operators.experiments import (
    ARMS,
    EXPERIMENT_KEYS,
    Experiments,
    in_arm,
    outcome_cells,
)
from feedgauge.operators.resampling import (
    AA_REPLICATES,
    BOOTSTRAP_REPLICATES,
    SAMPLE_SIZE,
)
from feedgauge.operators.significance import SIZES
from feedgauge.operators.slices import SLICE
from feedgauge.plans.checkpoints import materialize, materialize_counted
from feedgauge.sources.delivery import deliver
from feedgauge.sources.tables import read_feed

GroupPair = tuple[int, int]

# An A/A test has no control group, so its output labels the two groups a and b.
_ARM_LETTERS = dict(zip(ARMS, "ab"))


def _load_units(
    spark: SparkSession, source: str, start: date, end: date, pairs: Sequence[GroupPair]
) -> tuple[DataFrame, Experiments]:
    experiments = Experiments.comparing(spark, start, end, pairs)
    return experiments.units(read_feed(spark, source)), experiments


def _format_report_id(start: date, end: date, groups: GroupPair) -> str:
    return f"{start}_to_{end}_groups_{groups[0]}_{groups[1]}"


def _join_results(experiments: Experiments, *results: DataFrame) -> DataFrame:
    """Left-join all results into one row per group pair."""
    joined = experiments.table.select(
        *EXPERIMENT_KEYS, "control_group", "treatment_group"
    )
    for result in results:
        joined = joined.join(experiments.small(result), "experiment_id", "left")
    return joined.drop("experiment_id")


def _select_result_columns(result: DataFrame, **columns: str) -> DataFrame:
    return result.select(
        *EXPERIMENT_KEYS, *[F.col(old).alias(new) for new, old in columns.items()]
    )


def sample_exact(
    spark: SparkSession,
    source: str,
    start: date = AA_START,
    end: date = AA_END,
    groups: GroupPair = AA_GROUPS,
    seed: int = SEED,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Sample exactly ``size`` users with views from each group, without replacement."""
    sample = resampling.sample_exact(
        *_load_units(spark, source, start, end, [groups]), size, seed
    )
    return sample.select(
        "exp_group", "draw", "group_size", "user_id", "likes", "views", "ctr"
    )


def aa_pvalues(
    spark: SparkSession,
    source: str,
    start: date = AA_START,
    end: date = AA_END,
    groups: GroupPair = AA_GROUPS,
    seed: int = SEED,
    size: int = SAMPLE_SIZE,
    replicates: int = AA_REPLICATES,
) -> DataFrame:
    """Run t-tests on user CTR over repeated subsamples of two A/A groups."""
    units, experiments = _load_units(spark, source, start, end, [groups])
    counted = materialize_counted(units.drop("likes", "views"))
    tests = resampling.subsample_tests(counted, experiments, size, replicates, seed)
    column_mapping = {
        f"{statistic}_{arm}": f"{statistic}_{letter}"
        for statistic in ("n", "mean")
        for arm, letter in _ARM_LETTERS.items()
    }
    return tests.drop("experiment_id").withColumnsRenamed(column_mapping)


def aa_pvalue_histogram(
    spark: SparkSession,
    source: str,
    start: date = AA_START,
    end: date = AA_END,
    groups: GroupPair = AA_GROUPS,
    seed: int = SEED,
) -> DataFrame:
    """Build a 20-bin histogram of A/A p-values, which is uniform for large, well-split groups."""
    return histograms.pvalue_histogram(
        aa_pvalues(spark, source, start, end, groups, seed)
    )


def aa_report(
    spark: SparkSession,
    source: str,
    start: date = AA_START,
    end: date = AA_END,
    groups: GroupPair = AA_GROUPS,
    seed: int = SEED,
    size: int = SAMPLE_SIZE,
    replicates: int = AA_REPLICATES,
    output: str | None = None,
) -> DataFrame:
    """Validate the traffic split: report group sizes, subsample false-positive rate and pass/fail.

    Writes histograms of both groups' CTR and of the p-values to ``output``.
    """
    units, experiments = _load_units(spark, source, start, end, [groups])
    units, _ = counted = materialize_counted(units.drop("likes", "views"))
    tests = materialize(
        resampling.subsample_tests(counted, experiments, size, replicates, seed)
    )
    report_id = _format_report_id(start, end, groups)
    ctr_hist = histograms.histogram(
        units, "ctr", EXPERIMENT_KEYS, experiments.count, ["exp_group"]
    )
    deliver(
        ctr_hist.drop("experiment_id"),
        output,
        "aa_ctr_histogram",
        report_id,
        ("exp_group", "bin"),
    )
    deliver(
        histograms.pvalue_histogram(tests),
        output,
        "aa_pvalue_histogram",
        report_id,
        ("bin",),
    )
    group_sizes = units.groupBy(*EXPERIMENT_KEYS).agg(
        *[
            F.count(F.when(in_arm(arm), F.col(column))).alias(f"{prefix}_{letter}")
            for prefix, column in (("users", "user_id"), ("rated", "ctr"))
            for arm, letter in _ARM_LETTERS.items()
        ]
    )
    return (
        _join_results(experiments, group_sizes, significance.false_positive_rate(tests))
        .drop("control_group", "treatment_group")
        .fillna(0)
        .withColumn("split_ok", F.col("false_positive_rate") <= significance.ALPHA)
    )


def aa_method_calibration(
    spark: SparkSession,
    source: str,
    start: date = AA_START,
    end: date = AA_END,
    groups: GroupPair = AA_GROUPS,
    seed: int = SEED,
    replicates: int = RESPLITS,
) -> DataFrame:
    """Estimate each test's false-positive rate (nominally 5%) over random A/A re-splits."""
    units, experiments = _load_units(spark, source, start, end, [groups])
    rates = rejection_rates(units, experiments, replicates, seed, lifts=[0])
    return rates.selectExpr(
        "method", "users", "significant", "share AS false_positive_rate"
    )


def aa_method_power(
    spark: SparkSession,
    source: str,
    start: date = AA_START,
    end: date = AA_END,
    groups: GroupPair = AA_GROUPS,
    seed: int = SEED,
    replicates: int = RESPLITS,
    lifts: Sequence[float] = (0.01, 0.02, 0.05, 0.1, 0.2),
) -> DataFrame:
    """Estimate each test's power by injecting known lifts into one arm of random re-splits.

    Compare with ``aa_method_calibration``: a high false-positive rate also inflates apparent power.
    """
    units, experiments = _load_units(spark, source, start, end, [groups])
    rates = rejection_rates(units, experiments, replicates, seed, lifts)
    return rates.selectExpr("method", "lift", "users", "significant", "share AS power")


def poisson_bootstrap(
    spark: SparkSession,
    source: str,
    start: date = AB_START,
    end: date = AB_END,
    groups: GroupPair = AB_GROUPS,
    seed: int = SEED,
    replicates: int = BOOTSTRAP_REPLICATES,
) -> DataFrame:
    """Generate bootstrap replicates to estimate the distribution of each group's global CTR."""
    units, _ = _load_units(spark, source, start, end, [groups])
    bootstrap = resampling.poisson_bootstrap(outcome_cells(units), replicates, seed)
    return bootstrap.drop("experiment_id", "in_control", "in_treatment")


def bootstrap_difference(
    spark: SparkSession,
    source: str,
    start: date = AB_START,
    end: date = AB_END,
    pairs: Sequence[GroupPair] = AB_PAIRS,
    seed: int = SEED,
    replicates: int = BOOTSTRAP_REPLICATES,
) -> DataFrame:
    """Return the bootstrap interval for treatment minus control CTR and whether it crosses zero."""
    units, experiments = _load_units(spark, source, start, end, pairs)
    bootstrap = resampling.poisson_bootstrap(outcome_cells(units), replicates, seed)
    differences = resampling.bootstrap_differences(bootstrap)
    return _join_results(experiments, resampling.bootstrap_interval(differences))


def ab_report(
    spark: SparkSession,
    source: str,
    start: date = AB_START,
    end: date = AB_END,
    groups: GroupPair = AB_GROUPS,
    seed: int = SEED,
    replicates: int = BOOTSTRAP_REPLICATES,
    output: str | None = None,
) -> DataFrame:
    """Compare two groups' CTR by t-test, rank test, smoothing, bootstrap and two bucket tests.

    Writes histograms of raw, smoothed and bootstrap CTR and of the bootstrap differences to
    ``output``. ``p_bootstrap`` decreases as the number of replicates grows, so do not base
    decisions on it; use ``bootstrap_difference`` instead.
    """
    units, experiments = _load_units(spark, source, start, end, [groups])
    cells = comparison.bucketed_cells(units)
    bootstrap = materialize(
        resampling.poisson_bootstrap(
            comparison.collapse_buckets(cells), replicates, seed
        )
    )
    samples = comparison.ctr_samples(cells, bootstrap, experiments)
    hists = comparison.comparison_histograms(samples, bootstrap, experiments).drop(
        "experiment_id"
    )
    report_id = _format_report_id(start, end, groups)
    deliver(hists, output, "ab_histograms", report_id, ("metric", "exp_group", "bin"))
    differences = resampling.bootstrap_differences(bootstrap).groupBy(*EXPERIMENT_KEYS)
    return _join_results(
        experiments,
        comparison.compare_samples(samples),
        differences.agg(F.avg("diff").alias("bootstrap_diff")),
    ).drop("control_group", "treatment_group")


def linearization_report(
    spark: SparkSession,
    source: str,
    start: date = AB_START,
    end: date = AB_END,
    pairs: Sequence[GroupPair] = AB_PAIRS,
) -> DataFrame:
    """Compare raw and linearized t-tests to check whether linearization improves sensitivity."""
    units, experiments = _load_units(spark, source, start, end, pairs)
    linearized = ratio_metrics.linearized_ttest(units).withColumnsRenamed(
        {
            "ctr_control": "control_ctr",
            "t_stat": "t_linearized",
            "p_value": "p_linearized",
        }
    )
    raw = _select_result_columns(
        significance.welch_ttest(units, "ctr"), t_raw="t_stat", p_raw="p_value"
    )
    stat_columns = ["control_ctr", "t_raw", "p_raw", "t_linearized", "p_linearized"]
    report = _join_results(experiments, linearized, raw).fillna(0, list(SIZES))
    return report.select("control_group", "treatment_group", *SIZES, *stat_columns)


def ab_segment_tests(
    spark: SparkSession,
    source: str,
    start: date = AB_START,
    end: date = AB_END,
    groups: GroupPair = AB_GROUPS,
) -> DataFrame:
    """Test the effect within each gender, age band and OS, with a multiple-testing correction."""
    experiments = Experiments.comparing(spark, start, end, [groups])
    tests = segment_tests(read_feed(spark, source), experiments)
    return tests.select(*SLICE, *SIZES, "t_stat", "p_value", "p_adjusted")


def experiment_sample_size(
    spark: SparkSession,
    source: str,
    start: date = PLANNING_START,
    max_days: int = 14,
    groups: Sequence[int] = TRAFFIC_GROUPS,
    relative_effect: float = 0.05,
) -> DataFrame:
    """Estimate the sample size per group needed to detect a relative CTR change, by test duration.

    Assumes a two-sided test at 5% significance and 80% power, with traffic similar to that
    observed from ``start`` onward.
    """
    feed = read_feed(spark, source)
    return validity.required_sample_sizes(
        feed, groups, start, max_days, relative_effect
    )
