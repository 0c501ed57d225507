"""Two-sample tests, run for any number of comparisons at once.

The boolean columns ``in_control`` and ``in_treatment`` assign rows to samples. Missing values are
ignored, and undefined tests return nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.distributions import (
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from feedgauge.functions.ratios import ratio
from feedgauge.operators.experiments import ARMS, EXPERIMENT_KEYS, in_arm
from feedgauge.operators.ranking import value_bucket

ALPHA = 0.05
SIZES = ("n_control", "n_treatment")

# Merging partial variances gives constant values a spurious relative stddev of about this size.
_MERGE_TOLERANCE = 1e-14


def with_welch_test(sample_stats: DataFrame) -> DataFrame:
    """Add ``t_stat``, ``dof`` and ``p_value`` to rows with each arm's ``n``, ``mean`` and ``var``.

    t is signed control minus treatment. Requires two values per arm and variance in at least one.
    """
    has_variance = " OR ".join(
        f"var_{arm} > pow({_MERGE_TOLERANCE} * mean_{arm}, 2)" for arm in ARMS
    )
    is_defined = f"n_control > 1 AND n_treatment > 1 AND ({has_variance})"
    se2_columns = {
        f"se2_{arm}": F.expr(f"if({is_defined}, var_{arm} / n_{arm}, NULL)")
        for arm in ARMS
    }
    statistics = {
        "t_stat": F.expr(
            "try_divide(mean_control - mean_treatment, sqrt(se2_control + se2_treatment))"
        ),
        "dof": F.expr(
            "try_divide(pow(se2_control + se2_treatment, 2),"
            " try_divide(pow(se2_control, 2), n_control - 1)"
            " + try_divide(pow(se2_treatment, 2), n_treatment - 1))"
        ),
    }
    return (
        sample_stats.withColumns(se2_columns)
        .withColumns(statistics)
        .withColumn("p_value", student_t_two_sided_p_value("t_stat", "dof"))
        .drop(*se2_columns, "var_control", "var_treatment")
    )


def welch_ttest(
    df: DataFrame, value_col: str, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run a two-sided t-test with unequal variances (Welch 1947) on ``value_col``."""
    agg_funcs = {"n": F.count, "mean": F.avg, "var": F.var_samp}
    agg_exprs = [
        agg_func(F.when(in_arm(arm), F.col(value_col))).alias(f"{name}_{arm}")
        for name, agg_func in agg_funcs.items()
        for arm in ARMS
    ]
    return with_welch_test(df.groupBy(*by).agg(*agg_exprs))


def _merge_blocks(blocks: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge ordered blocks, adding to U each pair of a control and a treatment in a lower block."""
    running_window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_treatments = F.sum("n_treatment").over(running_window) - F.col(
        "n_treatment"
    )
    u_stat = F.col("u_stat") + F.col("n_control").cast("double") * preceding_treatments
    sums = [F.sum(name).alias(name) for name in (*SIZES, "u_stat", "ties", "levels")]
    return blocks.withColumn("u_stat", u_stat).groupBy(*keys).agg(*sums)


def mann_whitney(
    df: DataFrame, value_col: str, by: Sequence[str] = EXPERIMENT_KEYS, times: str = "1"
) -> DataFrame:
    """Run a two-sided U test (Mann and Whitney 1947) with tie and continuity corrections.

    To avoid ranking a whole sample in one task, equal values are counted and U is computed within
    narrow value buckets, which are then merged the same way. ``times`` is a row's frequency weight.
    """
    is_valid = F.isnotnull(value_col) & ~F.isnan(value_col)
    sizes = [
        F.sum(F.when(in_arm(arm) & is_valid, F.expr(times)).otherwise(0))
        for arm in ARMS
    ]
    value_stats = (
        df.groupBy(*by, F.when(is_valid, F.col(value_col)).alias("level"))
        .agg(*[size.alias(name) for size, name in zip(sizes, SIZES)])
        .withColumns(
            {
                "u_stat": F.expr("n_control / 2 * n_treatment"),
                "ties": F.expr(
                    "pow(n_control + n_treatment, 3) - (n_control + n_treatment)"
                ),
                "levels": F.expr("int(n_control + n_treatment > 0)"),
                "value_range": value_bucket(F.col("level")),
            }
        )
    )
    bucket_stats = _merge_blocks(value_stats, [*by, "value_range"], "level")
    u_stddev = "sqrt(pairs / 12 * (n + 1 - ties / n / (n - 1)))"
    return (
        _merge_blocks(bucket_stats, by, "value_range")
        .withColumn("pairs", F.expr("nullif(double(n_control) * n_treatment, 0)"))
        .withColumn("n", F.expr("n_control + n_treatment"))
        .selectExpr(
            *by,
            *SIZES,
            "if(pairs > 0, u_stat, NULL) AS u_stat",
            f"if(levels > 1, try_divide(abs(u_stat - pairs / 2) - 0.5, {u_stddev}), NULL) AS z",
        )
        .withColumn("p_value", normal_two_sided_p_value("z"))
    )


def with_adjusted_p(
    results: DataFrame, family_keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Add ``p_adjusted`` (Benjamini and Hochberg 1995) over each family's non-null p-values."""
    family_window = Window.partitionBy(*family_keys)
    descending_window = family_window.orderBy(F.desc_nulls_last("p_value"))
    num_tests = F.count("p_value").over(family_window)
    rank = num_tests + 1 - F.rank().over(descending_window)
    running_min = F.min("p_adjusted").over(descending_window)
    return results.withColumn(
        "p_adjusted", ratio(F.col("p_value") * num_tests, rank)
    ).withColumn("p_adjusted", F.when(F.isnotnull("p_value"), running_min))


def false_positive_rate(
    results: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS, alpha: float = ALPHA
) -> DataFrame:
    """Compute the share of replicates with p <= ``alpha``; nulls count as not significant."""
    significant_count = F.count_if(F.col("p_value") <= alpha).alias("significant")
    return (
        results.groupBy(*by)
        .agg(F.count("*").alias("replicates"), significant_count)
        .withColumn("false_positive_rate", ratio("significant", "replicates"))
    )
