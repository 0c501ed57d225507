"""Significance tests and histograms for a CTR comparison, from a single pass over its units.

Units with the same hash bucket, like count and view count are interchangeable in every test.
They are aggregated once into cells, from which all results are computed.
"""

from pyspark.sql import DataFrame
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
    outcome_cells,
)
from feedgauge.operators.histograms import histogram
from feedgauge.operators.moments import Moments
from feedgauge.operators.ratio_metrics import (
    BUCKETS,
    welch_sample_columns,
    sums_per_arm,
)
from feedgauge.operators.resampling import bootstrap_differences
from feedgauge.operators.significance import mann_whitney, with_welch_test
from feedgauge.plans.checkpoints import materialize

_METRIC_KEYS = (*EXPERIMENT_KEYS, "metric")
_VALUE_MOMENTS = Moments(("value",))
_GLOBAL_CTR = "try_divide(sum(likes * users), sum(views * users))"


def bucketed_cells(units: DataFrame) -> DataFrame:
    bucketed = units.withColumn("bucket", hash_bucket("user_id", BUCKETS))
    return materialize(outcome_cells(bucketed, [*GROUP_ARM_KEYS, "bucket"]))


def collapse_buckets(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*GROUP_ARM_KEYS, "likes", "views").agg(*sum_columns("users"))


def ctr_samples(
    cells: DataFrame, bootstrap: DataFrame, experiments: Experiments
) -> DataFrame:
    """Build the test samples as ``metric`` and ``value`` rows, weighted by ``users``."""

    def aggregate_ctr(*keys: str) -> DataFrame:
        return cells.groupBy(*keys).agg(F.expr(f"{_GLOBAL_CTR} AS ctr"))

    def to_unweighted_samples(df: DataFrame, metric: str) -> DataFrame:
        sample_exprs = ["1L AS users", f"'{metric}' AS metric", "ctr AS value"]
        return df.selectExpr(*GROUP_ARM_KEYS, *sample_exprs)

    user_ctr_cols = [
        ratio("likes", "views").alias("ctr"),
        smooth_ctr("likes", "views", "ctr", SMOOTHING_VIEWS).alias("smoothed"),
    ]
    return materialize(
        collapse_buckets(cells)
        .join(
            experiments.small(aggregate_ctr(*GROUP_KEYS), len(ARMS)), list(GROUP_KEYS)
        )
        .select(*GROUP_ARM_KEYS, "users", *user_ctr_cols)
        .unpivot([*GROUP_ARM_KEYS, "users"], None, "metric", "value")
        .union(to_unweighted_samples(aggregate_ctr(*GROUP_ARM_KEYS), "global"))
        .union(
            to_unweighted_samples(aggregate_ctr(*GROUP_ARM_KEYS, "bucket"), "bucket")
        )
        .union(to_unweighted_samples(bootstrap, "bootstrap"))
        .dropna()
    )


def compare_samples(samples: DataFrame) -> DataFrame:
    """Return both arms' CTR and every method's p-value for each experiment."""
    arm_stats = {}
    for arm in ARMS:
        arm_stats |= welch_sample_columns(arm, _VALUE_MOMENTS.of(arm), {"value": "1"})
    sums = samples.groupBy(*_METRIC_KEYS).agg(
        *sums_per_arm(_VALUE_MOMENTS, times="users")
    )
    rank_tests = mann_whitney(
        samples.filter("metric IN ('ctr', 'bucket')"), "value", _METRIC_KEYS, "users"
    )
    tests = with_welch_test(sums.withColumns(arm_stats)).unionByName(
        rank_tests.selectExpr(*_METRIC_KEYS, "p_value AS p_ranks"),
        allowMissingColumns=True,
    )
    output_cols = {
        "ctr_control": ("global", "mean_control"),
        "ctr_treatment": ("global", "mean_treatment"),
        "p_welch": ("ctr", "p_value"),
        "p_mann_whitney": ("ctr", "p_ranks"),
        "p_smoothed": ("smoothed", "p_value"),
        "p_bucket_welch": ("bucket", "p_value"),
        "p_bucket_mann_whitney": ("bucket", "p_ranks"),
        "p_bootstrap": ("bootstrap", "p_value"),
    }
    return tests.groupBy(*EXPERIMENT_KEYS).agg(
        *[
            F.expr(f"max(if(metric = '{metric}', {column}, NULL)) AS {name}")
            for name, (metric, column) in output_cols.items()
        ]
    )


def comparison_histograms(
    samples: DataFrame, bootstrap: DataFrame, experiments: Experiments
) -> DataFrame:
    """Build histograms of per-group raw, smoothed and bootstrap CTR, and bootstrap differences."""
    differences = bootstrap_differences(bootstrap).selectExpr(
        *EXPERIMENT_KEYS, "1L AS users", "'bootstrap_diff' AS metric", "diff AS value"
    )
    chart_samples = samples.filter("metric IN ('ctr', 'smoothed', 'bootstrap')")
    values = chart_samples.unionByName(differences, allowMissingColumns=True)
    return histogram(
        values,
        "value",
        _METRIC_KEYS,
        4 * experiments.count,
        ["exp_group"],
        times="users",
    )
