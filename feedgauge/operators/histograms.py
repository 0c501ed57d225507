"""Histograms and quantiles that summarize a metric's distribution for charting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.experiments import EXPERIMENT_KEYS, GROUP_KEYS, Experiments
from feedgauge.operators.ratio_metrics import smoothed_ratio
from feedgauge.plans.joins import broadcast_if_small
from feedgauge.sources.literals import create_range_frame

BINS = 50
P_VALUE_BINS = 20
PERCENTILES = (10, 25, 50, 75, 90, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _with_bin_edges(counts: DataFrame, bins: int) -> DataFrame:
    return counts.withColumns(
        {
            "bin_low": F.expr(f"low + (bin - 1) * (high - low) / {bins}"),
            "bin_high": F.expr(f"low + bin * (high - low) / {bins}"),
        }
    )


def _with_bin(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    bin_offset = (
        f"coalesce(floor(try_divide({bins} * (`{value_col}` - low), high - low)), 0)"
    )
    binned = df.withColumn("bin", F.expr(f"int(least({bins}, 1 + {bin_offset}))"))
    return binned.filter(F.isnotnull(value_col))


def histogram(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    max_groups: int,
    series: Sequence[str] = (),
    bins: int = BINS,
    times: str = "1",
) -> DataFrame:
    """Count values in equal-width bins numbered from 1, omitting empty bins.

    Bins span the minimum to maximum value of each ``by`` group (at most ``max_groups`` groups) and
    are shared across its ``series``. The last bin includes its upper edge. ``times`` is a SQL
    expression for each row's frequency weight.
    """
    bounds = df.groupBy(*by).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )
    binned = _with_bin(
        df.join(broadcast_if_small(bounds, max_groups), list(by)), value_col, bins
    )
    weighted_count = F.expr(f"sum({times}) AS count")
    counts = binned.groupBy(*by, *series, "low", "high", "bin").agg(weighted_count)
    return _with_bin_edges(counts, bins).select(
        *by, *series, "bin", "bin_low", "bin_high", "count"
    )


def _ctr_values(units: DataFrame, experiments: Experiments) -> DataFrame:
    """Unpivot each unit's ``ctr`` and ``smoothed`` CTR into ``metric`` and ``value`` rows."""
    return smoothed_ratio(units, experiments).unpivot(
        list(GROUP_KEYS),
        ["ctr", F.col("smoothed_ctr").alias("smoothed")],
        "metric",
        "value",
    )


def ctr_histogram(
    units: DataFrame, experiments: Experiments, bins: int = BINS
) -> DataFrame:
    """Build raw and smoothed user CTR histograms, sharing bins across an experiment's groups."""
    values = _ctr_values(units, experiments)
    keys = [*EXPERIMENT_KEYS, "metric"]
    counts = histogram(
        values, "value", keys, 2 * experiments.count, ["exp_group"], bins
    )
    return counts.withColumnRenamed("count", "users")


def pvalue_histogram(tests: DataFrame, bins: int = P_VALUE_BINS) -> DataFrame:
    """Count p-values in equal-width bins from 0 to 1, including empty bins."""
    unit_range = {"low": F.lit(0.0), "high": F.lit(1.0)}
    binned = _with_bin(tests.withColumns(unit_range), "p_value", bins).select(
        "bin", "p_value"
    )
    counts = (
        binned.unionByName(
            create_range_frame(tests.sparkSession, "bin", 1, bins),
            allowMissingColumns=True,
        )
        .groupBy("bin")
        .agg(F.count("p_value").alias("replicates"))
    )
    counts_with_edges = _with_bin_edges(counts.withColumns(unit_range), bins)
    return counts_with_edges.select("bin", "bin_low", "bin_high", "replicates")


def approximate_quantiles(
    units: DataFrame, metrics: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles per group and metric using bounded-size sketches."""
    columns = [F.col(name).cast("double").alias(name) for name in metrics]
    values = units.unpivot(list(GROUP_KEYS), columns, "metric", "value").filter(
        F.isnotnull("value")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = values.groupBy(*GROUP_KEYS, "metric").agg(
        F.count("*").alias("users"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)), "quantiles")
    return summaries.select("*", F.inline(pairs).alias("percentile", "value")).select(
        *GROUP_KEYS, "metric", "percentile", "users", "value"
    )
