"""Experiment effects broken down by slice and by activity metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.labels import DIMENSIONS
from feedgauge.functions.ratios import ratio
from feedgauge.operators.activity import MESSAGE_METRICS, METRICS, message_stats
from feedgauge.operators.experiments import EXPERIMENT_KEYS, GROUP_ARM_KEYS, Experiments
from feedgauge.operators.profiles import with_labels
from feedgauge.operators.significance import SIZES, welch_ttest, with_adjusted_p
from feedgauge.operators.slices import SLICE, by_dimension
from feedgauge.sources.literals import explode_literals


def segment_tests(feed: DataFrame, experiments: Experiments) -> DataFrame:
    """Run Welch's t-test on user CTR per slice, adjusting p-values for the number of slices."""
    units = (
        by_dimension(
            experiments.units(with_labels(feed), DIMENSIONS).repartition("user_id")
        )
        .groupBy(*GROUP_ARM_KEYS, "user_id", *SLICE)
        .agg(ratio(F.sum("likes"), F.sum("views")).alias("ctr"))
    )
    return with_adjusted_p(welch_ttest(units, "ctr", [*EXPERIMENT_KEYS, *SLICE]))


def guardrail_tests(
    feed: DataFrame, messages: DataFrame, experiments: Experiments
) -> DataFrame:
    """Run Welch's t-test on each of the six activity metrics for every experiment."""
    message_metrics = message_stats(experiments.during(messages), by=EXPERIMENT_KEYS)
    values = (
        experiments.units(feed)
        .join(message_metrics, [*EXPERIMENT_KEYS, "user_id"], "left")
        .fillna(0, list(MESSAGE_METRICS))
        .unpivot(list(GROUP_ARM_KEYS), list(METRICS), "metric", "value")
    )
    keys = [*EXPERIMENT_KEYS, "metric"]
    tests = experiments.small(welch_ttest(values, "value", keys), len(METRICS))
    spine = explode_literals(
        experiments.table.select(*EXPERIMENT_KEYS), "metric", METRICS
    )
    return spine.join(tests, keys, "left").fillna(0, list(SIZES))
