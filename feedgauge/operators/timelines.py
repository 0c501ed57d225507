"""Experiment effects over time, computed from one row per unit and ``event_date``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.ratios import ratio
from feedgauge.operators.experiments import ARMS, EXPERIMENT_KEYS, GROUP_KEYS
from feedgauge.operators.moments import daily_increments
from feedgauge.operators.ratio_metrics import (
    ACTION_MOMENTS,
    lift_from_sums,
    lift_interval,
    linearized_from_sums,
)
from feedgauge.operators.significance import ALPHA

_DAY_KEYS = (*EXPERIMENT_KEYS, "event_date")
_UNIT_KEYS = (*GROUP_KEYS, "user_id")


def _running_sums(daily_units: DataFrame) -> DataFrame:
    increments = daily_increments(
        daily_units,
        [ACTION_MOMENTS.of(arm) for arm in ARMS],
        _UNIT_KEYS,
        EXPERIMENT_KEYS,
    )
    cumulative_window = Window.partitionBy(*EXPERIMENT_KEYS).orderBy("event_date")
    sums = {
        name: F.sum(name).over(cumulative_window)
        for name in increments.columns
        if name not in _DAY_KEYS
    }
    return increments.withColumns(sums)


def cumulative_linearized_ttest(daily_units: DataFrame) -> DataFrame:
    """Run the linearized t-test on cumulative data as of the end of each date."""
    return linearized_from_sums(_running_sums(daily_units), _DAY_KEYS)


def sequential_test(daily_units: DataFrame, effect_size: float) -> DataFrame:
    """Compute an always-valid p-value for the CTR difference, safe for continuous monitoring.

    Uses the mixture sequential probability ratio test (mSPRT, Johari et al. 2017), tuned to detect
    differences of about ``effect_size`` fastest. The p-value is null until the test is first defined.
    """
    variance_ratio = ratio(F.lit(effect_size**2), F.pow("std_error", 2))
    z_squared = F.pow(ratio("diff", "std_error"), 2)
    log_likelihood_ratio = (
        z_squared * variance_ratio / (1 + variance_ratio) - F.log1p(variance_ratio)
    ) / 2
    cumulative_window = Window.partitionBy(*EXPERIMENT_KEYS).orderBy("event_date")
    max_log_ratio = F.max(log_likelihood_ratio).over(cumulative_window)
    p_value = F.when(max_log_ratio <= 0, 1.0).otherwise(F.exp(-max_log_ratio))
    return (
        lift_from_sums(_running_sums(daily_units), _DAY_KEYS)
        .select(*_DAY_KEYS, "diff", "std_error", p_value.alias("p_value"))
        .withColumn("may_stop", F.col("p_value") <= ALPHA)
    )


def lift_by_exposure_day(daily_units: DataFrame) -> DataFrame:
    """Compute CTR lift by days since each unit's first exposure, starting at day 0."""
    first_exposure_date = F.min("event_date").over(Window.partitionBy(*_UNIT_KEYS))
    with_exposure_day = daily_units.withColumn(
        "exposure_day", F.datediff("event_date", first_exposure_date)
    )
    return lift_interval(with_exposure_day, [*EXPERIMENT_KEYS, "exposure_day"])
