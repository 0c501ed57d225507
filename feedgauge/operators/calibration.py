"""False-positive rate and power of each CTR test, estimated from random splits of real users."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import seeded_hash
from feedgauge.functions.ratios import ratio
from feedgauge.operators.experiments import (
    ARMS,
    EXPERIMENT_KEYS,
    Experiments,
    outcome_cells,
)
from feedgauge.operators.moments import Moments
from feedgauge.operators.ratio_metrics import (
    SCALED_ACTION_MOMENTS,
    SMOOTHING_MOMENTS,
    linearized_samples,
    welch_sample_columns,
    smoothed_samples,
    with_smoothing_parts,
)
from feedgauge.operators.resampling import reweighted_sums
from feedgauge.operators.significance import ALPHA, with_welch_test
from feedgauge.plans.checkpoints import materialize
from feedgauge.sources.literals import explode_literals

RESPLITS = 1_000


def _raw_ctr_moments(arm: str) -> Moments:
    """Return raw CTR moments with a separate count, since CTR is undefined without views."""
    return Moments(("ctr",), f"{arm}_rated")


def _resplit_sums(units: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Randomly split the units and compute each arm's moments per replicate.

    The treatment sums are the observed totals minus the control sums.
    """
    cells = with_smoothing_parts(outcome_cells(units, EXPERIMENT_KEYS)).withColumns(
        {
            "stream": seeded_hash(seed, "likes", "views"),
            "in_control": F.lit(True),
            "in_control_rated": F.col("views") > 0,
            "ctr": F.coalesce(ratio("likes", "views"), F.lit(0.0)),
        }
    )
    control_terms, treatment_terms = (
        SCALED_ACTION_MOMENTS.of(arm).terms()
        | SMOOTHING_MOMENTS.of(arm).terms()
        | _raw_ctr_moments(arm).terms()
        for arm in ARMS
    )
    treatment_sums = {
        treatment: F.expr(f"observed_{control} - {control}")
        for control, treatment in zip(control_terms, treatment_terms)
    }
    return reweighted_sums(
        cells, EXPERIMENT_KEYS, control_terms, "coin", replicates
    ).withColumns(treatment_sums)


def _with_simulated_lifts(sums: DataFrame, lifts: Sequence[float]) -> DataFrame:
    """Repeat the sums for each ``lift``, scaling the treatment's likes by ``1 + lift``."""
    factor = 1 + F.col("lift")
    return explode_literals(sums, "lift", lifts).withColumns(
        SCALED_ACTION_MOMENTS.of("treatment").scaled("likes", factor)
        | SMOOTHING_MOMENTS.of("treatment").scaled("own_part", factor)
        | _raw_ctr_moments("treatment").scaled("ctr", factor)
    )


def _raw_samples(sums: DataFrame) -> DataFrame:
    control, treatment = (
        welch_sample_columns(arm, _raw_ctr_moments(arm), {"ctr": "1"}) for arm in ARMS
    )
    return sums.withColumns(control | treatment)


# Method -> (function deriving sample statistics from the sums, moments holding the unit count).
_METHODS = {
    "raw": (_raw_samples, _raw_ctr_moments("control")),
    "smoothed": (smoothed_samples, SCALED_ACTION_MOMENTS.of("control")),
    "linearized": (
        partial(linearized_samples, actions=SCALED_ACTION_MOMENTS),
        SCALED_ACTION_MOMENTS.of("control"),
    ),
}


def rejection_rates(
    units: DataFrame,
    experiments: Experiments,
    replicates: int,
    seed: int,
    lifts: Sequence[float],
) -> DataFrame:
    """Compute the ``share`` of random splits with a significant result, per method and lift.

    This is the method's false-positive rate at a lift of 0, and its power otherwise.
    """
    lifts = sorted(set(map(float, lifts)))
    sums = _with_simulated_lifts(
        materialize(_resplit_sums(units, replicates, seed)), lifts
    )
    keys = [*EXPERIMENT_KEYS, "method", "lift"]
    stat_cols = [f"{stat}_{arm}" for stat in ("n", "mean", "var") for arm in ARMS]
    samples = (
        compute_stats(sums.withColumn("method", F.lit(method))).selectExpr(
            *keys, *stat_cols, f"bigint(observed_{count_moments.name()}) AS users"
        )
        for method, (compute_stats, count_moments) in _METHODS.items()
    )
    counts = (
        with_welch_test(reduce(DataFrame.unionByName, samples))
        .groupBy(keys)
        .agg(
            F.max("users").alias("users"),
            F.expr(f"count_if(p_value <= {ALPHA}) AS significant"),
        )
    )
    spine = explode_literals(
        explode_literals(experiments.table, "method", list(_METHODS)), "lift", lifts
    )
    return (
        spine.select(keys)
        .join(experiments.small(counts, len(_METHODS) * len(lifts)), keys, "left")
        .fillna(0)
        .withColumn("share", F.col("significant") / replicates)
    )
