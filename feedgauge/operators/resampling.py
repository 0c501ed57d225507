"""Subsampling, random reweighting and the Poisson bootstrap.

Users are never cross joined with replicates. Subsampling draws only the positions it needs, and
reweighting draws once for all units with the same like and view counts. Each RNG is seeded with a
hash of its keys, so results for a given seed are reproducible regardless of partitioning.

The NumPy steps are closures, which Spark serializes by value, so executors don't need this package.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import seeded_hash
from feedgauge.functions.ratios import ratio
from feedgauge.operators.experiments import (
    ARMS,
    EXPERIMENT_KEYS,
    GROUP_ARM_KEYS,
    GROUP_KEYS,
    Experiments,
    in_arm,
)
from feedgauge.operators.ranking import top_per_group, with_positions
from feedgauge.operators.significance import SIZES, welch_ttest
from feedgauge.plans.checkpoints import Counted
from feedgauge.plans.joins import broadcast_if_small, repartition_across_cores

SAMPLE_SIZE = 500
AA_REPLICATES = 10_000
BOOTSTRAP_REPLICATES = 2_000

_REPLICATES_PER_STREAM = 100
_WEIGHTS_IN_MEMORY = 2**20


def _filter_non_null_ctr(units: DataFrame) -> DataFrame:
    return units.where(F.isnotnull("ctr"))


def _group_sizes(units: DataFrame) -> DataFrame:
    return units.groupBy(*GROUP_KEYS).agg(F.count("ctr").alias("group_size"))


def sample_exact(
    units: DataFrame, experiments: Experiments, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` units with views from each group, or all of them if there are fewer."""
    order_by = [seeded_hash(seed, "exp_group", "user_id"), F.col("user_id")]
    sampled = top_per_group(
        _filter_non_null_ctr(units), GROUP_KEYS, order_by, size, name="draw"
    )
    return sampled.join(
        experiments.small(_group_sizes(units), len(ARMS)), list(GROUP_KEYS)
    )


def _draw_positions(
    groups: DataFrame, size: int, replicates: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` distinct positions in ``[0, group_size)`` per group and replicate."""
    block_size = _REPLICATES_PER_STREAM

    def sample_positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task in batch.itertuples():
                rng = np.random.default_rng(task.stream % 2**64)
                replicate_ids = range(
                    task.first, min(task.first + block_size, replicates)
                )
                sample_size = min(size, task.group_size)
                positions = [
                    rng.choice(
                        task.group_size, sample_size, replace=False, shuffle=False
                    )
                    for _ in replicate_ids
                ]
                yield pd.DataFrame(
                    {"replicate": replicate_ids, "positions": positions}
                ).assign(experiment_id=task.experiment_id, exp_group=task.exp_group)

    block_starts = F.sequence(F.lit(0), F.lit(replicates - 1), F.lit(block_size))
    tasks = groups.withColumn("first", F.explode(block_starts)).withColumn(
        "stream", seeded_hash(seed, "exp_group", "first")
    )
    sampled = repartition_across_cores(tasks, "stream").mapInPandas(
        sample_positions,
        "replicate int, positions array<long>, experiment_id long, exp_group int",
    )
    return sampled.select(
        *GROUP_KEYS, "replicate", F.explode("positions").alias("position")
    )


def subsample_tests(
    units: Counted, experiments: Experiments, size: int, replicates: int, seed: int
) -> DataFrame:
    """Run Welch's t-test on user CTR per replicate, drawing new subsamples without replacement."""
    valid_units = _filter_non_null_ctr(units.frame).select(
        *GROUP_ARM_KEYS, "user_id", "ctr"
    )
    indexed = with_positions(
        valid_units, GROUP_KEYS, "user_id", len(ARMS) * experiments.count
    )
    # Spark estimates size from the few pre-explode rows and would broadcast millions unless hinted.
    draws = _draw_positions(_group_sizes(valid_units), size, replicates, seed).hint(
        "shuffle_hash"
    )
    ctr_lookup = broadcast_if_small(indexed.drop("user_id"), units.rows)
    samples = draws.join(ctr_lookup, [*GROUP_KEYS, "position"])
    keys = [*EXPERIMENT_KEYS, "replicate"]
    results = experiments.small(welch_ttest(samples, "ctr", keys), replicates)
    all_replicates = experiments.table.select(
        *EXPERIMENT_KEYS,
        F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"),
    )
    return all_replicates.join(results, keys, "left").fillna(0, list(SIZES))


def reweighted_sums(
    cells: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, str],
    weighting: str,
    replicates: int,
) -> DataFrame:
    """Sum ``terms`` per key and replicate, applying a random weight to each unit.

    Each row of ``cells`` represents ``users`` identical units, with ``stream`` as its RNG seed. The
    total weight of m units is Poisson(m) under the ``poisson`` weighting and Binomial(m, 1/2)
    under ``coin``, so one draw per cell has exactly the same distribution as one draw per unit. The
    unweighted sums are also returned, as ``observed_<name>``.
    """
    keys, names = list(keys), list(terms)
    observed_names = [f"observed_{name}" for name in names]
    chunk_size = max(1, _WEIGHTS_IN_MEMORY // replicates)
    draw_weights = {
        "poisson": lambda rng, num_users: rng.poisson(num_users, replicates),
        "coin": lambda rng, num_users: rng.binomial(num_users, 0.5, replicates),
    }[weighting]

    def sum_weighted(chunk: pd.DataFrame) -> np.ndarray:
        weights = [
            draw_weights(np.random.default_rng(seed % 2**64), num_users)
            for seed, num_users in zip(
                chunk["stream"].tolist(), chunk["users"].tolist()
            )
        ]
        return np.array(weights, float).T @ chunk[names].to_numpy()

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group in batch.groupby(keys):
                sums = sum(
                    sum_weighted(group[i : i + chunk_size])
                    for i in range(0, len(group), chunk_size)
                )
                yield pd.DataFrame(sums, columns=names).assign(
                    replicate=np.arange(replicates),
                    **dict(zip(keys, key)),
                    **dict(
                        zip(
                            observed_names,
                            group["users"].to_numpy() @ group[names].to_numpy(),
                        )
                    ),
                )

    cell_terms = cells.selectExpr(
        *keys,
        "stream",
        "users",
        *[f"double({term}) AS {name}" for name, term in terms.items()],
    )
    schema = cells.select(keys).schema.add("replicate", "integer")
    for name in names + observed_names:
        schema.add(name, "double")
    return (
        repartition_across_cores(cell_terms, "stream")
        .mapInPandas(compute_partial_sums, schema)
        .groupBy(*keys, "replicate")
        .agg(*[F.sum(name).alias(name) for name in names + observed_names])
    )


def poisson_bootstrap(cells: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Bootstrap each group's global CTR with Poisson(1) unit weights (Hanley and MacGibbon 2006).

    ``cells`` is the output of ``outcome_cells`` for the units.
    """
    cells = cells.withColumn("stream", seeded_hash(seed, "exp_group", "likes", "views"))
    terms = {"likes": "likes", "views": "views"}
    return reweighted_sums(cells, GROUP_ARM_KEYS, terms, "poisson", replicates).select(
        *GROUP_ARM_KEYS,
        "replicate",
        *[F.col(name).cast("long").alias(f"weighted_{name}") for name in terms],
        ratio("likes", "views").alias("ctr"),
        ratio("observed_likes", "observed_views").alias("observed_ctr"),
    )


def bootstrap_differences(bootstrap: DataFrame) -> DataFrame:
    """Compute treatment minus control CTR per replicate as ``diff``, plus the ``observed_diff``."""

    def arm_difference(column: str):
        control, treatment = (F.max(F.when(in_arm(arm), F.col(column))) for arm in ARMS)
        return treatment - control

    return bootstrap.groupBy(*EXPERIMENT_KEYS, "replicate").agg(
        arm_difference("ctr").alias("diff"),
        arm_difference("observed_ctr").alias("observed_diff"),
    )


def bootstrap_interval(differences: DataFrame) -> DataFrame:
    """Compute the 95% percentile interval of the differences, ignoring null replicates."""
    return (
        differences.groupBy(*EXPERIMENT_KEYS)
        .agg(
            F.max("observed_diff").alias("observed_diff"),
            F.percentile("diff", 0.025).alias("ci_low"),
            F.percentile("diff", 0.975).alias("ci_high"),
            F.avg((F.col("diff") > 0).cast("int")).alias("share_positive"),
        )
        .withColumn("crosses_zero", F.expr("0 BETWEEN ci_low AND ci_high"))
    )


def bootstrap_ttest(bootstrap: DataFrame) -> DataFrame:
    """Run Welch's t-test on the two groups' bootstrap replicates.

    Replicates are treated as observations, so the p-value tends to 0 as more are drawn. This is
    kept for comparison with older analyses; use ``bootstrap_interval`` for decisions.
    """
    return welch_ttest(bootstrap, "ctr")
