"""Segment the audience with k-means on log-transformed activity counts.

Users with identical counts are aggregated into one weighted point. A single k-means run often ends
in a poor local optimum, so several restarts run in parallel, each on all points, and the
lowest-cost model is selected.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.plans.checkpoints import materialize, materialize_counted
from feedgauge.plans.joins import repartition_across_cores

RESTARTS = 8
# A run converges once no centre moves farther than this. Reaching STEP_LIMIT raises an error.
CONVERGENCE_TOLERANCE = 0.005
STEP_LIMIT = 1000

Centres = list[list[float]]


def _run_k_means(
    points: DataFrame, num_segments: int, seed: int
) -> tuple[float, Centres]:
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=STEP_LIMIT,
        weightCol="count",
    )
    model = kmeans.fit(points)
    if model.summary.numIter >= STEP_LIMIT:
        raise RuntimeError(f"k-means did not settle in {STEP_LIMIT} steps")
    return model.summary.trainingCost, sorted(
        centre.tolist() for centre in model.clusterCenters()
    )


def _nearest_centre(count_cols: Sequence[str], centres: Centres) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow(log1p({name}) - {coord!r}D, 2)"
            for name, coord in zip(count_cols, centre)
        )
        for centre in centres
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )


def assign_segments(
    users: DataFrame, count_cols: Sequence[str], num_segments: int, seed: int
) -> DataFrame:
    """Assign each user a ``segment``, numbered roughly in ascending order of the first count."""
    users = materialize(users)
    # Sort the points so that random initialization depends only on the seed.
    frequencies = repartition_across_cores(
        users.groupBy(*count_cols).count(), *count_cols
    ).sortWithinPartitions(*count_cols)
    features = array_to_vector(F.array(*map(F.log1p, count_cols))).alias("features")
    points, num_points = materialize_counted(frequencies.select(features, "count"))
    if min(num_points, num_segments) <= 1:
        return users.withColumn("segment", F.lit(0))
    with ThreadPoolExecutor(RESTARTS) as pool:
        runs = pool.map(
            lambda run: _run_k_means(points, num_segments, seed + run), range(RESTARTS)
        )
        _, centres = min(runs)
    return users.withColumn("segment", _nearest_centre(count_cols, centres))
