"""Find near-duplicate embeddings with an epsilon grid order join (Boehm et al. 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
including after projection onto the leading principal axes. Vectors are sorted by their cell in a
grid of that width, and the sorted sequence is recursively self-joined: interval pairs whose
bounding boxes are more than epsilon apart are pruned, and the rest are split. Spark runs the
recursion level by level down to block pairs, and each task continues down to small matrix products.

The join has no false negatives. Pruning efficiency depends on the variance explained by the leading
axes; for vectors spread uniformly over many dimensions, nearly all block pairs must be compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.arrays import to_list_array
from feedgauge.llm.frames import (
    with_join_hint,
    with_global_position,
    get_partition_count,
)
from feedgauge.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    group_exact_duplicates,
    assign_components,
)
from feedgauge.llm.vectors import (
    BLOCK_VALUES,
    deduplicate_embeddings,
    to_matrix,
    get_max_dimension,
)
from feedgauge.plans.checkpoints import Counted, materialize, materialize_counted

THRESHOLD = 0.95
PCA_AXES = 12

# PCA uses at most this many input dimensions, which bounds the size of the covariance matrix.
_MAX_COMPONENTS = 1024
_FAN_OUT = 16
_LEAF_ROWS = 384
# Added to epsilon so that rounding error never prunes a pair at the threshold.
_TOLERANCE = 1e-7


def _cosine_to_epsilon(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold) + _TOLERANCE


def _scale_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    matrix = to_matrix(vectors, width).astype(np.float64, copy=False)
    matrix = np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalize_and_truncate(vectors: pa.Array, width: int) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors, width)
    return matrix[:, :_MAX_COMPONENTS] / norms[:, None]


def _compute_principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the leading eigenvectors of the unit vectors' covariance matrix, as columns."""
    matrix_size = min(width, _MAX_COMPONENTS) + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((matrix_size, matrix_size))
        for batch in batches:
            augmented = np.insert(
                _normalize_and_truncate(batch["vector"], width), 0, 1.0, axis=1
            )
            sums += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": flat_indices, "moment": sums.flat[flat_indices]})

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    flat_indices, totals = (
        partial_moments.groupBy("cell").sum("moment").toArrow().columns
    )
    sums = np.zeros((matrix_size, matrix_size))
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter, UPLO="U")[1][:, ::-1][:, :PCA_AXES]


def _sort_by_grid_cell(
    vectors: DataFrame, axes: np.ndarray, width: int, epsilon: float
) -> Counted:
    def project(batch: pa.Array) -> pa.Array:
        points = _normalize_and_truncate(batch, width) @ axes
        return to_list_array(points.ravel(), np.full(len(points), axes.shape[1]))

    projected_df = vectors.withColumn(
        "point", F.arrow_udf(project, "array<double>")("vector")
    )
    cell = F.transform("point", lambda x: F.floor(x / epsilon).cast("int"))
    return with_global_position(
        projected_df.withColumn("cell", cell), "cell", F.col("point")[0], "id"
    )


def _merge_bounding_boxes(boxes: DataFrame, interval: Column, axes: int) -> DataFrame:
    return materialize(
        boxes.groupBy(interval.alias("part")).agg(
            F.array(*[F.min(F.col("low")[axis]) for axis in range(axes)]).alias("low"),
            F.array(*[F.max(F.col("high")[axis]) for axis in range(axes)]).alias(
                "high"
            ),
        )
    )


def _near_blocks(blocked: DataFrame, blocks: int, axes: int, epsilon: float) -> Counted:
    """Return candidate block pairs ``a <= b`` whose bounding boxes are within ``epsilon``."""
    points = blocked.selectExpr("block", "point AS low", "point AS high")
    levels = [_merge_bounding_boxes(points, F.col("block"), axes)]
    while _FAN_OUT ** len(levels) < blocks:
        levels.append(
            _merge_bounding_boxes(levels[-1], F.expr(f"part DIV {_FAN_OUT}"), axes)
        )

    def explode_children(side: str) -> Column:
        return F.explode(
            F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
        )

    gap_template = "greatest(a_low[{0}] - b_high[{0}], b_low[{0}] - a_high[{0}], 0D)"
    is_candidate = (
        sum(F.expr(gap_template.format(axis)) ** 2 for axis in range(axes))
        <= epsilon**2
    )
    pairs = Counted(blocked.sparkSession.range(1).selectExpr("id AS a", "id AS b"), 1)
    for boxes in reversed(levels):
        pairs = materialize_counted(
            pairs.frame.withColumn("a", explode_children("a"))
            .join(boxes.toDF("a", "a_low", "a_high"), "a")
            .withColumn("b", explode_children("b"))
            .filter("a <= b")
            .join(boxes.toDF("b", "b_low", "b_high"), "b")
            .filter(is_candidate)
            .select("a", "b")
        )
    return pairs


def find_candidate_intervals(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively split two intervals into leaf-sized pairs that may be within ``epsilon``.

    ``left`` must either equal or precede ``right``.
    """
    a = slice(left.start, left.stop)
    b = slice(right.start, right.stop)
    gaps = np.maximum(
        points[a].min(0) - points[b].max(0), points[b].min(0) - points[a].max(0)
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left), len(right)) <= _LEAF_ROWS:
        yield a, b
        return

    def split_interval(rows: range) -> list[range]:
        middle = len(rows) // 2
        return [rows] if len(rows) <= _LEAF_ROWS else [rows[:middle], rows[middle:]]

    for sub_left in split_interval(left):
        for sub_right in split_interval(right):
            if sub_left.start <= sub_right.start:
                yield from find_candidate_intervals(
                    points, sub_left, sub_right, epsilon
                )


def _join_blocks(rows: pa.Table, width: int, axes: int, threshold: float) -> pa.Table:
    rows = rows.sort_by("position")
    matrix, norms = _scale_vectors(rows["vector"], width)
    block_ids = rows["block"].to_numpy()
    left = range(int((block_ids == block_ids[0]).sum()))
    right = range(len(left), len(rows)) or left
    accumulator = LinkAccumulator(rows["id"].to_numpy(), rows["copies"].to_numpy())
    for a, b in find_candidate_intervals(
        to_matrix(rows["point"], axes), left, right, _cosine_to_epsilon(threshold)
    ):
        is_link = matrix[a] @ matrix[b].T / np.outer(norms[a], norms[b]) >= threshold
        if is_link.any():
            left_indices, right_indices = np.nonzero(
                np.triu(is_link, 1) if a == b else is_link
            )
            accumulator.add(left_indices + a.start, right_indices + b.start)
    return accumulator.rows()


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components and flag one to keep in each.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest ID in the
    component) and the ``kept`` flag.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``;
    identical vectors are always linked. An ``embedding`` that is null, empty or all zeros, or has
    a null or non-finite element, is never linked. Shorter vectors are zero-padded. Rows with a null
    ``vec_id`` are dropped, and duplicate IDs resolve to the greatest vector. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    epsilon = _cosine_to_epsilon(threshold)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    fingerprint = F.concat_ws(":", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    vectors = group_exact_duplicates(
        deduplicate_embeddings(embeddings).withColumn(
            "fingerprint", F.when(is_nonzero, fingerprint)
        )
    )
    distinct_vectors = vectors.filter(
        is_nonzero & (F.col("id") == F.col("first"))
    ).drop("first")

    width = get_max_dimension(distinct_vectors)
    basis = _compute_principal_axes(distinct_vectors, width)
    sorted_df, num_vectors = _sort_by_grid_cell(distinct_vectors, basis, width, epsilon)
    rows_per_block = max(1, block_values // width)
    num_axes = basis.shape[1]
    blocked_df = sorted_df.drop("cell").withColumn(
        "block", F.expr(f"position DIV {rows_per_block}")
    )
    pairs = _near_blocks(
        blocked_df, math.ceil(num_vectors / rows_per_block), num_axes, epsilon
    )
    pair_blocks = pairs.frame.withColumn(
        "block", F.explode(F.array_distinct(F.array("a", "b")))
    )
    link_counts = (
        blocked_df.join(
            with_join_hint(Counted(pair_blocks, 2 * pairs.rows), row_bytes=32), "block"
        )
        .repartition(get_partition_count(blocked_df), "a", "b")
        .groupBy("a", "b")
        .applyInArrow(
            lambda rows: _join_blocks(rows, width, num_axes, threshold),
            LINK_COUNTS_SCHEMA,
        )
    )
    return assign_components(vectors.drop("vector"), link_counts).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )
