"""Exact maximum inner product search using norm buckets (Teflioudi, Gemulla and Mykytiuk 2015).

Vectors are sorted by norm and split into buckets. To beat a query's current k-th best score, a
vector's cosine similarity must reach the local threshold: that score divided by the product of the
query's norm and the bucket's maximum norm. If the threshold exceeds 1, the bucket is skipped. A high
threshold bounds each coordinate of a candidate's unit vector, so the query's largest coordinates are
used for pruning. A low threshold barely constrains direction, so only norms are used. Inner products
are computed for the remaining candidates.

The item block (``slab``) with the largest norms is searched first to give each query a lower bound
on its k-th best score. The other item blocks are then searched in parallel, each against query blocks
filtered to the queries whose bound it could reach.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedgauge.functions.hashing import shard
from feedgauge.llm.arrays import find_equal_runs, concat_ranges
from feedgauge.llm.frames import (
    with_join_hint,
    with_global_position,
    get_partition_count,
)
from feedgauge.llm.vectors import (
    BLOCK_VALUES,
    deduplicate_embeddings,
    to_matrix,
    get_max_dimension,
)
from feedgauge.operators.ranking import top_per_group
from feedgauge.plans.checkpoints import Counted, materialize, materialize_counted

BUCKET_ROWS = 512
# Minimum local cosine threshold at which coordinate pruning is worth its cost.
COORDINATE_THRESHOLD = 0.9
FOCUS_COORDINATES = 4

_QUERY_BATCH_SIZE = 1024
# Relative tolerance that widens the bounds so that rounding errors never prune a tie.
_TOLERANCE = 1e-9


def _exact(multiply, left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute products bounded by ``bound``. Integer results are exact and saturate at int64 limits."""
    estimate = multiply(left.astype(np.float64), right.astype(np.float64))
    if left.dtype.kind == "f" or bound < 2**52:
        return estimate.astype(left.dtype)
    limits = np.iinfo(np.int64)
    saturated = np.where(estimate > 0, limits.max, limits.min)
    return np.where(abs(estimate) < 2.0**63, multiply(left, right), saturated)


def compute_coordinate_bounds(
    query_coordinate: np.ndarray, threshold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bound a coordinate over unit vectors with cosine similarity >= ``threshold`` to the query."""
    angle = np.arccos(np.clip(query_coordinate, -1, 1))
    max_deviation = np.arccos(np.clip(threshold, -1, 1)) + 1e-6
    return np.cos(np.minimum(angle + max_deviation, np.pi)), np.cos(
        np.maximum(angle - max_deviation, 0)
    )


class _Vectors:
    def __init__(self, ids: np.ndarray, matrix: np.ndarray, norms: np.ndarray):
        self.ids = ids
        self.matrix = matrix
        self.norms = norms
        self.units = np.clip(matrix / np.where(norms > 0, norms, 1)[:, None], -1, 1)

    @classmethod
    def runs(cls, rows: pa.Table, width: int, size: int) -> Iterator["_Vectors"]:
        for start in range(0, len(rows), size):
            batch = rows.slice(start, size)
            yield cls(
                batch["id"].to_numpy(),
                to_matrix(batch["vector"], width),
                batch["norm"].to_numpy(),
            )


class _TopKSearch:
    """Tracks the running top k for a batch of queries over buckets in descending norm order."""

    def __init__(self, queries: _Vectors, to_beat: np.ndarray, k: int):
        self._queries = queries
        self._to_beat = to_beat.copy()
        self._k = k
        self._focus = np.argsort(-abs(queries.units), axis=1)[:, :FOCUS_COORDINATES]
        self._best = tuple(
            np.empty(0, dtype) for dtype in (np.intp, np.int64, queries.matrix.dtype)
        )

    def _by_length(
        self, active_queries: np.ndarray, local_thresholds: np.ndarray, bucket: _Vectors
    ) -> None:
        num_candidates = int(
            (bucket.norms >= bucket.norms[0] * max(local_thresholds.min(), 0)).sum()
        )
        bound = self._queries.norms[active_queries].max() * bucket.norms[0]
        scores = _exact(
            np.inner,
            self._queries.matrix[active_queries],
            bucket.matrix[:num_candidates],
            bound,
        )
        # Keep k + 1 candidates, since one of them may be the query itself.
        cutoff_index = max(num_candidates - self._k - 1, 0)
        is_candidate = scores >= self._to_beat[active_queries, None]
        if is_candidate.sum() > len(active_queries) * (self._k + 1):
            is_candidate &= (
                scores
                >= np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
            )
        query_indices, item_indices = np.nonzero(is_candidate)
        self._offer(
            active_queries[query_indices],
            bucket.ids[item_indices],
            scores[query_indices, item_indices],
        )

    def _by_coordinates(
        self, active_queries: np.ndarray, local_thresholds: np.ndarray, bucket: _Vectors
    ) -> None:
        is_feasible = bucket.norms >= bucket.norms[0] * local_thresholds[:, None]
        for focus_dims in self._focus[active_queries].T:
            low, high = compute_coordinate_bounds(
                self._queries.units[active_queries, focus_dims], local_thresholds
            )
            coordinates = bucket.units.T[focus_dims]
            is_feasible &= (coordinates >= low[:, None]) & (
                coordinates <= high[:, None]
            )
        query_indices, item_indices = np.nonzero(is_feasible)
        bound = self._queries.norms[active_queries].max() * bucket.norms[0]
        query_vectors = self._queries.matrix[active_queries]
        scores = [
            _exact(
                np.inner,
                bucket.matrix[item_indices[start : start + count]],
                query_vectors[query_indices[start]],
                bound,
            )
            for start, count in zip(*find_equal_runs(query_indices))
        ]
        if scores:
            self._offer(
                active_queries[query_indices],
                bucket.ids[item_indices],
                np.concatenate(scores),
            )

    def _offer(self, *candidates: np.ndarray) -> None:
        is_eligible = (self._queries.ids[candidates[0]] != candidates[1]) & (
            candidates[2] >= self._to_beat[candidates[0]]
        )
        query_indices, ids, scores = (
            np.append(old, new[is_eligible]) for old, new in zip(self._best, candidates)
        )
        order = np.lexsort(
            (ids, ~scores if scores.dtype.kind == "i" else -scores, query_indices)
        )
        starts, counts = find_equal_runs(query_indices[order])
        kth_indices = order[starts[counts >= self._k] + self._k - 1]
        self._to_beat[query_indices[kth_indices]] = scores[kth_indices]
        top_indices = order[concat_ranges(starts, np.minimum(counts, self._k))]
        self._best = (query_indices[top_indices], ids[top_indices], scores[top_indices])

    def visit(self, bucket: _Vectors) -> None:
        max_scores = self._queries.norms * bucket.norms[0]
        local_thresholds = np.where(self._to_beat > 0, np.inf, -1.0)
        np.divide(
            self._to_beat * (1 - _TOLERANCE),
            max_scores,
            out=local_thresholds,
            where=(max_scores > 0) & (local_thresholds > 0),
        )
        for method, mask in (
            (self._by_length, local_thresholds < COORDINATE_THRESHOLD),
            (
                self._by_coordinates,
                (local_thresholds >= COORDINATE_THRESHOLD) & (local_thresholds <= 1),
            ),
        ):
            if mask.any():
                method(np.flatnonzero(mask), local_thresholds[mask], bucket)

    def rows(self) -> pa.Table:
        query_indices, ids, scores = self._best
        return pa.table(
            {
                "query_id": self._queries.ids[query_indices],
                "vec_id": ids,
                "score": scores,
            }
        )


def search_item_block(
    queries: pa.Table, item_block: pa.Table, width: int, k: int
) -> pa.Table:
    """Return each query's top k matches in an item block that score at least its ``to_beat``."""
    buckets = list(
        _Vectors.runs(item_block.sort_by([("norm", "descending")]), width, BUCKET_ROWS)
    )
    min_scores = queries["to_beat"].to_numpy()
    results = []
    for batch_index, query_batch in enumerate(
        _Vectors.runs(queries, width, _QUERY_BATCH_SIZE)
    ):
        search = _TopKSearch(
            query_batch,
            min_scores[batch_index * _QUERY_BATCH_SIZE :][:_QUERY_BATCH_SIZE],
            k,
        )
        for bucket in buckets:
            search.visit(bucket)
        results.append(search.rows())
    return pa.concat_tables(results)


def _search_item_blocks(
    queries_df: DataFrame,
    items_df: DataFrame,
    item_blocks: range,
    width: int,
    k: int,
    kind: str,
) -> DataFrame:
    """Search each query block against the item blocks that could match at least one of its queries."""
    items_df = items_df.filter(
        F.col("slab").between(item_blocks.start, item_blocks.stop - 1)
    )
    min_norm = F.when(F.col("to_beat") > 0, F.try_divide("to_beat", "norm")).otherwise(
        0.0
    )
    queries_df = queries_df.withColumn("needed", min_norm * (1 - _TOLERANCE))
    block_pairs = materialize_counted(
        queries_df.groupBy("block")
        .agg(F.min("needed").alias("least"))
        .withColumn(
            "slab",
            F.explode(
                F.sequence(F.lit(item_blocks.start), F.lit(item_blocks.stop - 1))
            ),
        )
        .join(items_df.groupBy("slab").agg(F.max("norm").alias("longest")), "slab")
        .filter("longest >= least")
        .select("block", "slab", "longest")
    )
    paired_queries_df = queries_df.join(
        with_join_hint(block_pairs, row_bytes=32), "block"
    ).filter("longest >= needed")
    paired_items_df = items_df.join(
        with_join_hint(
            Counted(block_pairs.frame.drop("longest"), block_pairs.rows), 24
        ),
        "slab",
    )

    def search_block_pair(rows: pa.Table) -> pa.Table:
        is_item = rows["to_beat"].is_null()
        return search_item_block(rows.drop_null(), rows.filter(is_item), width, k)

    return (
        paired_queries_df.unionByName(paired_items_df, allowMissingColumns=True)
        .select("block", "slab", "id", "norm", "vector", "to_beat")
        .repartition(get_partition_count(items_df), "block", "slab")
        .groupBy("block", "slab")
        .applyInArrow(search_block_pair, f"query_id long, vec_id long, score {kind}")
    )


def top_inner_products(
    queries_df: DataFrame,
    embeddings_df: DataFrame,
    k: int,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames must have ``vec_id`` and ``embedding``. A query never matches its own id, ties are
    broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. If both
    inputs hold integers, the score is an exact long that saturates on overflow; otherwise it is a
    double.

    Vectors that are null or have a null or non-finite component are excluded. Zero and empty vectors
    score 0, and shorter vectors are zero-padded. Rows with a null id are dropped, and rows with the
    same id are deduplicated by keeping the greatest vector. Other columns are ignored. If either
    input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType
        for df in (queries_df, embeddings_df)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x))) AS norm"
    queries_df, items_df = (
        deduplicate_embeddings(df)
        .dropna()
        .selectExpr("id", f"cast(vector AS array<{score_type}>)", norm_expr)
        for df in (queries_df, embeddings_df)
    )
    width = get_max_dimension(queries_df.unionByName(items_df))
    block_rows = max(1, block_values // width)
    items_df, num_items = with_global_position(items_df, F.desc("norm"), "id")
    items_df = items_df.withColumn("slab", F.expr(f"int(position DIV {block_rows})"))
    queries_df = queries_df.withColumn(
        "block", shard(math.ceil(queries_df.count() / block_rows) or 1, "id")
    )

    unbounded_df = queries_df.withColumn("to_beat", F.lit(-math.inf))
    matches_df = materialize(
        _search_item_blocks(unbounded_df, items_df, range(1), width, k, score_type)
    )
    if num_items > block_rows:
        kth_best = F.when(F.count("*") == k, F.min("score").cast("double")).alias(
            "to_beat"
        )
        bounds_df = matches_df.groupBy(F.col("query_id").alias("id")).agg(kth_best)
        bounded_df = queries_df.join(bounds_df, "id", "left").fillna(
            {"to_beat": -math.inf}
        )
        remaining_blocks = range(1, math.ceil(num_items / block_rows))
        matches_df = matches_df.unionByName(
            _search_item_blocks(
                bounded_df, items_df, remaining_blocks, width, k, score_type
            )
        )
    ranked_df = top_per_group(
        matches_df, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
