"""Bin-pack pieces into few sequences of bounded length using bulk-synchronous best-fit.

A gap is the free space in a sequence. Each round processes the unassigned pieces that are more than
half as long as the longest, saving short pieces for the small gaps left at the end. None of its
four steps collects pieces or gaps on a single node:

1. Open new sequences, using a lower bound on the number those pieces still need.
2. Range-sort the pieces and the open gaps together by descending length.
3. Sweep in sort order. Each gap is pushed onto a stack and each piece pops the top gap, which is
   the smallest one that fits and was not assigned to a longer piece. Pieces competing for the same
   gap are assigned by rank. Stack depth is derived from a row's rank, and a piece's gap is the
   previous row at the same depth, so all depths are matched in parallel.
4. Subtract the assigned lengths from the gaps. Unmatched pieces carry over to the next round.

A gap that can hold several of the longest unassigned pieces is split before the sweep, so short
pieces do not need one round each. Only length histograms are collected to the driver.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.arrays import lengths_to_offsets
from feedgauge.llm.frames import (
    constant_array,
    with_global_position,
    unwrap_columns,
    wrap_columns,
)
from feedgauge.plans.checkpoints import materialize
from feedgauge.session import configured

# Checkpoints retain Catalyst's inferred constraints, and each round's unions double them.
_NO_CONSTRAINT_PROPAGATION = {"spark.sql.constraintPropagation.enabled": "false"}


def _reverse_cumsum(histogram: np.ndarray) -> np.ndarray:
    return np.cumsum(histogram[::-1])[::-1]


def min_sequences_needed(pieces: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pieces.

    ``pieces[n]`` and ``gaps[n]`` count the pieces and gaps of length n. Pieces of at least a given
    length only fit into gaps of at least that length. Any excess over those gaps, by total length
    or by count, requires new sequences.
    """
    capacity = len(pieces) - 1
    lengths = np.arange(len(pieces))
    excess_volume = _reverse_cumsum(pieces * lengths) - _reverse_cumsum(gaps * lengths)
    cumulative_pieces = _reverse_cumsum(pieces)
    cumulative_gaps = _reverse_cumsum(gaps)
    lower_bound = 0
    for length in np.flatnonzero(pieces):
        excess_count = cumulative_pieces[length] - cumulative_gaps[length::length].sum()
        volume_bound = -(-excess_volume[length] // capacity)
        lower_bound = max(
            lower_bound, volume_bound, -(-excess_count // (capacity // length))
        )
    return int(lower_bound)


def _compute_histograms(
    state: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length histograms of the unassigned pieces and the gaps."""
    counts = np.zeros((2, capacity + 1), np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for is_gap, length, count in (
        state.groupBy("is_gap", valid_length).count().collect()
    ):
        if length is None:
            raise ValueError(f"Every piece needs a length from 1 to {capacity}")
        counts[int(is_gap), length] = count
    return counts[0], counts[1]


def _split_gaps(
    state: DataFrame, pieces: np.ndarray, gaps: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Split parts as long as the longest piece off the gaps, until there is one per piece."""
    max_length = int(np.flatnonzero(pieces)[-1])
    lengths = np.arange(len(gaps))
    parts_by_limit = np.cumsum(_reverse_cumsum(gaps)[max_length::max_length])
    max_splits = int(np.searchsorted(parts_by_limit, pieces.sum()))
    splits = np.clip(lengths // max_length - 1, 0, max_splits)
    part_counts = np.zeros_like(gaps)
    np.add.at(part_counts, lengths - splits * max_length, gaps)
    part_counts[max_length] += splits @ gaps

    row_splits = F.expr(
        f"int(least(greatest(length DIV {max_length} - 1, 0), {max_splits}))"
    )
    split_lengths = F.array_repeat(F.lit(max_length).cast("long"), row_splits)
    remainder = F.col("length") - row_splits * max_length
    return (
        state.withColumn("length", F.explode(F.array_append(split_lengths, remainder))),
        part_counts,
    )


def _sweep(state: DataFrame, pieces: np.ndarray, gaps: np.ndarray) -> DataFrame:
    """Match pieces to gaps, setting each piece's ``sequence_id`` and each gap's remaining length."""
    # Sorted rows form alternating runs: the longest gaps, the longest pieces, the next gaps, etc.
    run_sizes = np.column_stack([gaps, pieces])[::-1].ravel()
    steps = np.tile([1, -1], len(gaps))
    depth_offsets = (
        lengths_to_offsets(run_sizes * steps)[:-1]
        - steps * lengths_to_offsets(run_sizes)[:-1]
    )
    run_idx = F.expr(f"int(2 * ({len(gaps) - 1} - length) + int(NOT is_gap))")
    depth = constant_array(depth_offsets)[run_idx] + F.expr(
        "if(is_gap, position + 1, -position)"
    )

    # A run visits each depth at most once, so a window partition has at most two rows per length.
    depth_window = Window.partitionBy("depth").orderBy("position")
    matched_gap_id = F.lag(F.expr("if(is_gap, id, NULL)")).over(depth_window)
    used_length = F.lead(F.expr("if(is_gap, 0, length)"), 1, 0).over(depth_window)
    is_gap = F.col("is_gap")
    return (
        with_global_position(state, F.desc("length"), F.desc("is_gap"), "tie", "id")
        .frame.withColumn("depth", depth)
        .withColumns(
            {
                "sequence_id": F.when(~is_gap, matched_gap_id),
                "length": F.col("length") - F.when(is_gap, used_length).otherwise(0),
            }
        )
    )


def _assign_sequences(state: DataFrame, capacity: int) -> DataFrame:
    """Iterate until every piece has a ``sequence_id``. Each round assigns at least the longest."""
    assigned_dfs = [state.limit(0).withColumn("sequence_id", F.col("id"))]
    num_sequences = 0
    while True:
        pieces, gaps = _compute_histograms(state, capacity)
        if not pieces.any():
            return reduce(DataFrame.unionByName, assigned_dfs)
        min_length = int(np.flatnonzero(pieces)[-1]) // 2 + 1
        pieces[:min_length] = gaps[:min_length] = 0
        num_new = min_sequences_needed(pieces, gaps)
        gaps[capacity] += num_new
        new_gaps_df = state.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).selectExpr(
            "true AS is_gap", "id", "id AS tie", f"bigint({capacity}) AS length"
        )
        num_sequences += num_new
        is_eligible = F.col("length") >= min_length
        split_df, part_counts = _split_gaps(
            state.filter(is_eligible).unionByName(new_gaps_df), pieces, gaps
        )
        round_df = materialize(
            _sweep(split_df, pieces, part_counts)
            .unionByName(state.filter(~is_eligible), allowMissingColumns=True)
            .groupBy("is_gap", "id", "tie", "sequence_id")
            .agg(F.sum("length").alias("length"))
            .filter("length > 0")
        )
        assigned_dfs.append(round_df.filter("sequence_id IS NOT NULL"))
        state = round_df.filter("sequence_id IS NULL").drop("sequence_id")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Ties in length are broken by a hash of ``doc_id`` and ``piece``
    (both nullable), so the result does not depend on partitioning. Duplicate rows are packed
    separately, and empty input yields empty output. Other columns pass through unless their names
    collide with the output columns.
    """
    wrapped_df = materialize(
        wrap_columns(
            pieces,
            id=F.monotonically_increasing_id(),
            tie=F.xxhash64("doc_id", "piece"),
            length=F.col("length").cast("long"),
        )
    )
    with configured(pieces.sparkSession, _NO_CONSTRAINT_PROPAGATION):
        assigned_df = _assign_sequences(
            wrapped_df.drop("row").withColumn("is_gap", F.lit(False)), capacity
        )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "tie", "id"
    )
    offsets_df = assigned_df.select(
        "id",
        "sequence_id",
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )
    return unwrap_columns(
        wrapped_df.join(offsets_df, "id"), sequence_id="sequence_id", offset="offset"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so a piece can be verified without retaining its token IDs."""
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and their source ``pieces``."""
    piece = F.struct("offset", "length", "doc_id", "piece")
    return packed_df.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
