"""Balanced sharding using longest-processing-time (LPT) scheduling (Graham 1969).

Groups of rows that must stay together are assigned, largest first, to the least-loaded shard using
a min-heap. Each heap processes at most about ``lane_groups`` groups. Large groups, whose count
cannot exceed that limit, are scheduled first. Small groups are hash-partitioned into lanes that are
scheduled in parallel. Each lane starts from a proportional share of the large groups' loads, so
balancing every lane also balances the combined result.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column
from feedgauge.functions.hashing import shard as hash_shard
from feedgauge.llm.frames import (
    join_lookup,
    constant_array,
    with_global_position,
    get_partition_count,
    unwrap_columns,
    wrap_columns,
)
from feedgauge.plans.checkpoints import Counted, materialize

GROUPS_PER_PARTITION = 50_000

# A group is small if this many groups of its size fit in one lane's share of a shard.
_SMALL_GROUPS_PER_SHARD = 8


def assign_largest_first(
    sizes: Sequence[int], loads: Sequence[float], first: int = 0
) -> list[int]:
    """Return a shard for each of the descending ``sizes``, breaking ties cyclically from ``first``."""
    heap = [
        (load, (shard - first) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        assignments.append(shard)
    return assignments


def _schedule_groups(
    groups_df: DataFrame, num_lanes: int, loads: Sequence[int], total_size: int
) -> DataFrame:
    """Assign groups whose sizes sum to ``total_size`` to shards with the given initial ``loads``."""

    def schedule_lane(key: tuple, lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by(
            [("size", "descending"), ("group", "ascending")]
        )
        sizes = lane["size"].to_pylist()
        share = sum(sizes) / max(total_size, 1)
        assignments = assign_largest_first(
            sizes, [load * share for load in loads], first=key[0].as_py()
        )
        return lane.append_column("shard", pa.array(assignments, pa.int32()))

    return materialize(
        groups_df.withColumn("lane", hash_shard(num_lanes, "group"))
        .repartition(get_partition_count(groups_df), "lane")
        .groupBy("lane")
        .applyInArrow(schedule_lane, "group long, size long, members long, shard int")
    )


def _sum_per_shard(plan_df: DataFrame, column: str, num_shards: int) -> list[int]:
    sums = dict(plan_df.groupBy("shard").sum(column).collect())
    return [sums.get(shard, 0) for shard in range(num_shards)]


def _plan_shards(sized_df: DataFrame, num_shards: int, lane_groups: int) -> Counted:
    groups_df = materialize(
        sized_df.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("members")
        )
    )
    num_groups, total_size = groups_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    num_lanes = max(1, math.ceil(num_groups / lane_groups))
    is_large = F.col("size") > total_size // min(
        lane_groups, _SMALL_GROUPS_PER_SHARD * num_shards * num_lanes
    )
    large_df = _schedule_groups(
        groups_df.filter(is_large), 1, [0] * num_shards, total_size
    )
    loads = _sum_per_shard(large_df, "size", num_shards)
    small_df = _schedule_groups(
        groups_df.filter(~is_large), num_lanes, loads, total_size - sum(loads)
    )
    return Counted(large_df.unionByName(small_df), num_groups)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: ColumnOrName,
    size: ColumnOrName,
    order_by: ColumnOrName = "doc_id",
    lane_groups: int = GROUPS_PER_PARTITION,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based position in that shard.

    Rows with the same ``group`` are placed contiguously in one shard, sorted by ``order_by``. Null
    is treated as a regular group, a null or negative ``size`` counts as 0, and duplicate rows each
    get a slot. Ties between groups are broken by hash, so the result does not depend on input
    partitioning. A group larger than the average shard size gets its own shard. Empty input yields
    empty output, and existing ``shard`` or ``slot`` columns are replaced. ``df`` is read more than
    once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.greatest(as_column(size).cast("long"), F.lit(0))
    sized_df = wrap_columns(df, group=F.xxhash64(group), size=size, order=order_by)
    plan_df, num_groups = _plan_shards(sized_df, num_shards, lane_groups)
    assigned_df = join_lookup(
        sized_df,
        Counted(plan_df.select("group", "shard"), num_groups),
        "group",
        row_bytes=24,
    )
    shard_offsets = constant_array(
        [0, *accumulate(_sum_per_shard(plan_df, "members", num_shards))]
    )
    ordered_df = with_global_position(assigned_df, "shard", "group", "order").frame
    return unwrap_columns(
        ordered_df,
        shard="shard",
        slot=F.col("position") - shard_offsets[F.col("shard")],
    )


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard and sorted by slot."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
