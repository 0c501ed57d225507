import random
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedgauge.llm import jobs
from feedgauge.llm.sharding import assign_shards, assign_largest_first
from tests.llm.building import assert_passed_through, with_clashing_columns

SCHEMA = "doc_id long, family string, weight long"


def validate_and_get_shard_loads(rows, num_shards: int) -> list[int]:
    """Assert that no group spans shards and slots are contiguous, and return the sorted loads."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = [0] * num_shards
    for row in rows:
        shards_by_group[row.family].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += max(row.weight or 0, 0)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads)


def generate_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, f"g{rng.randrange(count)}", int(rng.lognormvariate(5, 1)))
        for n in range(count)
    ]


def test_assigns_largest_group_to_least_loaded_shard():
    assert assign_largest_first([7, 5, 4, 3, 1], [0, 0]) == [0, 1, 1, 0, 1]
    assert assign_largest_first([1, 1], [5, 0, 0], first=2) == [2, 1]


def test_single_lane_loads_match_sequential_greedy_assignment(spark):
    rows = generate_rows(800)
    group_sizes = Counter()
    loads = [0] * 7
    for _, group_key, weight in rows:
        group_sizes[group_key] += weight
    for size in sorted(group_sizes.values(), reverse=True):
        loads[loads.index(min(loads))] += size
    assigned_df = assign_shards(
        spark.createDataFrame(rows, SCHEMA), 7, "family", "weight"
    )
    assert validate_and_get_shard_loads(assigned_df.collect(), 7) == sorted(loads)


def test_parallel_assignment_balances_skewed_groups_regardless_of_partitioning(
    spark, nothing_is_small
):
    rows = generate_rows(6000) + [(6000 + n, "hot", 40) for n in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    baseline, repartitioned = (
        sorted(
            assign_shards(input_df, 8, "family", "weight", lane_groups=500).collect()
        )
        for input_df in (df, df.repartition(3))
    )
    loads = validate_and_get_shard_loads(baseline, 8)
    assert (
        baseline == repartitioned
        and len(baseline) == 9000
        and loads[-1] < 1.002 * loads[0]
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, 5),
        (2, None, None),
        (None, "a", -3),
        *[(3, "b", 5)] * 3,
        (4, "", 5),
    ]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assigned_df = assign_shards(df, 5, "family", "weight")
    assert assigned_df.count() == 7 and validate_and_get_shard_loads(
        assigned_df.collect(), 5
    ) == [0, 0, 5, 5, 15]
    assert_passed_through(assigned_df, ["shard", "slot"])
    assert assign_shards(df.limit(0), 5, "family", F.lit(1)).collect() == []
    with pytest.raises(ValueError):
        assign_shards(df, 0, "family", "weight")


def test_job_writes_every_document_to_its_assigned_slot(spark, small_tables, tmp_path):
    assigned_df = jobs.document_shards(
        spark, small_tables, 4, str(tmp_path / "shards")
    ).toPandas()
    written_df = (
        pd.read_parquet(tmp_path / "shards").set_index("doc_id").loc[assigned_df.doc_id]
    )
    assert len(assigned_df) == 200 and list(written_df.slot) == list(assigned_df.slot)
    assert [zlib.crc32(text.encode()) for text in written_df.text] == list(
        assigned_df.text_crc32
    )
    assert [len(text.encode()) + 16 for text in written_df.text] == list(
        assigned_df["size"]
    )
