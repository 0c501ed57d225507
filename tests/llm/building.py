"""Synthetic data builders and reference implementations for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = """row id key size hash group shard slot salt position copies target source_size spans
values between kinds site page template tokens rule verdict host path language confidence accepted
vote scores first version rows sequence_id offset tie vector norm score rank""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in (*CLASHING_COLUMNS, "odd.name") if name not in df.columns
    ]
    return df.select("*", *[F.lit(f"own {name}").alias(name) for name in extra_columns])


def assert_passed_through(result: DataFrame, output_columns: Iterable[str]) -> None:
    row = result.first().asDict()
    assert len(row) == len(result.columns)
    for name in {*CLASHING_COLUMNS, "odd.name"} - set(output_columns):
        assert row[name] == f"own {name}"


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def compute_expected_clusters(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to the smallest ID in its connected component and the node's degree."""
    neighbors = {node: set() for node in sorted(ids)}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for root in neighbors:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (component_ids[node], len(neighbors[node])) for node in neighbors}
