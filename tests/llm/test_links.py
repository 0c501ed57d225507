import numpy as np
import pyarrow as pa

from feedgauge.llm import links
from tests.llm.building import compute_expected_clusters


def compute_clusters_from_tasks(
    spark, ids: list[int], tasks: list[list[tuple[int, int]]]
) -> dict:
    """Accumulate each list of links as a separate task and merge the results into components."""
    tables = []
    for pairs in tasks:
        accumulator = links.LinkAccumulator(np.array(ids), np.ones(len(ids), np.int64))
        accumulator.add(*np.array([(ids.index(a), ids.index(b)) for a, b in pairs]).T)
        tables.append(accumulator.rows())
    items = spark.createDataFrame(
        [(item_id, 1) for item_id in ids], "first long, copies long"
    )
    components_df = links.assign_components(
        items, spark.createDataFrame(pa.concat_tables(tables))
    )
    return {
        row["first"]: (row.component_id, row.n_links) for row in components_df.collect()
    }


def test_merges_trees_across_tasks_through_any_shared_item(spark):
    ids = [90, 80, 70, 60, 50, 40, 9, 8, 7, 6, -5, 1000]
    tasks = [
        [(90, 9), (90, 80)],
        [(80, 8), (8, 70)],
        [(70, 7)],
        [(9, 60), (60, -5)],
        [(50, 40)],
    ]
    assert compute_clusters_from_tasks(spark, ids, tasks) == compute_expected_clusters(
        ids, sum(tasks, [])
    )


def test_large_star_graph_skips_connected_components(spark, monkeypatch):
    monkeypatch.delattr(links, "connected_components")
    ids = list(range(600, 0, -1))
    tasks = [[(1, leaf_id) for leaf_id in ids[start:-1:3]] for start in range(3)]
    assert compute_clusters_from_tasks(spark, ids, tasks) == compute_expected_clusters(
        ids, sum(tasks, [])
    )
