import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import jobs, jobs_sql, top_k
from feedgauge.llm.top_k import search_item_block, top_inner_products
from feedgauge.llm.vectors import quantize
from tests.comparing import assert_matches_sql
from tests.llm.building import with_clashing_columns


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_items = sorted(
            (-score, item_id)
            for item_id, score in enumerate(scores)
            if item_id != query_id
        )[:k]
        rows += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(top_items, 1)
        ]
    return rows


def search_single_block(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    item_block = pa.table(
        {
            "id": np.arange(len(vectors)),
            "vector": vectors.tolist(),
            "norm": np.linalg.norm(vectors, axis=1),
            "to_beat": np.full(len(vectors), -np.inf),
        }
    )
    matches = search_item_block(
        item_block.take(list(query_ids)), item_block, vectors.shape[1], k
    )
    return list(zip(*matches.to_pydict().values()))


@settings(deadline=None, max_examples=150)
@given(st.integers(0, 10**6), st.integers(1, 5), st.sampled_from([1, 3, 100, 10**9]))
def test_pruned_search_matches_brute_force(seed, dim, max_value):
    vectors = np.random.default_rng(seed).integers(
        -max_value, max_value + 1, (120, dim)
    )
    with mock.patch.object(top_k, "BUCKET_ROWS", 8):
        actual = search_single_block(vectors, range(30), 3)
    assert actual == [
        (query_id, *rest)
        for query_id, _, *rest in brute_force_top_k(vectors, range(30), 3)
    ]


def test_prunes_by_coordinate_when_norms_are_equal(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(20_000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    original_exact, products = top_k._exact, []
    monkeypatch.setattr(
        top_k,
        "_exact",
        lambda *args: products.append(original_exact(*args)) or products[-1],
    )
    search_single_block(vectors, range(20), 5)
    assert sum(scores.size for scores in products) < 0.05 * 20 * 20_000


def test_ranks_match_brute_force_across_item_and_query_blocks(spark, nothing_is_small):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(1500, 6)) * rng.lognormal(2, 0.5, (1500, 1))).astype(
        int
    )
    vectors[1000:], vectors[7] = vectors[14], 0
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<int>"
    )
    result_df = top_inner_products(df.filter("vec_id % 7 = 0"), df, 5, block_values=600)
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(0, 1500, 7), 5
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.5]),
        (5, [2.0]),
        (5, [2.0]),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [0.0, 3.0]),
    ]
    df = spark.createDataFrame(
        invalid_rows + valid_rows, "vec_id long, embedding array<float>"
    )
    df = with_clashing_columns(df)
    result_df = top_inner_products(df.filter("vec_id < 5"), df, 9)
    assert sorted(result_df.collect()) == [
        (0, 1, 5, 2),
        (0, 2, 6, 0),
        (0, 3, 7, 0),
        (0, 4, 8, -1.5),
    ]
    quantized_df = (
        df.filter("vec_id < 3").orderBy("vec_id").select(quantize("embedding", 3))
    )
    assert quantized_df.collect() == [([3, -2],), (None,), (None,)]
    assert top_inner_products(df.limit(0), df, 1).collect() == []
    assert top_inner_products(df, df.limit(0), 1).collect() == []
    with pytest.raises(ValueError):
        top_inner_products(df, df, 0)


def test_job_matches_reference_sql(spark, large_tables):
    result_df = jobs.nearest_embeddings(spark, large_tables)
    assert_matches_sql(result_df, jobs_sql.LARGEST_INNER_PRODUCTS, large_tables)
