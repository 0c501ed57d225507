import math

import numpy as np
import pytest

from feedgauge.llm import embedding_dedup, jobs, jobs_sql
from feedgauge.llm.embedding_dedup import dedup_embeddings, find_candidate_intervals
from tests.comparing import assert_matches_sql
from tests.llm.building import compute_expected_clusters, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def test_matches_brute_force_while_pruning_most_block_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 3)) @ rng.normal(size=(3, 16))
    vectors += rng.normal(size=vectors.shape) / 8
    vectors[1000:1300] = vectors[0]
    vectors[1300:] = 3 * vectors[1] + rng.normal(size=(200, 16)) / 4
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = compute_expected_clusters(
        range(1500),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.99, 1)).tolist(),
    )

    original_near_blocks = embedding_dedup._near_blocks
    compared_fractions = []

    def spy_near_blocks(blocked_vectors, num_blocks, *args):
        pairs = original_near_blocks(blocked_vectors, num_blocks, *args)
        compared_fractions.append(pairs.rows / math.comb(num_blocks + 1, 2))
        return pairs

    monkeypatch.setattr(embedding_dedup, "_near_blocks", spy_near_blocks)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = dedup_embeddings(df, 0.99, block_values=16 * 30).collect()
    assert {row.vec_id: (row.component_id, row.n_links) for row in actual} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    assert compared_fractions[0] < 0.4


def test_candidate_intervals_cover_each_nearby_pair_exactly_once():
    points = np.sort(np.random.default_rng(0).uniform(size=(3000, 1)), axis=0)
    visit_counts = np.zeros((3000, 3000), np.int8)
    for a, b in find_candidate_intervals(points, range(3000), range(3000), 0.05):
        visit_counts[a, b] += 1
    assert (
        visit_counts[np.triu(abs(points - points.T) <= 0.05)] == 1
    ).all() and visit_counts.mean() < 0.3


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(
    spark, nothing_is_small
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (20, [1.0]),
        (21, [1e300, 0.0]),
        *[(22, [3.0, 4.0])] * 2,
        (23, [-1.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0])], SCHEMA
    )
    actual = sorted(dedup_embeddings(with_clashing_columns(df), 0.6).collect())
    assert actual[:12] == [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    assert actual[12:15] == [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert actual[15:] == [(23, 0, 23, True)]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert dedup_embeddings(empty_df).collect() == []
    with pytest.raises(ValueError):
        dedup_embeddings(empty_df, 1.5)


def test_job_matches_reference_sql(spark, small_tables):
    actual = jobs.embedding_duplicates(spark, small_tables)
    assert_matches_sql(actual, jobs_sql.COSINE_COMPONENTS, small_tables)
