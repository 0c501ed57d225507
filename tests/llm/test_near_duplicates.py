import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import jobs, jobs_sql
from feedgauge.llm.near_duplicates import drop_near_duplicates, jaccard_join
from feedgauge.llm.parcels import BucketPartitioner
from tests.comparing import assert_matches_sql
from tests.llm.building import (
    assert_passed_through,
    compute_expected_clusters,
    generate_words,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string"


def compare_all_pairs(
    texts: dict[int, str | None], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), *cluster)
        for doc_id, cluster in compute_expected_clusters(shingles, links).items()
    ]


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build near-duplicate clusters, an overlap chain, a passage shared by a third of texts, and edge cases."""
    rng = random.Random(0)
    passage = generate_words(1, 40)
    texts = []
    cluster_specs = [(120, 90), (12, 520), *[(3, 60)] * 15, (2, 30_000)]
    for cluster_id, (cluster_size, length) in enumerate(cluster_specs):
        base_words = generate_words(10 + cluster_id, length)
        for _ in range(cluster_size):
            words = base_words[: length - rng.randrange(12)]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
            texts.append(words)
    texts += [generate_words(2, 400)[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        passage + generate_words(100 + n, rng.choice([0, 1, 3, 8, 50]))
        for n in range(110)
    ]
    # These pairs share 16/20 and 15/20 five-word shingles: Jaccard exactly 0.8, and just below.
    texts += [
        generate_words(seed, count)
        for seed, count in ((3, 24), (3, 20), (4, 24), (4, 19))
    ]
    edge_cases = [None, None, "", " \n", "a b", "A\tB ", "a  b c", "É", "é", "a\u00a0b"]
    edge_cases += ["x " * 9, "x " * 30]
    ids = rng.sample(range(-500, 500), len(texts) + len(edge_cases) - 2) + [
        2**63 - 1,
        -(2**63),
    ]
    return dict(zip(ids, [*edge_cases, *map(" ".join, texts)]))


def test_jaccard_join_matches_brute_force(spark):
    texts = make_near_duplicate_texts()
    result_df = jaccard_join(
        with_clashing_columns(spark.createDataFrame(texts.items(), SCHEMA))
    )
    assert sorted(result_df.collect()) == compare_all_pairs(texts, 5, Fraction(4, 5))


def test_finds_all_links_with_small_group_limit_and_shuffle_joins(
    spark, nothing_is_small
):
    texts = make_near_duplicate_texts()
    documents = spark.createDataFrame(texts.items(), SCHEMA).repartition(3)
    result_df = jaccard_join(documents, width=2, threshold=0.6, group_sets=8)
    assert sorted(result_df.collect()) == compare_all_pairs(texts, 2, Fraction(3, 5))


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text, other_text = (" ".join(generate_words(seed, 80)) for seed in (0, 1))
    rows = [
        (5, text),
        (2, text + " more"),
        (9, text.upper()),
        *[(7, other_text)] * 3,
        (None, text),
    ]
    documents = spark.createDataFrame([*rows, (3, None), (4, None), (6, "")], SCHEMA)
    deduplicated_df = drop_near_duplicates(with_clashing_columns(documents))
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        2,
        3,
        4,
        6,
        7,
    ]
    assert_passed_through(deduplicated_df, [])


def test_treats_rows_with_same_id_as_one_document(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (3, "x"),
        (3, "y"),
        (None, "a b c"),
    ]
    result_df = jaccard_join(spark.createDataFrame(rows, SCHEMA))
    assert sorted(result_df.collect()) == [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 3, 0)]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert jaccard_join(empty_df).collect() == []
    with pytest.raises(ValueError):
        jaccard_join(empty_df, threshold=0)


def test_partitioner_routes_batches_to_buckets_across_multiple_shuffles(spark):
    partitioner = BucketPartitioner(
        ("value",), lambda records: records["value"], buckets=23, fan_out=3
    )
    values = np.append(np.arange(-200, 200) * 7919, [2**63 - 1, -(2**63)])
    batches_df = spark.createDataFrame(partitioner.parcels({"value": values}))

    def collect_bucket_values(key: tuple, batches: pa.Table) -> pa.Table:
        return pa.table(
            {"bucket": [key[0]], "values": [partitioner.records(batches)["value"]]}
        )

    buckets_df = partitioner.by_bucket(batches_df).applyInArrow(
        collect_bucket_values, "bucket int, values array<long>"
    )
    actual = [
        (value, bucket)
        for bucket, bucket_values in buckets_df.collect()
        for value in bucket_values
    ]
    assert batches_df.count() == 3 and sorted(actual) == sorted(
        (v, v % 23) for v in values.tolist()
    )


def test_job_matches_reference_sql(spark, medium_tables):
    result_df = jobs.similar_documents(spark, medium_tables)
    assert_matches_sql(result_df, jobs_sql.JACCARD_COMPONENTS, medium_tables)


def test_partitioner_splits_batches_from_one_partition_in_bounded_chunks(spark):
    def get_partition_key(records: dict) -> np.ndarray:
        if len(records["value"]) > 600_000:
            raise MemoryError("too many records at once")
        return records["value"]

    partitioner = BucketPartitioner(("value",), get_partition_key, buckets=4, fan_out=3)
    batch_tables = [
        partitioner.parcels({"value": chunk})
        for chunk in np.split(np.arange(1_600_000), 16)
    ]
    batches_df = spark.createDataFrame(pa.concat_tables(batch_tables)).coalesce(1)

    def count_records(batches: pa.Table) -> pa.Table:
        values = partitioner.records(batches)["value"]
        return pa.table(
            {"records": [len(values)], "different": [len(np.unique(values))]}
        )

    result_df = partitioner.by_bucket(batches_df).applyInArrow(
        count_records, "records long, different long"
    )
    assert result_df.collect() == [(400_000, 400_000)] * 4


def test_partitioner_routes_to_thousands_of_buckets_in_one_shuffle():
    partitioner = BucketPartitioner(
        ("value",), lambda records: records["value"], buckets=6000
    )
    assert partitioner.parcels({"value": np.arange(6000)})[
        "bucket"
    ].to_pylist() == list(range(6000))
