import random

import pytest

from feedgauge.llm import jobs
from feedgauge.llm.mixing import mix_sources, explode_copies
from feedgauge.llm.texts import word_count
from feedgauge.session import configured
from tests.llm.building import assert_passed_through, with_clashing_columns

SCHEMA = "doc_id long, source string, words long"


def compute_expected_allocations(
    sizes: list[int], weights: list[float], budget: float, max_epochs: int
) -> list[float]:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = set()
    while True:
        remaining_budget = budget - sum(max_epochs * sizes[n] for n in capped)
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            (
                max_epochs * size
                if n in capped
                else remaining_budget * weights[n] / uncapped_weight
            )
            for n, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                n for n, size in enumerate(sizes) if targets[n] > max_epochs * size
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "a", "é", "", None]
    rows = [(n, rng.choice(sources), rng.randrange(200)) for n in range(3000)]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_source_is_within_half_a_document_of_target(documents):
    mixed_df = mix_sources(
        documents, (5, 2, 1), "words", 1.5, 2, bucket_bits=5
    ).toPandas()
    mixed_df = mixed_df.assign(taken=mixed_df.words * mixed_df.copies).fillna(
        {"source": "\U0010ffff"}
    )
    totals = mixed_df.groupby("source").agg(
        {"words": "sum", "taken": "sum", "target": "max"}
    )
    expected = compute_expected_allocations(
        list(totals.words), [5, 2, 1] * 2, 1.5 * totals.words.sum(), 2
    )
    assert list(totals.target) == pytest.approx(expected, rel=1e-12)
    assert (abs(totals.taken - totals.target) <= 100).all() and set(
        mixed_df.copies
    ) == {0, 1, 2}


def test_redistributes_budget_across_many_sources_and_partitions(spark):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(5, 2)) for _ in range(3000)]
    rows = [(n, f"site{n:04}", size) for n, size in enumerate(sizes)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = mix_sources(
            spark.createDataFrame(rows[::-1], SCHEMA), (5, 2, 0.1), "words", 1.9, 2
        )
        targets = [row.target for row in sorted(mixed_df.collect())]
    expected = compute_expected_allocations(
        sizes, [5, 2, 0.1] * 1000, 1.9 * sum(sizes), 2
    )
    assert targets == pytest.approx(expected, rel=1e-9)


def test_larger_budget_samples_superset_of_smaller_budget(documents, nothing_is_small):
    def collect_sample(mixed_df) -> dict:
        return dict(explode_copies(mixed_df).select("doc_id", "source").collect())

    weights = {"hot": 1, None: 1}
    small_sample, large_sample = (
        collect_sample(mix_sources(input_df, weights, "words", budget_ratio))
        for input_df, budget_ratio in (
            (documents, 0.05),
            (documents.repartition(3), 0.1),
        )
    )
    assert small_sample.keys() < large_sample.keys() and set(large_sample.values()) == {
        "hot",
        None,
    }


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    rows = [(1, "a", None), (2, "a", " \t"), (None, "a", "x\u00a0y z")]
    rows += [(3, "b", "w " * 10**5)] * 2
    df = spark.createDataFrame(
        [*rows, (4, "c", "")], "doc_id long, source string, text string"
    )
    mixed_df = mix_sources(with_clashing_columns(df), [1], word_count("text"), 9, 2)
    actual = mixed_df.selectExpr(
        "ifnull(doc_id, 0)", "source_size", "target", "copies"
    ).collect()
    assert sorted(actual) == [
        (0, 2, 4, 2),
        (1, 2, 4, 0),
        (2, 2, 4, 0),
        *[(3, 200_000, 400_000, 2)] * 2,
        (4, 0, 0, 0),
    ]
    assert_passed_through(mixed_df, ["source_size", "target", "copies"])
    assert mix_sources(df.limit(0), [1], word_count("text")).collect() == []
    with pytest.raises(ValueError):
        mix_sources(df, [], word_count("text"))


def test_job_upsamples_corpus_by_50_percent(spark, medium_tables):
    mixed_df = jobs.source_mix(spark, medium_tables).toPandas()
    assert len(mixed_df) == 1000 and (mixed_df.taken <= 2 * mixed_df["size"]).all()
    assert mixed_df.taken.sum() == pytest.approx(1.5 * mixed_df["size"].sum(), rel=0.01)
