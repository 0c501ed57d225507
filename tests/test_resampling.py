"""Validate resampling results against their theoretical distributions."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from feedgauge.defaults import AA_END, AA_START, AB_END, AB_START
from feedgauge.jobs import comparisons, experiments_sql
from feedgauge.sources.tables import read_feed
from tests.building import append_rows, like, view
from tests.comparing import assert_same_rows, query_group_user_metrics, run_duckdb

DAY = date(2023, 1, 14)
RANDOM_JOBS = [
    comparisons.sample_exact,
    comparisons.aa_pvalues,
    comparisons.aa_method_calibration,
    comparisons.poisson_bootstrap,
]


def standard_error(units: pd.DataFrame) -> float:
    ctr = units.likes.sum() / units.views.sum()
    return math.sqrt(((units.likes - ctr * units.views) ** 2).sum()) / units.views.sum()


@pytest.fixture(scope="module")
def reshuffled_tables(spark, medium_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reshuffled")
    read_feed(spark, medium_tables).repartition(5).write.parquet(
        f"{output_dir}/feed_actions.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize("job", RANDOM_JOBS, ids=lambda job: job.__name__)
def test_results_depend_on_seed_but_not_partitioning(
    spark, medium_tables, reshuffled_tables, job
):
    assert_same_rows(job(spark, reshuffled_tables), job(spark, medium_tables))
    with pytest.raises(AssertionError):
        assert_same_rows(job(spark, medium_tables, seed=-1), job(spark, medium_tables))


@pytest.mark.parametrize("size", [500, 2000])
def test_sample_contains_distinct_input_units_numbered_consecutively(
    spark, medium_tables, size
):
    samples = comparisons.sample_exact(spark, medium_tables, size=size).toPandas()
    for group in (2, 3):
        units = query_group_user_metrics(
            medium_tables, AA_START, AA_END, group
        ).dropna()
        sample = samples[samples.exp_group == group]
        assert sorted(sample.draw) == list(range(1, min(size, len(units)) + 1))
        assert set(sample.group_size) == {len(units)}
        assert sample.user_id.is_unique and len(sample.merge(units)) == len(sample)


def test_subsets_are_sampled_uniformly(spark, tmp_path):
    users = range(5)
    rows = [view(user) for user in users] + [
        like(user) for user in users for _ in range(2**user)
    ]
    source = append_rows(tmp_path, feed_actions=rows + [like(9), view(None)])
    results = comparisons.aa_pvalues(spark, source, DAY, DAY, (1, 2), size=2).toPandas()
    subset_counts = Counter(round(2 * mean) for mean in results.mean_a)
    assert set(subset_counts) == {2**a + 2**b for a in users for b in range(a)}
    assert all(abs(count - 1000) < 130 for count in subset_counts.values())
    assert (results.n_b == 0).all() and results.p_value.isna().all()


def test_subsample_means_are_consistent_with_sampling_without_replacement(
    spark, medium_tables
):
    results = comparisons.aa_pvalues(spark, medium_tables).toPandas()
    assert sorted(results.replicate) == list(range(10_000))
    assert set(results.n_a) == set(results.n_b) == {500}
    for group, means in ((2, results.mean_a), (3, results.mean_b)):
        ctr = query_group_user_metrics(
            medium_tables, AA_START, AA_END, group
        ).ctr.dropna()
        std_error = ctr.std() * math.sqrt(1 / 500 - 1 / len(ctr))
        assert means.mean() == pytest.approx(ctr.mean(), abs=std_error / 20)
        assert means.std() == pytest.approx(std_error, rel=0.03)
    assert abs(results.mean_a.corr(results.mean_b)) < 0.04


def test_valid_split_of_large_groups_has_five_percent_false_positive_rate(
    spark, tmp_path
):
    rows = [
        action(user, exp_group=group)
        for group in (1, 2)
        for user in range(10_000)
        for action in [view] * (1 + user % 5) + [like] * (user % 3)
    ]
    source = append_rows(tmp_path / "tables", feed_actions=[*rows, like(-1)])
    output = str(tmp_path / "report")
    report = comparisons.aa_report(
        spark, source, DAY, DAY, (1, 2), output=output
    ).first()
    assert report[:5] == (10_001, 10_000, 10_000, 10_000, 10_000)
    assert 0.035 < report.false_positive_rate < 0.055
    assert report.split_ok == (report.false_positive_rate <= 0.05)
    histogram = pd.read_parquet(f"{output}/aa_pvalue_histogram")
    assert (
        histogram.replicates[0] == report.significant
        and histogram.replicates.sum() == 10_000
    )
    assert histogram.replicates.between(350, 650).all()
    assert pd.read_parquet(f"{output}/aa_ctr_histogram")["count"].sum() == 20_000


def test_bootstrap_replicates_match_poisson_weighted_moments(spark, medium_tables):
    replicates = comparisons.poisson_bootstrap(spark, medium_tables).toPandas()
    for group in (1, 2):
        units = query_group_user_metrics(medium_tables, AB_START, AB_END, group)
        samples = replicates[replicates.exp_group == group]
        std_error = standard_error(units)
        observed_ctr = units.likes.sum() / units.views.sum()
        views_std = math.sqrt((units.views**2).sum())
        assert sorted(samples.replicate) == list(range(2000))
        assert set(samples.observed_ctr) == {observed_ctr}
        assert samples.ctr.mean() == pytest.approx(observed_ctr, abs=0.1 * std_error)
        assert samples.ctr.std() == pytest.approx(std_error, rel=0.07)
        assert samples.weighted_views.mean() == pytest.approx(
            units.views.sum(), abs=0.1 * views_std
        )
        assert samples.weighted_views.std() == pytest.approx(views_std, rel=0.07)


def test_bootstrap_interval_matches_delta_method(spark, medium_tables):
    intervals = comparisons.bootstrap_difference(spark, medium_tables).collect()
    assert {row[:2] for row in intervals} == {(1, 2), (0, 3)}
    for row in intervals:
        groups = [
            query_group_user_metrics(medium_tables, AB_START, AB_END, group)
            for group in row[:2]
        ]
        std_error = math.hypot(*map(standard_error, groups))
        control_ctr, treatment_ctr = (
            units.likes.sum() / units.views.sum() for units in groups
        )
        assert row.observed_diff == pytest.approx(treatment_ctr - control_ctr)
        expected_ci = row.observed_diff + np.array([-1.96, 1.96]) * std_error
        assert (row.ci_low, row.ci_high) == pytest.approx(
            expected_ci, abs=0.3 * std_error
        )
        assert row.crosses_zero == (row.ci_low <= 0 <= row.ci_high)
        prob_positive = math.erfc(-row.observed_diff / std_error / math.sqrt(2)) / 2
        assert row.share_positive == pytest.approx(prob_positive, abs=0.04)


def count_random_split_rejections(units: pd.DataFrame, lift: float) -> Counter:
    """Count significant results per method over 1,000 splits, randomizing each unit independently."""
    rejections = Counter()
    rng = np.random.default_rng(0)
    lifted = units.assign(likes=units.likes * (1 + lift), ctr=units.ctr * (1 + lift))
    for _ in range(1000):
        in_control = rng.random(len(units)) < 0.5
        arms = units[in_control], lifted[~in_control]
        ctrs = [arm.likes.sum() / arm.views.sum() for arm in arms]
        methods = {
            "raw": [arm.ctr.dropna() for arm in arms],
            "smoothed": [
                (arm.likes + 5 * ctr) / (arm.views + 5) for arm, ctr in zip(arms, ctrs)
            ],
            "linearized": [arm.likes - ctrs[0] * arm.views for arm in arms],
        }
        for method, (a, b) in methods.items():
            rejections[method] += abs(a.mean() - b.mean()) >= 1.962 * math.hypot(
                a.sem(), b.sem()
            )
    return rejections


def test_resplit_false_positive_rates_match_per_unit_randomization(
    spark, medium_tables
):
    units = pd.concat(
        query_group_user_metrics(medium_tables, AA_START, AA_END, group)
        for group in (2, 3)
    )
    rejections = count_random_split_rejections(units, lift=0)
    rates = comparisons.aa_method_calibration(spark, medium_tables).collect()
    assert {row.method for row in rates} == set(rejections)
    for row in rates:
        assert row.users == (units.ctr.count() if row.method == "raw" else len(units))
        assert row.false_positive_rate == row.significant / 1000
        assert row.significant == pytest.approx(rejections[row.method], abs=50)


def test_power_matches_per_unit_randomization(spark, medium_tables):
    units = pd.concat(
        query_group_user_metrics(medium_tables, AA_START, AA_END, group)
        for group in (2, 3)
    )
    power = (
        comparisons.aa_method_power(spark, medium_tables).toPandas().sort_values("lift")
    )
    for method, rejections in count_random_split_rejections(units, lift=0.1).items():
        curve = power[power.method == method].set_index("lift").power
        assert curve[0.1] == pytest.approx(rejections / 1000, abs=0.07)
        assert curve[0.01] < curve[0.1] < curve[0.2]


def test_lift_is_always_detected_when_user_variance_is_low(spark, tmp_path):
    rows = [
        row
        for user in range(60)
        for row in [view(user)] * (100 + user % 2) + [like(user)] * 9
    ]
    source = append_rows(
        tmp_path, feed_actions=[*rows, view(None), view(99, action=None)]
    )
    power = comparisons.aa_method_power(
        spark, source, DAY, DAY, (1, 2), lifts=[-0.2, 0.2]
    )
    assert {(row.method, row.users, row.power) for row in power.collect()} == {
        ("raw", 60, 1.0),
        ("smoothed", 61, 1.0),
        ("linearized", 61, 1.0),
    }


def test_ab_report_matches_individual_test_results(spark, medium_tables, tmp_path):
    def query_expected(sql: str) -> dict:
        comparison_sql = f"""
            SELECT * FROM ({sql}) JOIN experiments USING (experiment_id)
            WHERE start_date = '{AB_START}' AND control_group = 1 AND treatment_group = 2"""
        return run_duckdb(comparison_sql, medium_tables).to_pylist()[0]

    report = comparisons.ab_report(spark, medium_tables, output=str(tmp_path)).first()
    lift = query_expected(experiments_sql.LIFT_INTERVAL)
    buckets = query_expected(experiments_sql.BUCKET_TESTS)
    assert report[:7] == pytest.approx(
        (
            lift["ctr_control"],
            lift["ctr_treatment"],
            query_expected(experiments_sql.WELCH_TEST)["p_value"],
            query_expected(experiments_sql.RANK_SUM_TEST)["p_value"],
            query_expected(
                f"FROM ({experiments_sql.SMOOTHED_TEST}) WHERE population = 'own'"
            )["p_value"],
            buckets["p_welch"],
            buckets["p_mann_whitney"],
        )
    )
    assert report.bootstrap_diff == pytest.approx(lift["diff"], abs=0.002)
    assert report.p_bootstrap < 1e-12
    histogram_totals = (
        pd.read_parquet(tmp_path / "ab_histograms").groupby("metric")["count"].sum()
    )
    units = pd.concat(
        query_group_user_metrics(medium_tables, AB_START, AB_END, group)
        for group in (1, 2)
    )
    assert histogram_totals.to_dict() == {
        "ctr": units.ctr.count(),
        "smoothed": len(units),
        "bootstrap": 4000,
        "bootstrap_diff": 2000,
    }


def test_reports_return_default_rows_for_empty_input(spark, empty_tables):
    def collect_rows(job) -> list[tuple]:
        return sorted(map(tuple, job(spark, empty_tables).collect()))

    assert collect_rows(comparisons.aa_report) == [(0, 0, 0, 0, 10_000, 0, 0.0, True)]
    assert collect_rows(comparisons.ab_report) == [(None,) * 9]
    assert collect_rows(comparisons.bootstrap_difference) == [
        (0, 3, *[None] * 5),
        (1, 2, *[None] * 5),
    ]
    assert [row[1:] for row in collect_rows(comparisons.aa_method_calibration)] == [
        (0, 0, 0.0)
    ] * 3
    assert [row[-1] for row in collect_rows(comparisons.aa_pvalue_histogram)] == [
        0
    ] * 20
    assert (
        collect_rows(comparisons.poisson_bootstrap)
        == collect_rows(comparisons.sample_exact)
        == []
    )


def test_comparison_is_null_when_group_has_no_views(spark, odd_tables):
    report = comparisons.ab_report(spark, odd_tables, groups=(1, 5)).first()
    assert report.ctr_control > 0 and report[1:] == (None,) * 8
    interval = comparisons.bootstrap_difference(
        spark, odd_tables, pairs=[(5, 1)]
    ).first()
    assert interval[2:] == (None,) * 5
