import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.operators.histograms import histogram, pvalue_histogram
from feedgauge.operators.ratio_metrics import linearized_ttest
from feedgauge.operators.significance import (
    false_positive_rate,
    mann_whitney,
    welch_ttest,
    with_adjusted_p,
)

GROUP_FLAGS_SCHEMA = "experiment_id long, in_control boolean, in_treatment boolean"


def make_samples(spark, control, treatment):
    rows = [(1, True, False, value) for value in control]
    rows += [(1, False, True, value) for value in treatment]
    return spark.createDataFrame(rows, f"{GROUP_FLAGS_SCHEMA}, value double")


def make_p_values(spark, values):
    rows = [(1, value) for value in values]
    return spark.createDataFrame(rows, "experiment_id long, p_value double")


def test_welch_ttest_matches_known_values_and_is_symmetric(spark):
    low = [1.0, 2.0, 3.0, 4.0, 5.0, None]
    high = [2.0, 4.0, 6.0, 8.0, 10.0]
    result = welch_ttest(make_samples(spark, low, high), "value").first()
    swapped = welch_ttest(make_samples(spark, high, low), "value").first()
    assert (result.n_control, result.n_treatment) == (5, 5)
    assert result[-3:] == pytest.approx((-1.897367, 5.882353, 0.107531), abs=1e-6)
    assert (swapped.t_stat, swapped.p_value) == pytest.approx(
        (-result.t_stat, result.p_value)
    )


@pytest.mark.parametrize(
    "control, treatment",
    [([1.0], [1.0, 2.0]), ([], [1.0, 2.0]), ([0.1] * 49, [0.7] * 53)],
)
def test_welch_ttest_is_null_for_too_few_values_or_zero_variance(
    spark, control, treatment
):
    result = welch_ttest(
        make_samples(spark, control, treatment).repartition(16), "value"
    ).first()
    assert (result.t_stat, result.dof, result.p_value) == (None, None, None)


def test_mann_whitney_matches_known_values_with_ties(spark):
    samples_df = make_samples(
        spark, [1.0, 2.0, 2.0, 3.0, None], [2.0, 3.0, 4.0, 5.0, float("nan")]
    )
    result = mann_whitney(samples_df, "value").first()
    assert result[1:] == pytest.approx((4, 4, 2.5, 1.488351, 0.136658), abs=1e-6)


def test_mann_whitney_p_value_is_null_when_all_values_tie(spark):
    result = mann_whitney(make_samples(spark, [1.0] * 3, [1.0] * 4), "value").first()
    assert (result.u_stat, result.z, result.p_value) == (6.0, None, None)


float_lists = st.lists(
    st.floats(allow_nan=False) | st.sampled_from([0.0, 0.5]), min_size=5
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(float_lists, float_lists)
def test_u_statistic_matches_pairwise_comparison_count(spark, control, treatment):
    expected_u = sum((a > b) + (a == b) / 2 for a in control for b in treatment)
    assert (
        mann_whitney(make_samples(spark, control, treatment), "value").first().u_stat
        == expected_u
    )


def test_bimodal_treatment_is_detected_by_mann_whitney_but_not_welch(spark):
    gauss = random.Random(1).gauss
    control = [gauss(0.2, 0.03) for _ in range(1500)]
    treatment = [gauss(mu, 0.03) for mu in (0.1, 0.1, 0.4) for _ in range(500)]
    samples_df = make_samples(spark, control, treatment)
    assert welch_ttest(samples_df, "value").first().p_value > 0.2
    assert mann_whitney(samples_df, "value").first().p_value < 1e-9


def test_linearized_ttest_avoids_long_overflow_when_squaring_counts(spark):
    control = [(10**9, 10**10), (3 * 10**9, 10**10), (1, 9)]
    treatment = [(5, 10), (7, 10), (0, 4)]
    rows = [(1, True, False, *counts) for counts in control]
    rows += [(1, False, True, *counts) for counts in treatment]
    result = linearized_ttest(
        spark.createDataFrame(rows, f"{GROUP_FLAGS_SCHEMA}, likes long, views long")
    ).first()
    a, b = (
        np.array(group) @ [1, -result.ctr_control] for group in (control, treatment)
    )
    expected = (a.mean() - b.mean()) / np.sqrt((a.var(ddof=1) + b.var(ddof=1)) / 3)
    assert result.t_stat == pytest.approx(expected, rel=1e-5, abs=0)


def test_p_value_equal_to_alpha_is_significant_and_null_is_not(spark):
    result = false_positive_rate(
        make_p_values(spark, [0.01, 0.05, 0.051, None])
    ).first()
    assert (result.replicates, result.significant, result.false_positive_rate) == (
        4,
        2,
        0.5,
    )


def test_adjusted_p_values_are_monotonic_and_skip_nulls(spark):
    adjusted_df = with_adjusted_p(
        make_p_values(spark, [None, 0.01, 0.03, 0.03, 0.035, 0.9])
    )
    adjusted = [row.p_adjusted for row in adjusted_df.orderBy("p_value").collect()]
    assert adjusted == pytest.approx([None, 0.04375, 0.04375, 0.04375, 0.04375, 0.9])


@pytest.mark.parametrize(
    "values, counts",
    [([0.0, 0.5, 1.0, None], {1: 1, 2: 2}), ([3.0, 3.0], {1: 2}), ([None], {})],
)
def test_histogram_last_bin_includes_upper_bound(spark, values, counts):
    bins_df = histogram(
        make_samples(spark, values, []), "value", ["experiment_id"], 1, bins=2
    )
    assert dict(bins_df.select("bin", "count").collect()) == counts


def test_p_value_histogram_keeps_empty_bins(spark):
    bins_df = pvalue_histogram(make_p_values(spark, [0.0, 0.05, 1.0, None]))
    assert bins_df.count() == 20
    non_empty_df = bins_df.filter(F.col("replicates") > 0).select("bin", "replicates")
    assert dict(non_empty_df.collect()) == {1: 1, 2: 1, 20: 1}
