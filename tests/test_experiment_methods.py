"""Test each variant of the CTR test on synthetic users with known behaviour."""

from datetime import date, timedelta
from fractions import Fraction
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from feedgauge.jobs import experiments
from feedgauge.operators.ratio_metrics import lift_interval, linearized_ttest
from feedgauge.operators.timelines import cumulative_linearized_ttest, sequential_test
from feedgauge.operators.variance_reduction import preperiod_adjusted_ttest
from tests.building import append_rows, make_experiment, like, view

WEEK_LONG_EXPERIMENTS = [make_experiment(1, "2023-01-08", "2023-01-14", 1, 2)]


def visit(user_id: int, day: date | str, views: int, likes: int) -> list[dict]:
    """Build a user's events for one day, assigning even IDs to control and odd IDs to treatment."""
    fields = {"time": str(day), "exp_group": 1 + user_id % 2}
    return [view(user_id, **fields)] * views + [like(user_id, **fields)] * likes


def simulate_experiment_days(spark, effect: float):
    """Simulate 300 experiments, each running for 20 days with 40 new users per day."""
    like_exprs = [f"int(rand({seed}) < 0.3 + {effect} * (id % 2))" for seed in range(5)]
    return spark.range(300 * 20 * 40, numPartitions=1).selectExpr(
        "id DIV 800 AS experiment_id",
        "int(id % 2) AS exp_group",
        "id % 2 = 0 AS in_control",
        "id % 2 = 1 AS in_treatment",
        "id AS user_id",
        "DATE '2023-01-01' + int(id DIV 40 % 20) AS event_date",
        f"{' + '.join(like_exprs)} AS likes",
        "5 AS views",
    )


def share_ever_significant(results) -> float:
    rejections = results.groupBy("experiment_id").agg(
        (F.min("p_value") <= 0.05).cast("int").alias("fired")
    )
    return rejections.agg(F.avg("fired")).first()[0]


def test_daily_peeking_inflates_false_positives_for_ttest_but_not_sequential_test(
    spark,
):
    no_effect = simulate_experiment_days(spark, effect=0)
    with_effect = simulate_experiment_days(spark, effect=0.08)
    assert share_ever_significant(cumulative_linearized_ttest(no_effect)) > 0.15
    assert share_ever_significant(sequential_test(no_effect, effect_size=0.05)) <= 0.05
    assert share_ever_significant(sequential_test(with_effect, effect_size=0.05)) > 0.9


def test_capping_removes_ctr_bias_from_bot_account(spark, tmp_path):
    rows = [
        row
        for user in range(400)
        for row in visit(user, "2023-01-09", 10, 2 + user // 2 % 3)
    ]
    rows += visit(1000, "2023-01-09", 20_000, 0)
    source = append_rows(tmp_path, feed_actions=rows, experiments=WEEK_LONG_EXPERIMENTS)
    assert experiments.linearized_ttest(spark, source).first().ctr_control < 0.03
    capped = experiments.capped_ctr_test(spark, source).first()
    assert (capped.view_cap, capped.capped_users) == (10, 1)
    assert capped.ctr_control == pytest.approx(capped.ctr_treatment, rel=0.01)


def test_preperiod_adjustment_detects_effect_masked_by_user_variance(spark, tmp_path):
    rows = []
    for user in range(100):
        baseline, effect = user // 2 % 15, user % 4 == 1
        rows += visit(user, "2023-01-05", 20, baseline) + visit(
            user, "2023-01-09", 20, baseline + effect
        )
    source = append_rows(tmp_path, feed_actions=rows, experiments=WEEK_LONG_EXPERIMENTS)
    adjusted = experiments.preperiod_adjusted_test(spark, source).first()
    assert experiments.linearized_ttest(spark, source).first().p_value > 0.3
    assert adjusted.theta == pytest.approx(1, abs=0.02)
    assert adjusted.variance_ratio < 0.02 and adjusted.p_value < 1e-6


def test_novelty_effect_is_detected_with_staggered_entry(spark, tmp_path):
    rows = []
    for user in range(40):
        entry_date = date(2023, 1, 8) + timedelta(user // 2 % 4)
        for day, extra_likes in enumerate((4, 2, 0)):
            rows += visit(
                user, entry_date + timedelta(day), 10, 2 + extra_likes * (user % 2)
            )
    source = append_rows(tmp_path, feed_actions=rows, experiments=WEEK_LONG_EXPERIMENTS)
    effects = (
        experiments.novelty_effect(spark, source)
        .select("exposure_day", "diff")
        .collect()
    )
    assert dict(effects) == pytest.approx({0: 0.4, 1: 0.2, 2: 0})


def test_sequential_test_returns_null_when_undefined(spark, tmp_path):
    source = append_rows(
        tmp_path,
        feed_actions=visit(2, "2023-01-09", 5, 1),
        experiments=WEEK_LONG_EXPERIMENTS,
    )
    assert experiments.sequential_test(spark, source).first()[2:] == (None,) * 4


@pytest.mark.parametrize("views", [10**9, 10**11])
def test_high_volume_user_at_group_ctr_causes_no_precision_loss(spark, views):
    control = [(n % 7 + n % 3, 10 + n % 13, n % 7, 11) for n in range(500)]
    treatment = [
        (n % 7 + n % 3 + (n % 9 == 0), 10 + n % 13, n % 7, 11) for n in range(500)
    ]
    likes = views * sum(unit[0] for unit in control) // sum(unit[1] for unit in control)
    arms = [[*control, (likes, views, likes, views)], treatment]
    units = spark.createDataFrame(
        [(arm, user, *unit) for arm in (0, 1) for user, unit in enumerate(arms[arm])],
        "exp_group int, user_id long, likes long, views long, past_likes long, past_views long",
    ).selectExpr(
        "*",
        "1L AS experiment_id",
        "exp_group = 0 AS in_control",
        "exp_group = 1 AS in_treatment",
        "DATE '2023-01-01' AS event_date",
    )

    def expected_t_stat(sample_a: list[Fraction], sample_b: list[Fraction]):
        diff_variance = variance(sample_a) / len(sample_a) + variance(sample_b) / len(
            sample_b
        )
        return pytest.approx(
            float(mean(sample_a) - mean(sample_b)) / diff_variance**0.5, rel=1e-7
        )

    ctrs = [
        Fraction(sum(unit[0] for unit in arm), sum(unit[1] for unit in arm))
        for arm in arms
    ]
    outcomes, covariates = (
        [[u[i] - ctrs[0] * u[i + 1] for u in arm] for arm in arms] for i in (0, 2)
    )
    assert linearized_ttest(units).first().t_stat == expected_t_stat(*outcomes)
    assert cumulative_linearized_ttest(units).first().t_stat == expected_t_stat(
        *outcomes
    )

    ctr_variances = (
        len(arm)
        * variance(u[0] - ctr * u[1] for u in arm)
        / sum(u[1] for u in arm) ** 2
        for arm, ctr in zip(arms, ctrs)
    )
    assert lift_interval(units).first().std_error == pytest.approx(
        sum(ctr_variances) ** 0.5, rel=1e-7
    )

    xs = covariates[0] + covariates[1]
    ys = outcomes[0] + outcomes[1]
    theta = (variance(map(sum, zip(xs, ys))) - variance(xs) - variance(ys)) / (
        2 * variance(xs)
    )
    adjusted = (
        [y - theta * x for y, x in zip(*arm)] for arm in zip(outcomes, covariates)
    )
    assert preperiod_adjusted_ttest(units).first().t_stat == expected_t_stat(*adjusted)
