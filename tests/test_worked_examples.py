"""Tests that compare job output on small synthetic datasets with hand-computed results."""

import math
from datetime import date, datetime
from statistics import mean, stdev, variance

import numpy as np
import pytest

from feedgauge.jobs import comparisons, experiments, reports, slices, users
from tests.building import append_rows, make_experiment, like, make_message, view

WEEK_AGO, DAY_AGO, DAY = (date(2023, 1, day) for day in (7, 13, 14))
EVENT_DATE_FILTER = "event_date = '2023-01-14'"


def at(day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2023-01-{day_and_time}")


def assert_rows(df, *expected: tuple) -> None:
    """Assert that the rows match in any order, comparing double columns approximately."""
    double_mask = [dtype == "double" for _, dtype in df.dtypes]

    def select_values(row: tuple, is_double: bool) -> list:
        return [
            value
            for value, flag in zip(row, double_mask, strict=True)
            if flag == is_double
        ]

    row_lists = [df.collect(), expected]
    row_lists = [
        sorted(rows, key=lambda row: str(select_values(row, False)))
        for rows in row_lists
    ]
    for actual_row, expected_row in zip(*row_lists, strict=True):
        assert select_values(actual_row, False) == select_values(expected_row, False)
        assert select_values(actual_row, True) == pytest.approx(
            select_values(expected_row, True)
        )


@pytest.fixture(scope="module")
def app(tmp_path_factory) -> str:
    """Write sample feed and message tables and return their location.

    Users 1 to 3 use the feed, user 0 only uses the messenger and user 9 only receives messages.
    User 2's age changes from 59 to 62.
    """
    user2_profile = {"gender": 1, "age": 62, "os": "Android"}
    feed = [
        view(1, at("07 12:00")),
        like(1, at("07 12:00")),
        *[view(1, at("13 12:00"))] * 2,
        view(1, at("14 10:00")),
        like(1, at("14 10:01")),
        view(1, at("14 10:05"), post_id=2),
        view(2, at("13 12:00"), post_id=4, **user2_profile | {"age": 59}),
        like(2, at("14 09:00"), post_id=2, **user2_profile),
        view(2, at("14 09:30"), post_id=2, **user2_profile),
        like(2, at("14 09:40"), post_id=3, **user2_profile),
        view(3, post_id=2, age=15, os=None, loaded_at=at("15 12:00")),
        view(None, post_id=None, action="share", gender=2, loaded_at=at("14 11:59")),
    ]
    messages = [
        *[make_message(1, 2)] * 2,
        make_message(1, 9),
        make_message(2, 1, **user2_profile),
        make_message(2, None, **user2_profile),
        make_message(0, 1, at("13 12:00"), gender=1),
        make_message(0, 0, at("14 13:00"), gender=1),
    ]
    return append_rows(
        tmp_path_factory.mktemp("app"), feed_actions=feed, message_actions=messages
    )


def test_message_statistics(spark, app):
    senders = [(DAY, 0, 1, 1, 1, 1), (DAY, 1, 3, 1, 2, 1), (DAY, 2, 2, 2, 1, 1)]
    senders += [(DAY_AGO, 0, 1, 0, 1, 0)]
    receivers = [(DAY_AGO, 1, 0, 1, 0, 1), (DAY, 9, 0, 1, 0, 1)]
    assert_rows(users.message_stats_daily(spark, app), *senders, *receivers)
    assert_rows(users.sender_stats_daily(spark, app), *senders)
    assert_rows(
        users.activity_preview(spark, app, rows=2), (0, 1, 1, 1, 1), (1, 3, 1, 2, 1)
    )
    assert_rows(
        users.message_only_users(spark, app), (0, 2, 2, at("13 12:00"), at("14 13:00"))
    )


def test_users_of_both_products(spark, app):
    user1_stats = (2, 1, 1, 3, 1, 2)
    user2_stats = (1, 2, 2, 2, 1, 1)
    assert_rows(
        users.user_activity_both(spark, app),
        (DAY, 1, *user1_stats),
        (DAY, 2, *user2_stats),
    )
    assert_rows(
        slices.daily_slices_both(spark, app),
        (DAY, "gender", "female", *user1_stats),
        (DAY, "gender", "male", *user2_stats),
        (DAY, "age", "adult", 3, 3, 3, 5, 2, 3),
        (DAY, "os", "iOS", *user1_stats),
        (DAY, "os", "Android", *user2_stats),
    )
    overlap = [
        (WEEK_AGO, 1, 0, 1, 0, 0),
        (DAY_AGO, 3, 0, 2, 1, 0),
        (DAY, 5, 2, 1, 1, 1),
    ]
    assert_rows(users.product_overlap_daily(spark, app), *overlap)


def test_profile_history_and_point_in_time_slices(spark, app):
    assert_rows(
        users.profile_history(spark, app),
        (0, at("13 12:00"), None, "male", "adult", "iOS"),
        (1, at("07 12:00"), None, "female", "adult", "iOS"),
        (2, at("13 12:00"), at("14 09:00"), "male", "adult", "Android"),
        (2, at("14 09:00"), None, "male", "old", "Android"),
        (3, at("14 12:00"), None, "female", "young", None),
    )
    assert_rows(
        slices.slices_profile_as_of(spark, app)
        .filter(EVENT_DATE_FILTER)
        .drop("event_date", "dimension"),
        ("female", 2, 3, 1, 1, 3, 1, 2),
        ("male", 2, 1, 2, 3, 3, 2, 2),
        ("young", 1, 1, 0, 0, 0, 0, 0),
        *[(label, 2, 2, 1, 2, 4, 2, 3) for label in ("adult", "iOS")],
        *[(label, 1, 1, 2, 2, 2, 1, 1) for label in ("old", "Android")],
    )


def test_weekly_cube_counts_distinct_users_per_subtotal(spark, app):
    cube_df = slices.slices_cube_weekly(spark, app).filter("week_start = '2023-01-09'")
    assert_rows(
        cube_df.filter("dimensions IN ('all', 'age', 'gender+os')").drop("week_start"),
        ("all", None, None, None, 3, 7, 3, 3 / 7),
        ("age", None, "young", None, 1, 1, 0, 0.0),
        ("age", None, "adult", None, 2, 5, 1, 0.2),
        ("age", None, "old", None, 1, 1, 2, 2.0),
        ("gender+os", "female", None, "iOS", 1, 4, 1, 0.25),
        ("gender+os", "female", None, None, 1, 1, 0, 0.0),
        ("gender+os", "male", None, "Android", 1, 2, 2, 1.0),
    )


def test_period_changes_compare_calendar_days(spark, app):
    metric_cols = ["metric", "value", "day_change", "week_change"]
    changes_df = reports.kpi_period_changes(spark, app)
    after_gap_df = changes_df.filter("event_date = '2023-01-13' AND metric = 'dau'")
    assert_rows(after_gap_df.select(metric_cols), ("dau", 2, None, None))
    assert_rows(
        changes_df.filter(EVENT_DATE_FILTER).select(metric_cols),
        *[(metric, 3, 0.5, 2) for metric in ("dau", "posts")],
        ("likes", 3, None, 2),
        ("views", 4, 1 / 3, 3),
        ("ctr", 75, None, -0.25),
        ("lpu", 1, None, 0),
    )
    segment_df = reports.kpi_report_by_segment(spark, app).filter(
        "dimension_value = 'female'"
    )
    assert_rows(
        segment_df.filter(EVENT_DATE_FILTER).select(metric_cols),
        *[(metric, 2, 1, 1) for metric in ("dau", "posts")],
        ("likes", 1, None, 0),
        ("views", 3, 0.5, 2),
        ("ctr", 100 / 3, None, -2 / 3),
        ("lpu", 0.5, None, -0.5),
    )
    assert_rows(
        reports.messenger_kpis(spark, app)
        .filter(EVENT_DATE_FILTER)
        .select(metric_cols),
        ("messages", 6, 5, None),
        ("senders", 3, 2, None),
        ("receivers", 4, 3, None),
        ("messages_per_sender", 2, 1, None),
        ("conversations", 2, 1, None),
        ("answered", 1, None, None),
    )


def test_audience_metrics_handle_inactive_weeks(spark, tmp_path):
    visits = [(1, 2), (2, 2), (1, 8), (1, 16), (3, 16), (3, 30)]
    source = append_rows(
        tmp_path,
        feed_actions=[view(user_id, at(f"{day:02}")) for user_id, day in visits],
    )
    d2, d8, d9, d16, d23, d30 = (date(2023, 1, day) for day in (2, 8, 9, 16, 23, 30))
    assert_rows(
        reports.rolling_active_users(spark, source),
        (d2, 2, 2, 2, 2, 1.0),
        (d8, 1, 2, 2, 0, 0.5),
        (d16, 2, 2, 3, 1, 2 / 3),
        (d30, 1, 1, 2, 0, 0.5),
    )
    assert_rows(
        reports.retention_cohorts(spark, source),
        (d2, 0, 2, 2, 1.0),
        *[(d2, days, 2, 1, 0.5) for days in (6, 14)],
        *[(d16, days, 1, 1, 1.0) for days in (0, 14)],
    )
    assert_rows(
        reports.weekly_growth_accounting(spark, source),
        (d2, 2, 2, 0, 0, 0),
        *[(week, 0, 0, 0, 0, 2) for week in (d9, d23)],
        (d16, 2, 1, 0, 1, 0),
        (d30, 1, 0, 0, 1, 0),
    )


def test_activation_funnel_requires_ordered_steps_within_one_week(spark, tmp_path):
    feed = [view(user_id, at("01 00:00")) for user_id in (1, 2, 3, 4)]
    feed += [like(1, at("01 00:01")), like(2, at("01 00:03"))]
    feed += [like(3, at("01 00:00")), like(4, at("08 00:00:01"))]
    messages = [
        make_message(1, 7, at("01 00:01")),
        make_message(1, 8, at("01 00:10")),
        make_message(8, 1, at("01 00:10")),
        make_message(7, 1, at("01 00:20")),
        make_message(8, 1, at("08 00:00")),
        make_message(2, 2, at("01 00:10")),
    ]
    source = append_rows(tmp_path, feed_actions=feed, message_actions=messages)
    steps = [(1, 4, 1, 0), (2, 2, 0.5, 120), (3, 1, 0.25, 600), (4, 1, 0.25, 604_800)]
    assert_rows(reports.activation_funnel(spark, source).drop("cohort_date"), *steps)


def welch_t_test(control: list[float], treatment: list[float]) -> tuple[float, float]:
    """Return Welch's t-statistic and two-sided p-value.

    The p-value is integrated numerically: the angle x = atan(t / sqrt(dof)) has a density
    proportional to cos(x) ** (dof - 1).
    """
    a, b = (variance(sample) / len(sample) for sample in (control, treatment))
    t = (mean(control) - mean(treatment)) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a**2 / (len(control) - 1) + b**2 / (len(treatment) - 1))

    def integrate_tail(angle: float) -> float:
        angles = np.linspace(angle, math.pi / 2, 2_000_001)
        return (np.cos(angles[1::2]) ** (dof - 1)).mean() * (math.pi / 2 - angle)

    return t, integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)


@pytest.fixture(scope="module")
def trial(tmp_path_factory) -> str:
    """Write the tables for a sample experiment and return their location.

    CTR is 5 / 10 in control and 6 / 30 in treatment. User 3 is in both groups; user 1 is male.
    """
    user_stats = [(1, 1, 5, 1), (1, 2, 5, 3), (1, 3, 0, 1)]
    user_stats += [(2, 3, 5, 0), (2, 4, 5, 1), (2, 5, 15, 4), (2, 6, 5, 1)]
    feed = [
        make_event(
            user_id, at(f"02 0{group}:00"), exp_group=group, gender=int(user_id == 1)
        )
        for group, user_id, views, likes in user_stats
        for make_event in [view] * views + [like] * likes
    ]
    message_pairs = [(1, 4), (1, 4), (1, 2), (3, 9), (9, 8), (4, 4)]
    return append_rows(
        tmp_path_factory.mktemp("trial"),
        feed_actions=[*feed, view(7, at("08"))],
        message_actions=[
            *(make_message(*pair, at("03")) for pair in message_pairs),
            make_message(1, 4, at("08")),
        ],
        experiments=[make_experiment(1, "2023-01-01", "2023-01-07", 1, 2)],
    )


def test_group_summary_and_balance_checks(spark, trial):
    assert_rows(
        experiments.group_summary(spark, trial),
        (1, "control", 1, 3, 2, 5, 10, 0.5, 0.4),
        (1, "treatment", 2, 4, 4, 6, 30, 0.2, 1 / 6),
    )
    expected_ratio_check = (1, 3, 4, 1 / 7, math.erfc(math.sqrt(1 / 14)), False)
    assert_rows(experiments.sample_ratio_check(spark, trial), expected_ratio_check)
    assert_rows(
        experiments.group_balance(spark, trial).drop("experiment_id", "dimension"),
        ("female", 2, 4, 2 / 3, 1, 1),
        ("male", 1, 0, 1 / 3, 0, -1),
        *[(label, 3, 4, 1, 1, None) for label in ("adult", "iOS")],
    )
    expected_crossover = (1, 3, 1, 5, at("02 01:00"), at("02 02:00"))
    assert_rows(experiments.crossover_users(spark, trial), expected_crossover)


def test_smoothed_linearized_and_bucket_tests(spark, trial):
    own_prior_ctrs = [0.35, 0.55, 0.7], [0.1, 0.2, 0.25, 0.2]
    pooled_ctrs = [*own_prior_ctrs[0], 0.25, 0.35, 0.325, 0.35], [
        0.2,
        0.4,
        0.4,
        *own_prior_ctrs[1],
    ]
    assert_rows(
        experiments.smoothed_ttest(spark, trial),
        (1, "own", 3, 4, *welch_t_test(*own_prior_ctrs)),
        (1, "pooled", 7, 7, *welch_t_test(*pooled_ctrs)),
    )
    raw_ctrs = [0.2, 0.6], [0, 0.2, 4 / 15, 0.2]
    linearized_likes = [-1.5, 0.5, 1], [-2.5, -1.5, -3.5, -1.5]
    assert_rows(
        comparisons.linearization_report(spark, trial),
        (0, 3, 0, 0, *[None] * 5),
        (1, 2, 3, 4, 0.5, *welch_t_test(*raw_ctrs), *welch_t_test(*linearized_likes)),
    )
    # Users 3 and 5 share a bucket, with 4 likes in 20 views. U is 4.5 of 6, and four values tie.
    z = (4.5 - 3 - 0.5) / math.sqrt(6 / 12 * (6 - 60 / 20))
    expected = (
        1,
        2,
        3,
        *welch_t_test([0.2, 0.6], [0.2] * 3),
        4.5,
        math.erfc(z / math.sqrt(2)),
    )
    assert_rows(experiments.bucket_tests(spark, trial), expected)


def test_guardrail_metrics_and_message_spillover(spark, trial):
    samples = {
        "likes": ([1, 3, 1], [0, 1, 4, 1]),
        "views": ([5, 5, 0], [5, 5, 15, 5]),
        "messages_sent": ([3, 0, 1], [1, 1, 0, 0]),
        "messages_received": ([0, 1, 0], [0, 3, 0, 0]),
        "users_sent": ([2, 0, 1], [1, 1, 0, 0]),
        "users_received": ([0, 1, 0], [0, 2, 0, 0]),
    }
    rows = [
        (1, metric, 3, 4, *map(mean, groups), *welch_t_test(*groups))
        for metric, groups in samples.items()
    ]
    assert_rows(experiments.guardrail_scorecard(spark, trial), *rows)
    assert_rows(
        experiments.message_spillover(spark, trial),
        (1, "control", "treatment", 2, 1, 2 / 3),
        (1, "control", "control", 1, 1, 1 / 3),
        (1, "both", "outside", 1, 1, 1.0),
    )


def test_sample_size_estimate_pools_groups(spark, trial):
    stddev = stdev([-0.375, 1.625, -0.375, -0.375, -0.125, -0.375]) / (40 / 6)
    required_size = 2 * (2.801585 * stddev / (0.05 * 0.275)) ** 2
    sizes_df = comparisons.experiment_sample_size(spark, trial, date(2023, 1, 1))
    sizes_df = sizes_df.filter("test_days < 3")
    assert_rows(
        sizes_df, (1, 0, None, None, None), (2, 6, 0.275, stddev, required_size)
    )
