"""Validate model fits against brute-force searches and predictions against holdout outcomes."""

import math
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from feedgauge.defaults import AB_END, AB_START
from feedgauge.jobs import models, users_sql
from feedgauge.jobs.shared_sql import EVENTS
from feedgauge.models import ctr_mixture
from feedgauge.models import segments as k_means
from feedgauge.models.uplift import evaluate_rollout
from tests.building import (
    append_rows,
    make_experiment,
    like,
    make_edge_case_events,
    view,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_group_user_metrics,
)

DAY = date(2023, 1, 14)
CUTOFF = datetime(2023, 1, 8)
ALL_GROUPS = range(10)
parametrize_typical_and_edge_cases = pytest.mark.parametrize(
    "tables", ["small_tables", "medium_tables", "odd_tables"]
)
parametrize_all_sizes = pytest.mark.parametrize(
    "tables", ["small_tables", "medium_tables", "large_tables", "odd_tables"]
)


def get_successes_and_trials(source: str, group: int) -> tuple[np.ndarray, np.ndarray]:
    units = query_group_user_metrics(source, AB_START, AB_END, group).dropna()
    return np.minimum(units.likes, units.views).to_numpy(), units.views.to_numpy()


def auc(scores: pd.Series, outcomes: pd.Series) -> float:
    positives = outcomes.sum()
    negatives = (~outcomes).sum()
    return (scores.rank()[outcomes].mean() - (positives + 1) / 2) / negatives


@parametrize_typical_and_edge_cases
def test_fitted_prior_is_no_worse_than_grid_search(spark, request, tables):
    source = request.getfixturevalue(tables)
    log_gamma = np.vectorize(math.lgamma)

    def log_beta(a, b):
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    def log_likelihood(likes, views, prior, alpha):
        a, b = alpha * prior, alpha * (1 - prior)
        return (log_beta(likes + a, views - likes + b) - log_beta(a, b)).sum()

    fits = models.smoothing_prior_fit(spark, source, groups=ALL_GROUPS).collect()
    assert len(fits) >= 5
    for fit in fits:
        data, multipliers = get_successes_and_trials(source, fit.exp_group), np.array(
            [0.99, 1, 1.01]
        )
        assert fit.users == len(data[0])
        assert 0.001 <= fit.prior_ctr <= 0.999 and 0.1 <= fit.alpha <= 1000
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(*data, fit.prior_ctr, fit.alpha)
        )
        priors = [
            *np.linspace(0.001, 0.999, 9),
            *np.clip(fit.prior_ctr * multipliers, 0.001, 0.999),
        ]
        alphas = [
            *np.geomspace(0.1, 1000, 9),
            *np.clip(fit.alpha * multipliers, 0.1, 1000),
        ]
        grid_max = max(
            log_likelihood(*data, prior, alpha) for prior in priors for alpha in alphas
        )
        assert fit.log_likelihood >= grid_max - 1e-8 * abs(grid_max)


@parametrize_all_sizes
def test_mixture_likelihood_matches_reference_expectation_maximization(
    spark, request, tables
):
    source = request.getfixturevalue(tables)

    def log_joint(likes, views, low_ctr, high_ctr, high_weight):
        return [
            math.log(max(weight, 1e-300))
            + likes * math.log(p)
            + (views - likes) * math.log1p(-p)
            for weight, p in ((1 - high_weight, low_ctr), (high_weight, high_ctr))
        ]

    fits = models.ctr_mixture_fit(spark, source, groups=ALL_GROUPS).collect()
    assert len(fits) >= 5
    for fit in fits:
        likes, views = get_successes_and_trials(source, fit.exp_group)
        ctrs, high_weight = (0.1, 0.4), 0.5
        for _ in range(3000):
            log_probs = log_joint(likes, views, *ctrs, high_weight)
            responsibilities = np.exp(log_probs - np.logaddexp(*log_probs))
            ctrs = np.clip(
                responsibilities @ likes / (responsibilities @ views), 1e-6, 1 - 1e-6
            )
            high_weight = responsibilities[1].mean()
        expected_log_likelihood = np.logaddexp(
            *log_joint(likes, views, *fit[2:5])
        ).sum()
        assert fit.users == len(views) and fit.low_ctr <= fit.high_ctr
        assert fit.log_likelihood == pytest.approx(expected_log_likelihood)
        assert fit.log_likelihood == pytest.approx(
            np.logaddexp(*log_probs).sum(), rel=1e-5
        )


def test_fit_raises_when_not_converged(spark, small_tables, monkeypatch):
    monkeypatch.setattr(ctr_mixture, "PASS_LIMIT", 2)
    monkeypatch.setattr(k_means, "STEP_LIMIT", 1)
    for job in (models.ctr_mixture_fit, models.user_behaviour_clusters):
        with pytest.raises(RuntimeError, match="did not"):
            job(spark, small_tables)


def test_fits_stay_in_bounds_when_ctr_is_zero_or_one(spark, tmp_path):
    rows = (
        [view(1)] * 5000
        + [view(2)]
        + [view(3, exp_group=2), like(3, exp_group=2)] * 5000
    )
    source = append_rows(tmp_path, feed_actions=rows)
    priors = sorted(models.smoothing_prior_fit(spark, source, DAY, DAY).collect())
    assert [fit.prior_ctr for fit in priors] == [0.001, 0.999]
    mixtures = models.ctr_mixture_fit(spark, source, DAY, DAY).collect()
    assert [fit.log_likelihood for fit in mixtures] == pytest.approx(
        [-0.005] * 2, abs=1e-5
    )


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_like_rate_model_outperforms_global_and_smoothed_ctr(spark, request, tables):
    users = models.like_rate_model(spark, request.getfixturevalue(tables)).toPandas()
    global_ctr = users.likes.sum() / users.views.sum()
    retained = users[users.later_views > 0]
    actual = (retained.later_likes / retained.later_views).clip(upper=1)
    predictions = (
        retained.predicted_ctr,
        global_ctr,
        (retained.likes + 5 * global_ctr) / (retained.views + 5),
    )
    model_mse, *baseline_mses = (
        ((prediction - actual) ** 2).mean() for prediction in predictions
    )
    assert users.predicted_ctr.between(0, 1).all()
    assert model_mse < min(baseline_mses)


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_return_model_has_higher_auc_than_active_days(spark, request, tables):
    users = models.user_return_model(spark, request.getfixturevalue(tables)).toPandas()
    assert auc(users.return_probability, users.returned) > auc(
        users.active_days, users.returned
    )
    assert users.return_probability.mean() == pytest.approx(
        users.returned.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "tables, allowed",
    [("small_tables", 1.1), ("medium_tables", 0.95), ("large_tables", 0.95)],
)
def test_forecast_error_against_seasonal_naive_baseline(
    spark, request, tables, allowed
):
    hourly = models.hourly_views_forecast(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    model_mae, naive_mae = (
        hourly[["forecast", "views_week_ago"]].sub(hourly.views, axis=0).abs().mean()
    )
    assert len(hourly) == 1008 and (hourly.forecast >= 0).all()
    assert model_mae < allowed * naive_mae


@pytest.mark.parametrize(
    "job, columns",
    [
        (models.like_rate_model, ["user_id", "predicted_ctr"]),
        (models.user_return_model, ["user_id", "return_probability"]),
        (models.hourly_views_forecast, ["gender", "age", "hour_start", "forecast"]),
    ],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, odd_tables, tmp_path, job, columns
):
    feed, messages = (
        [row for row in rows if row["time"] < CUTOFF]
        for rows in make_edge_case_events()
    )
    post_cutoff_rows = [like(1), view(999), view(2, os="new", age=70)]
    source = append_rows(
        tmp_path, feed_actions=feed + post_cutoff_rows, message_actions=messages
    )
    predictions = job(spark, source).select(columns)
    assert_same_rows(predictions.dropna(), job(spark, odd_tables).select(columns))


def test_counts_in_model_output_match_reference_sql(spark, odd_tables):
    history = "event_date < '2023-01-08'"
    holdout = "event_date BETWEEN '2023-01-08' AND '2023-01-14'"
    per_user = f"FROM feed GROUP BY user_id HAVING bool_or({history})"
    counts = ", ".join(
        f"count(*) FILTER ({period} AND action = '{action}') AS {prefix}{action}s"
        for prefix, period in (("", history), ("later_", holdout))
        for action in ("like", "view")
    )
    rates = models.like_rate_model(spark, odd_tables).drop("predicted_ctr")
    assert_matches_sql(
        rates, f"WITH {EVENTS} SELECT user_id, {counts} {per_user}", odd_tables
    )
    assert_matches_sql(
        models.user_return_model(spark, odd_tables).drop("return_probability"),
        f"""WITH {EVENTS} SELECT user_id,
            count(DISTINCT event_date) FILTER ({history} AND time >= '2023-01-01') AS active_days,
            bool_or({holdout}) AS returned {per_user}""",
        odd_tables,
    )
    hourly = models.hourly_views_forecast(spark, odd_tables).drop("forecast")
    assert_matches_sql(
        hourly.where("views + views_week_ago > 0"),
        f"""WITH {EVENTS}
            SELECT gender, age, date_trunc('hour', time) + to_days(ago) AS hour_start,
                   count(*) FILTER (ago = 0) AS views, count(*) FILTER (ago = 7) AS views_week_ago
            FROM (SELECT *, unnest([0, 7]) AS ago FROM feed WHERE action = 'view')
            WHERE event_date + ago BETWEEN '2023-01-08' AND '2023-01-14' GROUP BY ALL""",
        odd_tables,
    )
    sums = ", ".join(
        f"sum({name})::BIGINT AS {name}" for name in models.BEHAVIOUR_FEATURES
    )
    assert_matches_sql(
        models.user_behaviour_clusters(spark, odd_tables).drop("segment"),
        f"SELECT user_id, {sums} FROM ({users_sql.USER_ACTIVITY}) GROUP BY user_id",
        odd_tables,
    )


@pytest.mark.parametrize("rows", [[], [like(1, "2023-01-07")], [view(1, "2022-12-20")]])
def test_models_handle_empty_or_minimal_history(spark, tmp_path, rows):
    source = append_rows(tmp_path, feed_actions=rows)
    for job in (
        models.like_rate_model,
        models.user_return_model,
        models.user_behaviour_clusters,
    ):
        assert [0 <= row[-1] <= 1 for row in job(spark, source).collect()] == [
            True
        ] * len(rows)
    assert (
        models.hourly_views_forecast(spark, source).where("forecast >= 0").count()
        == 1008
    )
    for job in (
        models.smoothing_prior_fit,
        models.ctr_mixture_fit,
        models.treatment_uplift_model,
    ):
        assert job(spark, source).collect() == []


@parametrize_all_sizes
def test_clustering_cost_is_close_to_best_reference_kmeans_run(spark, request, tables):
    users = models.user_behaviour_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    points = np.log1p(
        users.sort_values("user_id")[list(models.BEHAVIOUR_FEATURES)].to_numpy()
    )
    segments = users.sort_values("user_id").segment.to_numpy()

    def run_kmeans_step(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1).sum()

    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        labels = (
            ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            labels, cost = run_kmeans_step(labels)
        costs.append(cost)
    nearest_labels, cost = run_kmeans_step(segments)
    assert set(segments) == set(range(5))
    assert (nearest_labels == segments).mean() > 0.98
    assert cost < 1.03 * min(costs)


def test_uplift_model_recovers_heterogeneous_treatment_effects(spark, tmp_path):
    rand = random.Random(0).random
    rows = [view(None)]
    for user in range(1200):
        group, age = 1 + user % 2, (15, 40)[user // 2 % 2]
        ctr = 0.3 + (group == 2) * (0.2 if age == 15 else -0.1)
        fields = {"exp_group": group, "age": age, "os": "iOS" if user % 3 else None}
        rows += [view(user, **fields)] * 20
        rows += [like(user, **fields) for _ in range(20) if rand() < ctr]
    experiment_rows = [
        make_experiment(group, str(DAY), str(DAY), 1, group) for group in (2, 7)
    ]
    source = append_rows(tmp_path, feed_actions=rows, experiments=experiment_rows)
    users = models.treatment_uplift_model(spark, source).toPandas()
    assert users[users.experiment_id == 7].uplift.isna().all()
    scored = users[users.experiment_id == 2]
    is_young = scored.user_id // 2 % 2 == 0
    assert len(scored) == 1200 and (scored.roll_out == is_young).all()
    assert np.allclose(scored.uplift, np.where(is_young, 0.2, -0.1), atol=0.05)
    evaluation = models.uplift_rollout_check(spark, source).select(
        "roll_out", "observed_uplift"
    )
    assert dict(evaluation.collect()) == pytest.approx(
        {True: 0.2, False: -0.1}, abs=0.03
    )


def test_later_trial_uplift_is_positive_for_targeted_and_negative_for_excluded_users(
    spark, large_tables
):
    predictions = models.trial_uplift_model(spark, large_tables)
    excluded, targeted = sorted(evaluate_rollout(predictions).collect())
    assert excluded.observed_uplift < 0 < targeted.observed_uplift
    assert max(excluded.p_value, targeted.p_value) < 0.001
