"""Jobs that fit a model to the events and return its estimates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.defaults import (
    AB_END,
    AB_START,
    MODEL_CUTOFF,
    SEED,
    TRAFFIC_GROUPS,
    TRIAL_END,
    TRIAL_GROUPS,
    TRIAL_START,
)
from feedgauge.models.ctr_distributions import fit_beta_binomial
from feedgauge.models.ctr_mixture import fit_binomial_mixture
from feedgauge.models.forecast import forecast_hourly_views
from feedgauge.models.like_rate import predict_like_rates
from feedgauge.models.segments import assign_segments
from feedgauge.models.uplift import predict_uplift, evaluate_rollout
from feedgauge.models.user_return import predict_returns
from feedgauge.operators.activity import action_counts, any_product_activity
from feedgauge.operators.experiments import Experiments
from feedgauge.operators.filters import filter_date_range, filter_groups
from feedgauge.sources.tables import read_events, read_feed, scan_table

BEHAVIOUR_FEATURES = ("views", "likes", "messages_sent", "messages_received")


def _aggregate_group_units(
    feed: DataFrame, start: date, end: date, groups: Sequence[int]
) -> DataFrame:
    filtered_feed = filter_groups(filter_date_range(feed, start, end), groups)
    return action_counts(filtered_feed, ["exp_group", "user_id"])


def smoothing_prior_fit(
    spark: SparkSession,
    source: str,
    start: date = AB_START,
    end: date = AB_END,
    groups: Sequence[int] = TRAFFIC_GROUPS,
) -> DataFrame:
    """Fit each group's beta-binomial smoothing prior and strength instead of fixing the strength."""
    return fit_beta_binomial(
        _aggregate_group_units(read_feed(spark, source), start, end, groups)
    )


def ctr_mixture_fit(
    spark: SparkSession,
    source: str,
    start: date = AB_START,
    end: date = AB_END,
    groups: Sequence[int] = TRAFFIC_GROUPS,
) -> DataFrame:
    """Fit a low-CTR/high-CTR binomial mixture per group to measure heterogeneous effects."""
    return fit_binomial_mixture(
        _aggregate_group_units(read_feed(spark, source), start, end, groups), groups
    )


def like_rate_model(
    spark: SparkSession, source: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each user's CTR from attributes and past activity, with next week's actual counts."""
    return predict_like_rates(read_feed(spark, source), cutoff)


def user_return_model(
    spark: SparkSession, source: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each feed user's next-week return probability to anticipate audience changes."""
    return predict_returns(*read_events(spark, source), cutoff)


def user_behaviour_clusters(
    spark: SparkSession, source: str, segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster users by feed and messenger activity to complement attribute-based segments."""
    user_features = any_product_activity(*read_events(spark, source), by=()).select(
        "user_id", *BEHAVIOUR_FEATURES
    )
    return assign_segments(user_features, BEHAVIOUR_FEATURES, segments, seed)


def hourly_views_forecast(
    spark: SparkSession, source: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Forecast one week of hourly views per gender and age band as a baseline for alerts."""
    return forecast_hourly_views(read_feed(spark, source), cutoff)


def treatment_uplift_model(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Predict per-user treatment uplift for each experiment to support a targeted rollout.

    A/A tests are excluded because they have no treatment.
    """
    treatment_experiments = scan_table(spark, source, "experiments").filter(
        "kind IS DISTINCT FROM 'aa'"
    )
    return predict_uplift(
        *read_events(spark, source), Experiments.from_table(treatment_experiments), seed
    )


def uplift_rollout_check(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Measure the holdout treatment effect for users the uplift model targets and for the rest."""
    return evaluate_rollout(treatment_uplift_model(spark, source, seed))


def trial_uplift_model(
    spark: SparkSession,
    source: str,
    start: date = TRIAL_START,
    end: date = TRIAL_END,
    groups: tuple[int, int] = TRIAL_GROUPS,
    seed: int = SEED,
) -> DataFrame:
    """Predict per-user uplift in a later ranking trial from prior feed and messenger activity."""
    feed, messages = read_events(spark, source)
    feed_with_trial = feed.unionByName(scan_table(spark, source, "trial_actions"))
    trial = Experiments.comparing(spark, start, end, [groups])
    return predict_uplift(feed_with_trial, messages, trial, seed)
