"""Estimate each user's expected CTR with empirical Bayes.

A regression on user attributes provides a per-user prior. The dispersion of users around their
priors determines how strongly each observed CTR is shrunk toward its prior.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import count_actions
from feedgauge.functions.dates import date_literal
from feedgauge.functions.labels import DIMENSIONS
from feedgauge.functions.ratios import SMOOTHING_VIEWS, ratio, smooth_ctr
from feedgauge.models.ctr_distributions import ALPHA_RANGE, PRIOR_RANGE
from feedgauge.operators.filters import filter_date_range, filter_signed_in
from feedgauge.operators.profiles import with_labels
from feedgauge.plans.checkpoints import materialize

HORIZON_DAYS = 7
HASHED_FEATURES = 256
# A user's sample weight saturates around this many views, so no account can dominate the fits.
WEIGHT_VIEWS = 20
# Ridge penalty, in units of full-weight users. Limits the effect of rare labels.
RIDGE_USERS = 10
# Round fitted values to this many decimals so results do not depend on summation order.
DECIMALS = 6


def _build_user_records(feed: DataFrame, cutoff: date) -> DataFrame:
    """Return each user's latest pre-cutoff labels and their counts before and after the cutoff.

    Users with no events before the cutoff are excluded.
    """
    events = filter_date_range(
        filter_signed_in(feed), None, cutoff + timedelta(HORIZON_DAYS - 1)
    )
    is_past = (F.col("event_date") < date_literal(cutoff)).alias("is_past")
    partial_counts = (
        with_labels(events)
        .groupBy("user_id", is_past, *DIMENSIONS)
        .agg(F.max("time").alias("time"), *count_actions())
    )
    count_exprs = [
        F.expr(f"sum(if({condition}, {name}, 0)) AS {prefix}{name}")
        for prefix, condition in (("", "is_past"), ("later_", "NOT is_past"))
        for name in ("likes", "views")
    ]
    latest = F.max(F.when(F.col("is_past"), F.struct("time", *DIMENSIONS))).alias(
        "latest"
    )
    users = (
        partial_counts.groupBy("user_id")
        .agg(latest, *count_exprs)
        .filter(F.isnotnull("latest"))
    )
    return users.select("*", *[f"latest.{name}" for name in DIMENSIONS]).drop("latest")


def _fit_prior(cells: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Regress CTR on the dimension columns and return a transform that adds a ``prior`` column."""
    total_weight = cells.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return lambda df: df.withColumn("prior", F.lit(PRIOR_RANGE[0]))
    hasher = FeatureHasher(
        inputCols=list(DIMENSIONS), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LinearRegression(
        labelCol="ctr",
        weightCol="weight",
        solver="normal",
        standardization=False,
        regParam=RIDGE_USERS / total_weight,
    )
    model = Pipeline(stages=[hasher, regression]).fit(cells)
    min_prior, max_prior = map(F.lit, PRIOR_RANGE)
    prior = F.round(F.greatest(min_prior, F.least("prediction", max_prior)), DECIMALS)
    return lambda df: model.transform(df).withColumn("prior", prior)


def _estimate_prior_strength(cells: DataFrame) -> float:
    """Estimate the beta prior's strength from the within-user correlation of view outcomes."""
    pair_products = (
        "pow(hits - prior * views, 2) - hits * (1 - 2 * prior) - views * prior * prior"
    )
    covariance = f"try_divide({pair_products}, views * (views - 1D))"
    weight = f"users * pow((views - 1) / (views + {WEIGHT_VIEWS}), 2)"
    correlation = cells.selectExpr(
        f"try_divide(sum({weight} * {covariance}), sum({weight} * prior * (1 - prior)))"
    ).first()[0]
    if correlation is None:
        return SMOOTHING_VIEWS
    min_alpha, max_alpha = ALPHA_RANGE
    return round(
        max(min_alpha, 1 / max(correlation, 1 / (max_alpha + 1)) - 1), DECIMALS
    )


def predict_like_rates(feed: DataFrame, cutoff: date) -> DataFrame:
    """Predict CTR from rows before ``cutoff``. The next week's counts are for evaluation only."""
    users = materialize(_build_user_records(feed, cutoff)).withColumn(
        "hits", F.least("likes", "views")
    )
    cells = materialize(
        users.filter(F.col("views") > 0)
        .groupBy(*DIMENSIONS, "hits", "views")
        .agg(F.count("*").alias("users"))
        .withColumn("ctr", ratio("hits", "views"))
        .withColumn("weight", F.expr(f"users * views / (views + {WEIGHT_VIEWS})"))
    )
    with_prior = _fit_prior(cells)
    predicted_ctr = smooth_ctr(
        "hits", "views", "prior", _estimate_prior_strength(with_prior(cells))
    )
    return with_prior(users).select(
        "user_id",
        "likes",
        "views",
        "later_likes",
        "later_views",
        predicted_ctr.alias("predicted_ctr"),
    )
