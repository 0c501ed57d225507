"""Estimate the effect of an experiment's treatment on each user's CTR.

For each experiment, a weighted ridge regression predicts CTR from pre-experiment features, with
treatment interaction terms. Spark aggregates the normal equations for all experiments and folds in
one pass. Predictions are out-of-fold, so they can be evaluated against the same users' outcomes
without leakage.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import seeded_hash
from feedgauge.functions.labels import DIMENSIONS
from feedgauge.operators.experiments import ARMS, EXPERIMENT_KEYS, Experiments
from feedgauge.operators.moments import Moments
from feedgauge.operators.profiles import with_labels
from feedgauge.operators.significance import SIZES, welch_ttest
from feedgauge.operators.variance_reduction import units_with_history
from feedgauge.plans.checkpoints import materialize

HISTORY_DAYS = 14
FOLDS = 5
# A user's sample weight saturates around this many views, so no account can dominate the fit.
WEIGHT_VIEWS = 20
# Ridge penalty, in units of full-weight users. The two intercepts are not penalized.
RIDGE_USERS = 5.0

FEATURES = {
    "female": "gender = 'female'",
    "young": "age = 'young'",
    "old": "age = 'old'",
    "on_ios": "lower(trim(os)) <=> 'ios'",
    "log_past_views": "log1p(past_views)",
    "log_past_likes": "log1p(past_likes)",
    "log_past_messages": "log1p(coalesce(past_messages, 0))",
}


def _build_training_examples(
    feed: DataFrame, messages: DataFrame, experiments: Experiments
) -> DataFrame:
    """Build each unit's features from its pre-experiment history and labels at first exposure."""
    unit_keys = [*EXPERIMENT_KEYS, "user_id"]
    first_exposures = (
        with_labels(experiments.exposures(feed))
        .groupBy(*unit_keys, *DIMENSIONS)
        .agg(F.min("time").alias("time"))
        .groupBy(unit_keys)
        .agg(F.min(F.struct("time", *DIMENSIONS)).alias("entry"))
        .select(*unit_keys, *[f"entry.{name}" for name in DIMENSIONS])
    )
    message_counts = (
        experiments.during(messages, lead_days=HISTORY_DAYS)
        .where("event_date < start_date")
        .groupBy(unit_keys)
        .agg(F.count("*").alias("past_messages"))
    )
    units = units_with_history(feed, experiments, HISTORY_DAYS).where(
        "in_control != in_treatment"
    )
    return (
        units.join(first_exposures, unit_keys)
        .join(message_counts, unit_keys, "left")
        .selectExpr(
            *unit_keys,
            "if(in_treatment, 'treatment', 'control') AS arm",
            "likes",
            "views",
            *[f"double({feature}) AS {name}" for name, feature in FEATURES.items()],
        )
    )


def _fit_fold_coefficients(examples: DataFrame) -> DataFrame:
    """Fit out-of-fold ``baseline`` and ``effect`` coefficients for each experiment and fold."""
    moments = Moments((*FEATURES, "ctr"))
    factors = [(), *((name,) for name in moments.columns)]
    gram_cols = [moments.name(*row, *column) for row in factors for column in factors]
    dim = len(FEATURES) + 1
    num_folds = FOLDS
    arms = ARMS
    penalty = np.diag(([0.0] + [RIDGE_USERS] * len(FEATURES)) * 2)

    def solve_normal_equations(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        fits = []
        for fold in range(num_folds):
            training = sums[sums["fold"] != fold]
            control, treated = (
                training.loc[training["arm"] == arm, gram_cols]
                .to_numpy()
                .sum(0)
                .reshape(dim + 1, -1)
                for arm in arms
            )
            if control[0, 0] and treated[0, 0]:
                pooled = control + treated
                treated_gram = treated[:dim, :dim]
                normal_matrix = (
                    np.block(
                        [
                            [pooled[:dim, :dim], treated_gram],
                            [treated_gram, treated_gram],
                        ]
                    )
                    + penalty
                )
                coefficients = np.linalg.solve(
                    normal_matrix, np.concatenate([pooled[:dim, -1], treated[:dim, -1]])
                )
                fits.append((*key, fold, coefficients[:dim], coefficients[dim:]))
        return pd.DataFrame(fits)

    weight = f"views / (views + {WEIGHT_VIEWS})"
    weighted_sums = [
        F.expr(f"sum({weight} * {term}) AS {name}")
        for name, term in moments.terms().items()
    ]
    return (
        examples.where("views > 0")
        .withColumn("ctr", F.expr("least(1, likes / views)"))
        .groupBy(*EXPERIMENT_KEYS, "arm", "fold")
        .agg(*weighted_sums)
        .groupBy(*EXPERIMENT_KEYS)
        .applyInPandas(
            solve_normal_equations,
            "experiment_id long, fold int, baseline array<double>, effect array<double>",
        )
    )


def predict_uplift(
    feed: DataFrame, messages: DataFrame, experiments: Experiments, seed: int
) -> DataFrame:
    """Predict each unit's CTR under control, its ``uplift``, and a ``roll_out`` flag.

    Predictions are null when either arm has no training data.
    """

    def build_prediction_sql(coefficients_col: str) -> str:
        terms = (
            f"{coefficients_col}[{i}] * {name}"
            for i, name in enumerate(["1", *FEATURES])
        )
        return f"round({' + '.join(terms)}, 9)"

    fold = F.pmod(seeded_hash(seed, "user_id"), F.lit(FOLDS)).cast("int")
    examples = materialize(
        _build_training_examples(feed, messages, experiments)
    ).withColumn("fold", fold)
    coefficients = experiments.small(
        _fit_fold_coefficients(examples), FOLDS * (len(FEATURES) + 1)
    )
    return (
        examples.join(coefficients, [*EXPERIMENT_KEYS, "fold"], "left")
        .selectExpr(
            *EXPERIMENT_KEYS,
            "arm",
            "user_id",
            "likes",
            "views",
            f"{build_prediction_sql('baseline')} AS baseline_ctr",
            f"{build_prediction_sql('effect')} AS uplift",
        )
        .withColumn("roll_out", F.col("uplift") > 0)
    )


def evaluate_rollout(predictions: DataFrame) -> DataFrame:
    """Run Welch's t-test on observed uplift, separately for rollout and non-rollout users."""
    scored = predictions.where(F.isnotnull("roll_out")).withColumns(
        {"ctr": F.try_divide("likes", "views")}
        | {f"in_{arm}": F.col("arm") == arm for arm in ARMS}
    )
    keys = [*EXPERIMENT_KEYS, "roll_out"]
    return welch_ttest(scored, "ctr", keys).selectExpr(
        *keys,
        *SIZES,
        "mean_treatment - mean_control AS observed_uplift",
        "t_stat",
        "p_value",
    )
