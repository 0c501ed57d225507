"""Maximum-likelihood estimation of the user CTR distribution in each group.

Spark aggregates users into histograms whose size is independent of the user count. The optimizer
then runs on one histogram per task, which avoids launching a Spark job for every small iteration.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.experiments import outcome_cells

PRIOR_RANGE = (0.001, 0.999)
ALPHA_RANGE = (0.1, 1000.0)


def build_binomial_cells(units: DataFrame) -> DataFrame:
    """Aggregate units that have views into outcome cells, capping likes at the view count."""
    capped = units.where(F.col("views") > 0).withColumn(
        "likes", F.least("likes", "views")
    )
    return outcome_cells(capped, ["exp_group"]).withColumn(
        "misses", F.expr("views - likes")
    )


def fit_beta_binomial(units: DataFrame) -> DataFrame:
    """Fit a beta prior on user CTR per group, with mean ``prior_ctr`` and strength ``alpha``.

    The likelihood needs only the marginal histograms of likes, views and views without a like.
    For N total views, each histogram has fewer than sqrt(2N) entries.
    """
    prior_range = PRIOR_RANGE
    log_alpha_range = tuple(map(math.log, ALPHA_RANGE))
    alpha_range = ALPHA_RANGE

    def maximize(objective: Callable[[float], float], low: float, high: float) -> float:
        """Find the argmax of ``objective`` using golden-section search."""
        inv_phi = (math.sqrt(5) - 1) / 2
        best = low + inv_phi * (high - low)
        best_score = objective(best)
        while abs(high - low) > 1e-7:
            probe = high - inv_phi * (high - low)
            if (probe_score := objective(probe)) > best_score:
                high, best, best_score = best, probe, probe_score
            else:
                low, high = high, probe
        return max((low, best, high), key=objective)

    def fit_group(key: tuple, histograms: pd.DataFrame) -> pd.DataFrame:
        histograms_by_kind = {
            kind: (
                histogram["total"].to_numpy(float),
                histogram["users"].to_numpy(float),
            )
            for kind, histogram in histograms.sort_values("total").groupby("kind")
        }

        def sum_log_rising_factorials(kind: str, start: float) -> float:
            totals, user_counts = histograms_by_kind[kind]
            log_gammas = np.fromiter(map(math.lgamma, (totals + start).tolist()), float)
            return user_counts @ (log_gammas - math.lgamma(start))

        def log_likelihood(prior: float, alpha: float) -> float:
            prior_likes = alpha * prior
            return (
                sum_log_rising_factorials("likes", prior_likes)
                + sum_log_rising_factorials("misses", alpha - prior_likes)
                - sum_log_rising_factorials("views", alpha)
            )

        def optimize_prior(alpha: float) -> float:
            return maximize(lambda prior: log_likelihood(prior, alpha), *prior_range)

        def profile_log_likelihood(log_alpha: float) -> float:
            return log_likelihood(
                optimize_prior(math.exp(log_alpha)), math.exp(log_alpha)
            )

        # The log-likelihood is concave in the prior but not in alpha, so grid-search alpha first.
        grid = np.linspace(*log_alpha_range, 17)
        best_index = int(np.argmax([profile_log_likelihood(point) for point in grid]))
        bracket = grid[max(best_index - 1, 0) : best_index + 2]
        alpha = float(
            np.clip(
                math.exp(maximize(profile_log_likelihood, bracket[0], bracket[-1])),
                *alpha_range,
            )
        )
        prior = optimize_prior(alpha)
        user_count = int(histograms_by_kind["views"][1].sum())
        return pd.DataFrame(
            [(*key, user_count, prior, alpha, log_likelihood(prior, alpha))]
        )

    return (
        build_binomial_cells(units)
        .unpivot(["exp_group", "users"], ["likes", "misses", "views"], "kind", "total")
        .groupBy("exp_group", "kind", "total")
        .agg(F.sum("users").alias("users"))
        .groupBy("exp_group")
        .applyInPandas(
            fit_group,
            "exp_group int, users long, prior_ctr double, alpha double, log_likelihood double",
        )
    )
