"""Fit a binomial mixture of low-CTR and high-CTR users by expectation-maximization (EM).

Each iteration is one Spark aggregation over the exact counts of all groups. EM converges slowly
when the components overlap, so an iteration also evaluates a point extrapolated from recent steps
(Anderson acceleration, Anderson 1965) and keeps the candidate with the higher likelihood.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import sum_columns
from feedgauge.models.ctr_distributions import build_binomial_cells
from feedgauge.plans.checkpoints import materialize

CTR_RANGE = (0.000001, 0.999999)
# A fit has converged when an iteration's relative log-likelihood gain falls below this value.
TOLERANCE = 1e-9
# Maximum number of iterations before a fit raises an error.
PASS_LIMIT = 500

# Extrapolate only below this relative gain, to avoid jumping to a different local maximum.
_SLOW_CONVERGENCE_THRESHOLD = 1e-2
_SHARE_RANGE = (1e-15, 1 - 1e-15)


class Mixture(NamedTuple):
    low_ctr: float
    high_ctr: float
    high_share: float

    @classmethod
    def within_range(cls, low: float, high: float, share: float) -> "Mixture":
        return cls(
            *np.clip([low, high], *CTR_RANGE).tolist(),
            float(np.clip(share, *_SHARE_RANGE)),
        )

    def ordered(self) -> "Mixture":
        swapped = Mixture(self.high_ctr, self.low_ctr, 1 - self.high_share)
        return self if self.low_ctr <= self.high_ctr else swapped


class EmStep(NamedTuple):
    log_likelihood: float
    at: Mixture
    improved: Mixture


INITIAL_MIXTURE = Mixture(0.1, 0.4, 0.5)


def _extrapolate_mixture(steps: Sequence[EmStep]) -> Mixture:
    """Combine recent EM updates in log-odds space to minimize the residual (Anderson mixing)."""
    points = np.array(
        [(step.at, step.improved) for step in steps[-len(INITIAL_MIXTURE) - 1 :]]
    )
    inputs, outputs = (np.log(points) - np.log1p(-points)).transpose(1, 0, 2)
    residuals = outputs - inputs
    weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residuals[-1], rcond=None)[
        0
    ]
    return Mixture.within_range(
        *(1 + np.tanh((outputs[-1] - weights @ np.diff(outputs, axis=0)) / 2)) / 2
    )


def _compute_expectations(
    cells: DataFrame, mixtures: Mapping[int, Sequence[Mixture]]
) -> DataFrame:
    """Compute the log-likelihood and expected component counts per group and candidate mixture."""
    params_by_group = {
        group: [mixture._asdict() for mixture in set(candidates)]
        for group, candidates in mixtures.items()
    }
    fields = ", ".join(f"{name}: double" for name in Mixture._fields)
    lookup = F.from_json(
        F.lit(json.dumps(params_by_group)), f"map<string, array<struct<{fields}>>>"
    )
    log_joint = {
        name: F.expr(
            f"ln({share}) + likes * ln({name}_ctr) + misses * log1p(-{name}_ctr)"
        )
        for name, share in (("low", "1 - high_share"), ("high", "high_share"))
    }
    expected_counts = [
        F.expr(f"sum(users * exp({name} - marginal) * {value}) AS {name}_{metric}")
        for name in log_joint
        for metric, value in (("users", 1), ("likes", "likes"), ("views", "views"))
    ]
    return (
        cells.select("*", F.inline(lookup[F.col("exp_group").cast("string")]))
        .withColumns(log_joint)
        .withColumn(
            "marginal", F.expr("greatest(low, high) + log1p(exp(-abs(low - high)))")
        )
        .groupBy("exp_group", *Mixture._fields)
        .agg(
            *sum_columns("users"),
            F.expr("sum(users * marginal) AS log_likelihood"),
            *expected_counts,
        )
    )


def _select_best_steps(
    cells: DataFrame, mixtures: Mapping[int, Sequence[Mixture]]
) -> dict[int, EmStep]:
    steps = defaultdict(list)
    for row in _compute_expectations(cells, mixtures).collect():
        updated = Mixture.within_range(
            row.low_likes / row.low_views if row.low_views else row.low_ctr,
            row.high_likes / row.high_views if row.high_views else row.high_ctr,
            row.high_users / row.users,
        )
        current = Mixture(*(row[name] for name in Mixture._fields))
        steps[row.exp_group].append(EmStep(row.log_likelihood, current, updated))
    return {group: max(group_steps) for group, group_steps in steps.items()}


def fit_binomial_mixture(units: DataFrame, groups: Sequence[int]) -> DataFrame:
    """Return the converged mixture and ``log_likelihood`` for each of ``groups`` that has views."""
    cells = materialize(build_binomial_cells(units))
    candidates = {group: [INITIAL_MIXTURE] for group in groups}
    history = defaultdict(list)
    for _ in range(PASS_LIMIT):
        steps = _select_best_steps(cells, candidates)
        candidates = {}
        for group, step in steps.items():
            prev_log_likelihood = (
                history[group][-1].log_likelihood if history[group] else -math.inf
            )
            gain = (step.log_likelihood - prev_log_likelihood) / abs(
                step.log_likelihood
            )
            history[group].append(step)
            if gain > TOLERANCE:
                extrapolated = (
                    [_extrapolate_mixture(history[group])]
                    if gain < _SLOW_CONVERGENCE_THRESHOLD
                    else []
                )
                candidates[group] = [step.improved, *extrapolated]
        if not candidates:
            fitted = {
                group: [group_steps[-1].at.ordered()]
                for group, group_steps in history.items()
            }
            columns = ["exp_group", "users", *Mixture._fields, "log_likelihood"]
            return _compute_expectations(cells, fitted).select(columns)
    raise RuntimeError(f"The mixtures of groups {sorted(candidates)} did not converge")
