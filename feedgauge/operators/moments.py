"""Sufficient statistics for the mean and variance of any linear combination of columns.

A linearized or smoothed CTR is a linear combination of per-user values, but its weights depend on
group totals that are only known after a full scan. Storing sums of products defers the weighting
until after the aggregation, so users are scanned once and no totals are joined back. The sums are
also additive across days, batches and resampled units.

A single outlier account can make the sums of squares orders of magnitude larger than the variance.
To avoid catastrophic cancellation, counts are summed as decimals using exact integer arithmetic.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A centered sum of squares this small relative to its uncentered terms is rounding error.
_CANCELLATION_TOLERANCE = 1e-13
# Integer sums are weighted exactly in multiples of 1 / _SCALE; the remainder uses doubles.
_SCALE = 2**23
_EXACT_INTEGER_TYPE = "DECIMAL(38, 0)"

# Maps each column name to the SQL expression for its weight.
Weights = Mapping[str, str]


@dataclass(frozen=True)
class Moments:
    """Column names and expressions for the moments of ``columns``.

    If ``side`` is set, only rows flagged ``in_<side>`` count and names are prefixed with the side.
    Set ``whole`` only if the columns are integer-valued.
    """

    columns: tuple[str, ...]
    side: str | None = None
    whole: bool = False

    def of(self, side: str | None) -> "Moments":
        return replace(self, side=side)

    def name(self, *factors: str) -> str:
        """Return the column name for the sum of the factors' product (the count if no factors)."""
        return "_".join([self.side or "all", "sum", *sorted(factors)])

    def terms(self) -> dict[str, str]:
        """Return each sum's per-row SQL term, cast since a heavy user's square overflows a long."""
        flag = f"in_{self.side}" if self.side else "1"
        indicator = f"CAST({flag} AS {_EXACT_INTEGER_TYPE if self.whole else 'DOUBLE'})"
        return {
            self.name(*factors): " * ".join([indicator, *factors])
            for factors in self._products()
        }

    def scaled(self, column: str, factor: Column) -> dict[str, Column]:
        """Return the sums involving ``column``, rescaled as if it were multiplied by ``factor``."""
        return {
            self.name(*factors): F.col(self.name(*factors))
            * F.pow(factor, factors.count(column))
            for factors in self._products()
            if column in factors
        }

    def sums(self) -> list[Column]:
        return [F.expr(f"sum({term}) AS {name}") for name, term in self.terms().items()]

    def count(self) -> Column:
        return F.expr(f"bigint(coalesce({self.name()}, 0))")

    def ratio(self, numerator: str, denominator: str) -> Column:
        return F.expr(
            f"try_divide(double({self.name(numerator)}), {self.name(denominator)})"
        )

    def mean(self, weights: Weights) -> Column:
        return F.expr(f"try_divide({self._total(weights)}, {self.name()})")

    def covariance(self, left: Weights, right: Weights) -> Column:
        centered_sum = f"{self._product_sum(left, right)} - {self._centre(left, right)}"
        return F.expr(f"try_divide({centered_sum}, {self.name()} - 1)")

    def variance(self, weights: Weights) -> Column:
        """Return the sample variance: exactly 0 for constant values, null for fewer than two."""
        error_scale = " + ".join(
            f"pow({w}, 2) * {self.name(x, x)}" for x, w in weights.items()
        )
        if self.whole:
            error_scale = f"squares + ({error_scale}) / {_SCALE**2}"
        centered_sum = f"squares - {self._centre(weights, weights)}"
        clamped_sum = (
            f"transform(array({self._product_sum(weights, weights)}),"
            f" squares -> if({centered_sum} <= {_CANCELLATION_TOLERANCE} * ({error_scale}), 0, {centered_sum}))[0]"
        )
        return F.expr(f"try_divide({clamped_sum}, {self.name()} - 1)")

    def _products(self) -> Iterator[tuple[str, ...]]:
        for degree in range(3):
            yield from combinations_with_replacement(self.columns, degree)

    def _total(self, weights: Weights, *factors: str) -> str:
        return " + ".join(
            f"double({w}) * {self.name(x, *factors)}" for x, w in weights.items()
        )

    def _centre(self, left: Weights, right: Weights) -> str:
        return (
            f"try_divide(({self._total(left)}) * ({self._total(right)}), {self.name()})"
        )

    def _rounded_product_sum(self, left: Weights, right: Weights) -> str:
        return " + ".join(f"({w}) * ({self._total(right, x)})" for x, w in left.items())

    def _product_sum(self, left: Weights, right: Weights) -> str:
        """Build SQL that sums the product of two linear combinations over all rows."""
        if not self.whole:
            return f"({self._rounded_product_sum(left, right)})"
        (left_fixed, left_remainders), (right_fixed, right_remainders) = _split(
            left
        ), _split(right)

        def exact_total(fixed_weights: Weights, factor: str) -> str:
            return _exact_dot(
                [(w, self.name(x, factor)) for x, w in fixed_weights.items()]
            )

        exact_term = _exact_dot(
            [(w, exact_total(right_fixed, x)) for x, w in left_fixed.items()]
        )
        cross_terms = " + ".join(
            f"({remainder}) * {exact_total(fixed, x)}"
            for remainders, fixed in (
                (left_remainders, right_fixed),
                (right_remainders, left_fixed),
            )
            for x, remainder in remainders.items()
        )
        remainder_term = self._rounded_product_sum(left_remainders, right_remainders)
        total = f"(double({exact_term}) / {_SCALE} + {cross_terms}) / {_SCALE} + {remainder_term}"
        return f"coalesce({total}, {self._rounded_product_sum(left, right)})"


def _split(weights: Weights) -> tuple[Weights, Weights]:
    """Split each weight into a fixed-point integer, in units of ``1 / _SCALE``, and a remainder."""
    fixed = {x: f"rint(double({weight}) * {_SCALE})" for x, weight in weights.items()}
    remainders = {
        x: f"{weight} - {fixed[x]} / {_SCALE}" for x, weight in weights.items()
    }
    return {
        x: f"try_cast({w} AS {_EXACT_INTEGER_TYPE})" for x, w in fixed.items()
    }, remainders


def _exact_dot(pairs: Sequence[tuple[str, str]]) -> str:
    """Build SQL for an exact decimal dot product, which is null if it overflows 38 digits."""
    products = [f"try_multiply({a}, {b})" for a, b in pairs]
    return reduce(lambda total, product: f"try_add({total}, {product})", products)


def daily_increments(
    daily: DataFrame,
    moments: Sequence[Moments],
    unit_keys: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute the daily change in the moments of the units' running totals.

    ``daily`` has one row per ``unit_keys`` and date. A unit contributes only on its active dates,
    so the cost does not grow with the length of the period.
    """
    window = Window.partitionBy(*unit_keys).orderBy("event_date")
    terms = {
        name: F.expr(term) for spec in moments for name, term in spec.terms().items()
    }
    increments = (
        daily.withColumns(
            {name: F.sum(name).over(window) for name in moments[0].columns}
        )
        .withColumns(terms)
        .withColumns(
            {name: F.col(name) - F.lag(name, 1, 0).over(window) for name in terms}
        )
    )
    return increments.groupBy(*by, "event_date").agg(
        *[F.sum(name).alias(name) for name in terms]
    )
