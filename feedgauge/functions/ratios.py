"""Safe division expressions that return null instead of failing when the denominator is 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column

# Weight of the prior in a smoothed CTR, as a pseudocount of views.
SMOOTHING_VIEWS = 5


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1) -> Column:
    scaled = numerator if scale == 1 else as_column(numerator) * scale
    return F.try_divide(scaled, denominator)


def relative_change(current: ColumnOrName, baseline: ColumnOrName) -> Column:
    return F.try_divide(as_column(current) - as_column(baseline), baseline)


def smooth_ctr(
    likes: ColumnOrName,
    views: ColumnOrName,
    prior: ColumnOrName,
    alpha: float = SMOOTHING_VIEWS,
) -> Column:
    """Return the CTR smoothed by adding ``alpha`` pseudo-views with a CTR of ``prior``."""
    return F.try_divide(
        as_column(likes) + alpha * as_column(prior), as_column(views) + alpha
    )
