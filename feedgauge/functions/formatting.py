"""Metric formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column

UNDEFINED = "n/a"

# Maps each style to (scale factor, number pattern, unit).
STYLES = {
    "count": (1, "0", ""),
    "decimal": (1, "0.00", ""),
    "percent": (1, "0.00", "%"),
    "change": (100, "+0.00;-0.00", "%"),
}


def format_metric(value: ColumnOrName, style: str) -> Column:
    """Format a metric using one of ``STYLES``, applying half-even rounding to its exact value."""
    factor, pattern, unit = STYLES[style]
    formatted = F.call_function(
        "format_number", as_column(value) * factor, F.lit(pattern)
    )
    return F.coalesce(F.concat(formatted, F.lit(unit)), F.lit(UNDEFINED))
