"""Dimension labels used to segment users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column

DIMENSIONS = ("gender", "age", "os")
GENDERS = ("female", "male")
AGE_BANDS = ("young", "adult", "old")

# Inclusive lower bounds of the "adult" and "old" age bands.
ADULT_MIN_AGE = 20
OLD_MIN_AGE = 60


def gender_label(code: ColumnOrName) -> Column:
    """Map code 0 to ``female`` and any other value, including null, to ``male``."""
    return F.when(as_column(code) == 0, "female").otherwise("male")


def age_band(
    age: ColumnOrName, adult_from: int = ADULT_MIN_AGE, old_from: int = OLD_MIN_AGE
) -> Column:
    """Bucket ages into ``young``, ``adult`` or ``old``. Null ages map to ``young``."""
    years = as_column(age)
    return (
        F.when(years >= old_from, "old")
        .when(years >= adult_from, "adult")
        .otherwise("young")
    )
