"""Like and view expressions. Matching is exact, so ``Like`` and ``view `` are not counted."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_like() -> Column:
    return F.col("action") == "like"


def is_view() -> Column:
    return F.col("action") == "view"


def count_actions() -> list[Column]:
    """Return aggregate expressions that count ``likes`` and ``views`` over feed rows."""
    return [F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")]


def action_flags() -> list[Column]:
    """Return ``likes`` and ``views`` as 0/1 indicator columns for each feed row."""
    return [
        F.when(is_like(), 1).otherwise(0).alias("likes"),
        F.when(is_view(), 1).otherwise(0).alias("views"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, preserving its name and coalescing a null sum to 0."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]
