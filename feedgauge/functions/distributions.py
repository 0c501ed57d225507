"""Tail probabilities computed with the Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName, as_column


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    call = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"), F.lit(method), *args
    )
    return call.cast("double")


def normal_two_sided_p_value(z: ColumnOrName) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    z = as_column(z)
    return F.when(z <= 0, 1.0).when(
        z > 0, _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def student_t_two_sided_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution.

    Uses the complement near t = 0, where ``dof / (dof + t**2)`` would round to 1.
    """
    t_sq, dof = F.pow(t, 2), as_column(dof)
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_sq / (dof + t_sq), F.lit(0.5), dof / 2
    )
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_sq), dof / 2, F.lit(0.5)
    )
    return F.when(
        dof > 0, F.when(t_sq < 1, 1 - central_prob).when(t_sq >= 1, tail_prob)
    )
