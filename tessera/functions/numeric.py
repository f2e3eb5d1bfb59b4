"""Rounded ratios and percentages.

Spark's ``round`` rounds the decimal value of a double half away from zero,
so 1.005 becomes 1.01 and -1.005 becomes -1.01. Ratios use ``try_divide`` so a
zero divisor gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to two decimals, halves away from zero."""
    return F.round(x, 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_of(part: Column, total: Column) -> Column:
    """part / total * 100, rounded to two decimals."""
    return round2(ratio(part, total) * F.lit(100))
