"""Arithmetic that is safe in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
