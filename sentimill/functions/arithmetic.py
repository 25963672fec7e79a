"""Arithmetic expressions that handle nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return zero_if_null(try_divide(numerator, denominator))


def percentage(numerator: str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(col(numerator) * 100.0, denominator)
