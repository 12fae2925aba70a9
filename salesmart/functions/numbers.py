"""Numeric expressions that handle empty groups and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(100.0 * part, total)


def percent_or_zero(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is 0."""
    return F.coalesce(percent(part, total), F.lit(0.0))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from `previous` to `current`; null unless `previous` > 0."""
    return F.when(previous > 0, percent(current - previous, previous))


def round_to_cents(dollars: Column | str) -> Column:
    """Round dollars to cents, so floating-point error in a sum cannot break ties in rankings."""
    return F.round(dollars, 2)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one check works."""
    return F.abs(value) < float("inf")
