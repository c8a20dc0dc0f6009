"""Numeric column helpers shared by the reports."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def null_if_negative(value: Column) -> Column:
    """Return the value, or null if it is negative."""
    return F.when(value >= 0, value)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(value: Column) -> Column:
    """Return the mean of decimals as a double. ``avg`` would limit it to the input scale plus four digits."""
    return safe_divide(F.sum(value), F.count(value))


def valid_duration() -> Column:
    """Return an operation's duration in seconds, or null if the service sent a negative or non-finite value."""
    duration = F.col("operation_duration")
    return F.when(is_finite(duration) & (duration >= 0), duration)


def valid_row_count() -> Column:
    """Return an operation's row count, or null if the service sent a negative value to mean 'unknown'."""
    return null_if_negative(F.col("rows_affected"))
