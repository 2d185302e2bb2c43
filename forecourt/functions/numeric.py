"""Null-safe arithmetic: missing or undefined values become null rather than NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning null if either operand is null or the divisor is zero."""
    return try_divide(numerator, divisor)


def total(value: ColumnOrName) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark sorts NaN highest and propagates it in means, but skips nulls."""
    return nanvl(value, lit(None))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, returning null for NaN or infinite values."""
    double_value = column(value).cast("double")
    return when(F.abs(double_value) < math.inf, double_value)


def infinite_to_zero(value: ColumnOrName) -> Column:
    """Replace positive or negative infinity with zero. Other values, including null, are kept."""
    return when(F.abs(value) == math.inf, 0.0).otherwise(column(value))


def min_max_scale(value: ColumnOrName, low: Column, high: Column) -> Column:
    """Scale so that ``low`` maps to 0 and ``high`` to 1. A constant feature maps to 0."""
    return (column(value) - low) / when(high > low, high - low).otherwise(1.0)
