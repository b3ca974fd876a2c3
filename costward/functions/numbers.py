"""Numeric expressions that return null instead of raising, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_INTEGER_LIMITS = {"int": 2.0**31, "bigint": 2.0**63}


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Return ``value``, or null if it is NaN or infinite.

    Spark orders NaN above every number, so an unguarded NaN would exceed any threshold.
    """
    return F.when(F.abs(value) < math.inf, as_column(value))


def null_if_out_of_range(value: Column | str, lower: float, upper: float) -> Column:
    """Return ``value`` if it is within the inclusive bounds, otherwise null."""
    return F.when(as_column(value).between(lower, upper), as_column(value))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the inclusive bounds, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def exceeds(value: Column | str, threshold: Column | float | None) -> Column:
    """Return whether ``value`` is strictly above ``threshold``; false if either is null."""
    return F.coalesce(as_column(value) > F.lit(threshold), F.lit(False))


def truncate(value: Column | str, dtype: str = "int") -> Column:
    """Truncate ``value`` toward zero to an ``int`` or ``bigint``; return null on overflow."""
    number = as_column(value)
    return F.when(number < _INTEGER_LIMITS[dtype], number).try_cast(dtype)


def parse_number(text: Column, dtype: str) -> Column:
    """Parse ``text`` as a ``bigint`` or a finite ``double``; return null if it is invalid.

    Spark's built-in cast is more lenient: it trims spaces and accepts "NaN", "0x1p3" and "12d".
    """
    if dtype == "bigint":
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    # Modulo infinity preserves finite values and maps overflow to NaN, without parsing twice.
    return F.when(
        text.rlike(DECIMAL_PATTERN), F.nanvl(text.cast(dtype) % math.inf, F.lit(None))
    )


def log_bucket(value: Column, buckets_per_unit: int) -> Column:
    """Return the log-scale bucket index of a finite number.

    Bucketing preserves order, and the full range of doubles spans fewer than
    ``1420 * buckets_per_unit`` buckets. The size of a histogram over them is therefore bounded
    regardless of row count.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * buckets_per_unit)


def correlation(left: Column, right: Column) -> Column:
    """Aggregate two non-null columns into their Pearson correlation; null if either is constant."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(has_variance, F.try_divide(F.covar_pop(left, right), stddev_product))
