"""Arithmetic, comparison and number parsing that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnan, signum, try_divide, when

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Doubles at or above this magnitude have no fractional part.
_INTEGRAL_DOUBLE_THRESHOLD = float(2**52)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def exceeds(column: str, threshold: float) -> Column:
    """Return whether a floating-point value exceeds ``threshold``; true for NaN and false for null.

    Parquet statistics may omit NaN, so pushing down a plain comparison could skip a row group whose
    only matching values are NaN. With this expression, only the null check is pushed down.
    """
    value = col(column)
    return value.isNotNull() & ((value > threshold) | isnan(value))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double with ties away from zero, leaving null, NaN and infinities unchanged.

    Spark's ``round`` converts every value to a BigDecimal. This uses floating-point arithmetic,
    which is several times faster and matters for columns that are computed for every row.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    return when(
        scaled < _INTEGRAL_DOUBLE_THRESHOLD, signum(value) * floor(scaled + 0.5) / scale
    ).otherwise(value)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optional sign and ASCII digits as an integer; return null on invalid input or overflow.

    A plain cast is more lenient: it ignores tabs and other padding.
    """
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null on invalid input."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
