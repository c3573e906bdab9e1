"""Expressions for parsing numbers and handling missing or non-finite values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column

# Differences up to this size are treated as floating-point error.
TOLERANCE = 1e-9

# Placeholder value for a missing measurement.
SENTINEL = -1.0

# Matches an optionally signed decimal number. Spark's cast also accepts "1d", "NaN" and hexadecimal floats.
DECIMAL_NUMERAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT = r"(?:[eE][+-]?[0-9]+)?"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, as_column(value))


def is_sentinel(value: ColumnOrName, sentinel: float = SENTINEL) -> Column:
    """Check whether the value equals the missing-value sentinel. The result is never null."""
    return as_column(value).eqNullSafe(sentinel)


def valid_or_null(value: ColumnOrName, sentinel: float = SENTINEL) -> Column:
    """Replace sentinel and non-finite values with null."""
    return F.when(as_column(value) != sentinel, finite_or_null(value))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or return null if invalid. Allows surrounding spaces but no exponent."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A *{DECIMAL_NUMERAL} *\z"), text.try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse like ``parse_decimal``, then truncate the fractional part."""
    number = parse_decimal(text)
    return number - number % 1


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number, or return null. Allows thousands separators, surrounding spaces and an exponent."""
    cleaned = F.replace(text, F.lit(","))
    return F.when(
        cleaned.rlike(rf"\A *{DECIMAL_NUMERAL}{_EXPONENT} *\z"),
        finite_or_null(cleaned.try_cast("double")),
    )


def positive_part(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise 0."""
    return F.greatest(value, F.lit(0.0))


def snap_to_zero(value: ColumnOrName, tolerance: float = TOLERANCE) -> Column:
    """Set values within ``tolerance`` of 0 to exactly 0, removing the rounding error left when terms cancel."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(as_column(value))


def to_millionths(value: ColumnOrName) -> Column:
    """Scale the value by 1e6 and round it, giving a sort key on which scores equal to six decimal places tie."""
    return F.rint(as_column(value) * 1e6)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def linear_interpolate(
    start: ColumnOrName, end: ColumnOrName, fraction: Column | float
) -> Column:
    """Interpolate linearly from ``start`` to ``end`` by ``fraction``."""
    start = as_column(start)
    return start + (as_column(end) - start) * fraction
