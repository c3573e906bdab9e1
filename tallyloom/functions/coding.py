"""Expressions for recoding survey responses from one codebook to another."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column


def recode(rules: Iterable[tuple[Column, float]], default: float) -> Column:
    """Return the code of the first matching ``(condition, code)`` rule, or ``default``. Null conditions don't match."""
    return F.coalesce(
        *(F.when(condition, code) for condition, code in rules), F.lit(default)
    )


def band(
    value: ColumnOrName, ranges: Iterable[tuple[float, float]], default: float
) -> Column:
    """Return the 1-based index of the first inclusive ``(low, high)`` range containing the value, or ``default``."""
    value = as_column(value)
    return recode(
        (
            (value.between(low, high), float(code))
            for code, (low, high) in enumerate(ranges, 1)
        ),
        default,
    )
