"""Shared helpers for building column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def id_array(ids: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` that is passed to Spark as a single literal regardless of its length."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in ids])), "array<bigint>"
    )
