"""Arithmetic on ``timestamp_ntz`` columns that does not depend on the session time zone.

``date_trunc`` and ``timestamp_diff`` convert to local time, so they give wrong results around DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnOrName, as_column

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def epoch_period(ts: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the Unix epoch and ``ts``."""
    return F.floor(
        F.floor(seconds_between(F.expr(_EPOCH), ts)).cast("bigint") / seconds
    )


def epoch_day(ts: ColumnOrName) -> Column:
    """Return the date of ``ts`` as days since the Unix epoch."""
    return F.unix_date(as_column(ts).cast("date")).cast("bigint")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the hour."""
    return F.timestamp_add("HOUR", epoch_period(ts, 3600), F.expr(_EPOCH))
