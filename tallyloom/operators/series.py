"""Gap filling for ordered series of any length.

A series is a group of ``keys`` sorted by ``order``; a gap is a null value. Rows are deduplicated on the key and
order columns. Long series are partitioned into blocks, so a gap may span any number of tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.clock import seconds_between
from tallyloom.functions.numbers import linear_interpolate, ratio_or_zero
from tallyloom.operators.blocks import BLOCK, BlockedTable, partition_into_blocks

POSITION = "position"


def with_neighbours(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    extra_cols: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` and, per column, the previous and next rows with a non-null value.

    The neighbours are added as the structs ``<column>_before`` and ``<column>_after``, which are null if the series
    has no such row. Each holds the neighbour's ``position``, ``value`` and ``extra_cols``. ``n_rows`` is passed to
    ``partition_into_blocks``.
    """
    blocks = partition_into_blocks(df, keys, order, drop_copies=True, n_rows=n_rows)
    non_null_structs = {
        f"_{name}_known": F.when(
            F.isnotnull(name),
            F.struct(POSITION, F.col(name).alias("value"), *extra_cols),
        )
        for name in columns
    }
    indexed_df = blocks.rows.withColumn(
        POSITION, F.row_number().over(blocks.within).cast("bigint") - 1
    ).withColumns(non_null_structs)
    blocks = BlockedTable(indexed_df, keys, order, blocks.in_cut_group)

    local_neighbours = {}
    for name in columns:
        local_neighbours[f"{name}_before"] = _nearest_non_null(
            "lag", f"_{name}_known", blocks.within
        )
        local_neighbours[f"{name}_after"] = _nearest_non_null(
            "lead", f"_{name}_known", blocks.within
        )
    offset = F.coalesce("_offset", F.lit(0))
    return blocks.attach(
        indexed_df.withColumns(local_neighbours),
        _find_block_neighbours(blocks, columns),
    ).select(
        *df.columns,
        (F.col(POSITION) + offset).alias(POSITION),
        *(
            F.coalesce(_offset_position(name, offset), f"_{name}").alias(name)
            for name in local_neighbours
        ),
    )


def carried_forward(column: str) -> Column:
    """Return the value, falling back to the previous non-null value. Requires ``with_neighbours``."""
    return F.coalesce(column, f"{column}_before.value")


def carried_backward(column: str) -> Column:
    """Return the value, falling back to the next non-null value. Requires ``with_neighbours``."""
    return F.coalesce(column, f"{column}_after.value")


def interpolate_between_neighbours(column: str, time: str | None = None) -> Column:
    """Interpolate linearly between the two neighbours, or return null if either is missing.

    Requires ``with_neighbours``. Distance is measured by position, or by the timestamp column ``time``, which must
    be one of its ``extra_cols``. If the neighbours have the same timestamp, the previous value is used.
    """
    before = F.col(f"{column}_before")
    after = F.col(f"{column}_after")
    if time is None:
        elapsed = F.col(POSITION) - before[POSITION]
        span = after[POSITION] - before[POSITION]
    else:
        elapsed, span = (
            seconds_between(before[time], end).cast("double")
            for end in (F.col(time), after[time])
        )
    return linear_interpolate(
        before["value"], after["value"], ratio_or_zero(elapsed, span)
    )


def interpolated(column: str, time: str | None = None) -> Column:
    """Return the value, falling back to linear interpolation. Requires ``with_neighbours``.

    Leading nulls stay null, and trailing nulls are forward-filled.
    """
    return F.coalesce(
        column, interpolate_between_neighbours(column, time), f"{column}_before.value"
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the previous non-null value. Leading nulls stay null."""
    fill_exprs = {name: carried_forward(name) for name in columns}
    return (
        with_neighbours(df, columns, keys, order)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def backward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the next non-null value. Trailing nulls stay null."""
    fill_exprs = {name: carried_backward(name) for name in columns}
    return (
        with_neighbours(df, columns, keys, order)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def interpolate(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    time: str | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` by linear interpolation over position or the ``timestamp_ntz`` column ``time``."""
    fill_exprs = {name: interpolated(name, time) for name in columns}
    return (
        with_neighbours(df, columns, keys, order, [time] if time else [])
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def compare_fills(
    df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add forward_filled, backward_filled and interpolated alongside the original column, using a single sort."""
    return with_neighbours(df, [column], keys, order).select(
        *df.columns,
        carried_forward(column).alias("forward_filled"),
        carried_backward(column).alias("backward_filled"),
        interpolated(column).alias("interpolated"),
    )


def compute_fill_errors(
    df: DataFrame, column: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute the leave-one-out error of each fill method: method, n, mae, rmse and max_error.

    Every non-null value with non-null neighbours on both sides is evaluated. All three methods get a row even if
    no value qualifies.
    """
    estimates = {
        "forward": F.col(f"{column}_before.value"),
        "backward": F.col(f"{column}_after.value"),
        "linear": interpolate_between_neighbours(column),
    }
    errors_df = (
        with_neighbours(df, [column], keys, order)
        .dropna(subset=[column, f"{column}_before", f"{column}_after"])
        .select(
            *(
                F.abs(estimate - F.col(column)).alias(method)
                for method, estimate in estimates.items()
            )
        )
    )
    metrics = [
        F.struct(
            F.lit(method).alias("method"),
            F.count(method).alias("n"),
            F.avg(method).alias("mae"),
            F.sqrt(F.avg(F.col(method) * F.col(method))).alias("rmse"),
            F.max(method).alias("max_error"),
        )
        for method in estimates
    ]
    return errors_df.agg(F.array(*metrics).alias("scores")).select(F.inline("scores"))


def find_gaps(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return one row of ``aggregates`` per run of consecutive nulls. The aggregates may reference ``position``.

    ``gap_kind`` gives the run's location in its series: 'whole', 'leading', 'trailing' or 'inner'.
    """
    is_leading = F.isnull(f"{column}_before")
    is_trailing = F.isnull(f"{column}_after")
    gap_kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return (
        with_neighbours(df, [column], keys, order)
        .filter(F.isnull(column))
        .groupBy(
            *keys,
            F.col(f"{column}_before.{POSITION}").alias("_follows"),
            gap_kind.alias("gap_kind"),
        )
        .agg(*aggregates)
        .drop("_follows")
    )


def _nearest_non_null(function_name: str, column: str, window: WindowSpec) -> Column:
    # Unlike an unbounded-following window frame, lag and lead both run in linear time.
    return F.expr(f"{function_name}(`{column}`) IGNORE NULLS").over(window)


def _offset_position(neighbour_col: str, offset: Column) -> Column:
    """Convert a neighbour struct's position from block-relative to series-relative."""
    return F.col(neighbour_col).withField(
        POSITION, F.col(f"{neighbour_col}.{POSITION}") + offset
    )


def _find_block_neighbours(blocks: BlockedTable, columns: Sequence[str]) -> DataFrame:
    """For each block of a split series, return its row offset and the nearest non-null values before and after it."""
    boundary_aggs, neighbours = {}, {}
    for name in columns:
        boundary_aggs[f"_{name}_first"], boundary_aggs[f"_{name}_last"] = F.min(
            f"_{name}_known"
        ), F.max(f"_{name}_known")
        neighbours[f"_{name}_before"] = _nearest_non_null(
            "lag", f"_{name}_last", blocks.across
        )
        neighbours[f"_{name}_after"] = _nearest_non_null(
            "lead", f"_{name}_first", blocks.across
        )
    cumulative_window = blocks.across.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        blocks.pieces(
            F.count("*").alias("_size"),
            *(agg.alias(name) for name, agg in boundary_aggs.items()),
        )
        .withColumn("_offset", F.sum("_size").over(cumulative_window) - F.col("_size"))
        .withColumns(
            {name: _offset_position(name, F.col("_offset")) for name in boundary_aggs}
        )
        .select(
            *blocks.keys,
            BLOCK,
            "_offset",
            *(neighbour.alias(name) for name, neighbour in neighbours.items()),
        )
    )
