"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task, so it is used only when the
row count is known to be small. Otherwise large groups are range-partitioned into blocks, the blocks are counted,
and only those containing a requested quantile position are shuffled and sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import linear_interpolate
from tallyloom.operators.blocks import BLOCK, BlockedTable, partition_into_blocks

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum number of values to hold in a single task's memory.
IN_MEMORY_VALUES = 500_000

_EVERYTHING = (Window.unboundedPreceding, Window.unboundedFollowing)


def exact_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    n_values: int | None = None,
) -> DataFrame:
    """Return one row per group that has a non-null value, with one column per named quantile.

    Quantile q is linearly interpolated at zero-based position ``(count - 1) * q`` of the sorted values. Pass
    ``n_values``, the number of non-null values across all groups, to skip counting them.
    """
    if not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError(f"Quantiles lie between 0 and 1: {dict(quantiles)}")
    values_df = df.select(*keys, F.col(value).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    if (n := values_df.count() if n_values is None else n_values) > IN_MEMORY_VALUES:
        return _quantiles_by_blocks(
            partition_into_blocks(values_df, keys, ["_value"], n_rows=n), quantiles
        )
    return _expand_quantile_columns(
        values_df.groupBy(*keys).agg(F.percentile("_value", list(quantiles.values()))),
        quantiles,
    )


def approximate_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass, with a rank error of at most ``count / accuracy``."""
    sketch = F.percentile_approx(value, list(quantiles.values()), accuracy)
    return _expand_quantile_columns(
        df.dropna(subset=value).groupBy(*keys).agg(sketch), quantiles
    )


def _expand_quantile_columns(
    aggregated_df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    *keys, _ = aggregated_df.columns
    columns = (F.get("_found", i).alias(name) for i, name in enumerate(quantiles))
    return aggregated_df.toDF(*keys, "_found").select(*keys, *columns)


def _quantiles_by_blocks(
    blocks: BlockedTable, quantiles: Mapping[str, float]
) -> DataFrame:
    keys = blocks.keys
    positions = {
        name: f"((_total - 1) * {float(q)!r}D)" for name, q in quantiles.items()
    }
    # A span is a run of `_size` sorted values at offset `_start` within the group's `_total` values.
    span_contains_quantile = F.expr(
        " OR ".join(
            f"(_start <= ceil({pos}) AND floor({pos}) < _start + _size)"
            for pos in positions.values()
        )
    )
    block_spans = blocks.pieces(F.count("*").alias("_size")).withColumns(
        {
            "_start": F.sum("_size").over(blocks.across) - F.col("_size"),
            "_total": F.sum("_size").over(blocks.across.rowsBetween(*_EVERYTHING)),
        }
    )
    value_spans = (
        blocks.attach(blocks.rows, block_spans)
        .filter(F.isnull("_total") | span_contains_quantile)
        .groupBy(*keys, BLOCK, "_start", "_total", "_value")
        .agg(F.count("*").alias("_size"))
        .withColumns(
            {
                "_start": F.coalesce("_start", F.lit(0))
                + F.sum("_size").over(blocks.within)
                - F.col("_size"),
                "_total": F.coalesce(
                    "_total",
                    F.sum("_size").over(blocks.within.rowsBetween(*_EVERYTHING)),
                ),
            }
        )
    )
    interpolated = [
        linear_interpolate(
            F.expr(f"max(_value) FILTER (WHERE _start <= floor({pos}))"),
            F.expr(f"max(_value) FILTER (WHERE _start <= ceil({pos}))"),
            F.expr(f"max({pos} - floor({pos}))"),
        ).alias(name)
        for name, pos in positions.items()
    ]
    return value_spans.filter(span_contains_quantile).groupBy(*keys).agg(*interpolated)
