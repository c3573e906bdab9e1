"""Skew-resistant window operations over groups of any size.

A plain window sorts each group in a single task. This module samples the sort keys to find split points that
range-partition the table into blocks of roughly equal size. Windows run within blocks, and a small table with one
row per block of each split group carries state across block boundaries. Unsplit groups need no carry-over state.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.operators.joins import join_on_group_keys
from tallyloom.workspace import get_parallelism

BLOCK = "_block"
MAX_BLOCKS = 1 << 16
MIN_BLOCK_ROWS = 2048

_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class BlockedTable:
    """A table whose ``BLOCK`` column is non-decreasing in ``order`` within each group of ``keys``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    in_cut_group: Column

    @property
    def within(self) -> WindowSpec:
        """Ordered window over the rows of one group within one block."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """Ordered window over one group's per-block aggregates (see ``pieces``), at most ``MAX_BLOCKS`` rows."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def pieces(self, *aggregates: Column) -> DataFrame:
        """Return one row of aggregates for each block of each split group."""
        return (
            self.rows.filter(self.in_cut_group)
            .groupBy(*self.keys, BLOCK)
            .agg(*aggregates)
        )

    def attach(self, df: DataFrame, block_state: DataFrame) -> DataFrame:
        """Left-join ``block_state``, derived from ``pieces``, to ``df``. Its columns are null for unsplit groups.

        Each split point adds at most two rows, so the broadcast side has fewer than ``2 * MAX_BLOCKS`` rows.
        """
        return join_on_group_keys(
            df, F.broadcast(block_state), [*self.keys, BLOCK], "left"
        )


def partition_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    drop_copies: bool = False,
    n_rows: int | None = None,
) -> BlockedTable:
    """Range-partition ``df`` into blocks by ``keys`` and then ``order``, both ascending.

    The split points are embedded in the plan as literals, so a retried task assigns its rows to the same blocks.
    They affect only block balance, never results. ``df`` is scanned several times, so materialise it first if it
    is expensive to compute. With ``drop_copies``, rows are deduplicated on the ``keys`` and ``order`` columns.
    Pass ``n_rows`` to skip the row count.
    """
    columns = [*keys, *order]
    splits = _compute_split_points(
        df.select(*columns), keys, df.count() if n_rows is None else n_rows
    )
    group_hashes = ", ".join(
        f"{group_hash}L" for group_hash in sorted({split.group for split in splits})
    )
    in_split_group = F.expr(
        f"{_group_hash_sql(keys)} IN ({group_hashes})" if splits else "false"
    )

    if drop_copies and len({split.point for split in splits}) < len(splits):
        # A repeated split point means duplicates of one row would fill a block, so deduplicate before the shuffle.
        df = df.dropDuplicates(columns)
    blocked_df = _with_block_id(
        df, columns, [split.point for split in splits], in_split_group
    )
    if drop_copies:
        window = Window.partitionBy(*keys, BLOCK).orderBy(*order)
        is_first = F.row_number().over(window) == F.rank().over(window)
        blocked_df = (
            blocked_df.withColumn("_is_first", is_first)
            .filter("_is_first")
            .drop("_is_first")
        )
    return BlockedTable(blocked_df, keys, order, in_split_group)


def count_rows_to_partition(group_sizes: DataFrame) -> int:
    """Compute ``n_rows`` for ``partition_into_blocks`` from the group sizes in column ``n``.

    Returns 0 if every group fits in one block, in which case nothing is split and the table is scanned only once.
    """
    total_rows, max_group_size = (
        size or 0 for size in group_sizes.agg(F.sum("n"), F.max("n")).first()
    )
    n_blocks = min(
        _BLOCKS_PER_TASK * get_parallelism(group_sizes.sparkSession), MAX_BLOCKS
    )
    return (
        total_rows
        if max_group_size > max(total_rows // n_blocks, MIN_BLOCK_ROWS)
        else 0
    )


def _with_block_id(
    df: DataFrame,
    columns: Sequence[str],
    split_points: list[str],
    in_split_group: Column,
) -> DataFrame:
    """Add the block id: the number of split points at or below the row's sort key, or 0 in unsplit groups.

    The binary search is unrolled into one projection per level, because Spark codegen does not support lambdas.
    """
    points_type = ArrayType(df.select(*columns).schema)
    sort_key = ", ".join(f"`{name}`" for name in columns)
    search_step = F.expr(
        f"2 * {BLOCK} + if(_is_cut AND get(_level, {BLOCK}) <= struct({sort_key}), 1, 0)"
    )
    result = df.withColumns({BLOCK: F.lit(0), "_is_cut": in_split_group})
    for depth in reversed(range(len(split_points).bit_length())):
        level_json = F.lit(
            f"[{','.join(split_points[2**depth - 1 :: 2 ** (depth + 1)])}]"
        )
        result = result.withColumn(
            "_level", F.from_json(level_json, points_type, _EXACT_TIMES)
        ).withColumn(BLOCK, search_step)
    return result.drop("_level", "_is_cut")


def _group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"


def _compute_split_points(
    sort_keys: DataFrame, keys: Sequence[str], n: int
) -> list[Row]:
    """Return approximate quantiles of the sort keys as JSON, each with the hash of its group key."""
    n_blocks = min(
        n // MIN_BLOCK_ROWS,
        _BLOCKS_PER_TASK * get_parallelism(sort_keys.sparkSession),
        MAX_BLOCKS,
    )
    if n_blocks < 2:
        return []
    sample_size = n_blocks * _SAMPLES_PER_BLOCK
    sample = (
        sort_keys.sample(min(1.0, sample_size / n), seed=0)
        .orderBy(*sort_keys.columns)
        .select(
            F.to_json(F.struct("*"), _EXACT_TIMES).alias("point"),
            F.expr(_group_hash_sql(keys)).alias("group"),
        )
        .take(2 * sample_size)
    )
    return (
        [sample[len(sample) * block // n_blocks] for block in range(1, n_blocks)]
        if sample
        else []
    )
