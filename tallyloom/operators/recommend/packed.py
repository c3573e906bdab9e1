"""The rating matrix packed as one row per user, for matrix products computed with NumPy inside tasks.

With many users and a modest catalogue, every model statistic is a sum over users whose size depends only on the
number of items. Each task computes a partial sum over its users, and Spark aggregates the partial sums. No item
pairs are emitted, and popular items cause no skew.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.recommend.cells import ITEM, RATING, USER
from tallyloom.workspace import materialise, repartition_small_scan

# Maximum number of values in a model that is aggregated in tasks or sent to them. Larger models stay in DataFrames.
MAX_MODEL_CELLS = 1 << 24

# A task holds several block-sized matrices in memory at once.
_BLOCK_CELLS = 1 << 19
# Spark passes a task up to 10,000 stripes per batch, however many tasks produced them. At this size that is 20 MB.
_STRIPE_CELLS = 1 << 8
_STRIPES_PER_BATCH = 1 << 10


@dataclass(frozen=True)
class Block:
    """Ratings for a block of users in coordinate format: rating ``n`` belongs to ``users[rows[n]]``, ``items[n]``."""

    users: np.ndarray
    rows: np.ndarray
    items: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Block":
        row_indices = np.repeat(
            np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
        )
        return cls(
            batch[USER].to_numpy(),
            row_indices,
            *(batch[name].flatten().to_numpy() for name in ("items", "ratings")),
        )

    def dense(self, index: np.ndarray, extra_columns: int = 0) -> np.ndarray:
        """Return a dense user-item matrix with one column per item in the sorted ``index``, dropping other items."""
        matrix = np.zeros((len(self.users), len(index) + extra_columns))
        if len(index):
            col_indices = np.minimum(np.searchsorted(index, self.items), len(index) - 1)
            in_index = index[col_indices] == self.items
            matrix[self.rows[in_index], col_indices[in_index]] = self.ratings[in_index]
        return matrix


class BatchReducer(NamedTuple):
    """A function that reduces a task's batches of wide rows to a few rows matching ``schema``."""

    apply: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: str


def pack_rows(cells: DataFrame) -> DataFrame:
    """Return one row per user with parallel ``items`` and ``ratings`` arrays, no longer than the catalogue."""
    # Repartition first: map-side aggregation would not reduce the shuffle size and would sort the cells twice.
    by_user = cells.repartition(USER).groupBy(USER)
    return by_user.agg(
        F.collect_list(ITEM).alias("items"), F.collect_list(RATING).alias("ratings")
    )


def pack_and_materialise(cells: DataFrame) -> DataFrame:
    """Pack and materialise rows for an iterative job, repartitioning small inputs to use all cores."""
    packed_df = materialise(pack_rows(cells))
    repartitioned_df = repartition_small_scan(packed_df)
    return packed_df if repartitioned_df is packed_df else materialise(repartitioned_df)


def build_item_index(
    cells: DataFrame, values_per_item: int | None = None
) -> np.ndarray | None:
    """Return the sorted distinct item ids, or None if the model (item-by-item by default) would be too large."""
    max_items = (
        MAX_MODEL_CELLS // values_per_item
        if values_per_item
        else math.isqrt(MAX_MODEL_CELLS)
    )
    items = cells.select(ITEM).distinct().take(max_items + 1)
    return (
        np.array(sorted(item for (item,) in items), np.int64)
        if len(items) <= max_items
        else None
    )


def fits_in_memory(*shape: int) -> bool:
    """Return whether a model of this shape is small enough to aggregate in tasks and send to them."""
    return math.prod(shape) <= MAX_MODEL_CELLS


def iter_blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Block]:
    """Split packed rows into blocks of bounded size, assuming ``width`` values per user."""
    block_size = max(1, _BLOCK_CELLS // max(width, 1))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            yield Block.of(batch.slice(start, block_size))


def sum_blocks(
    packed_df: DataFrame,
    width: int,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, Block], None],
) -> np.ndarray:
    """Sum all blocks into a zero-initialised array of ``shape`` by calling ``accumulate(array, block)`` on each.

    Each task's partial sum is split into stripes (fixed-size slices) that are merged in a shuffle, so only the
    final total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for block in iter_blocks(batches, width):
            accumulate(partial_sum, block)
        offsets = range(0, partial_sum.size, _STRIPE_CELLS)
        yield from _stripes_to_batches(
            {
                offset: partial_sum.ravel()[offset : offset + _STRIPE_CELLS]
                for offset in offsets
            }
        )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _stripes_to_batches(_sum_stripes(batches))

    schema = "start bigint, numbers binary"
    stripes_df = (
        packed_df.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(merge_stripes, schema)
    )
    total = np.zeros(math.prod(shape))
    for offset, values in _sum_stripes(stripes_df.toArrow().to_batches()).items():
        total[offset : offset + len(values)] = values
    return total.reshape(shape)


def map_blocks(
    packed_df: DataFrame,
    width: int,
    names: Sequence[str],
    compute: Callable[[Block], list[np.ndarray]],
    reducer: BatchReducer | None = None,
) -> DataFrame:
    """Return one row per user with an array column for each of ``names``; ``compute`` returns one matrix per name.

    If given, ``reducer`` consumes these rows block by block in the same Python worker, and only its output is
    returned.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, width):
            yield pa.record_batch(
                [block.users, *map(as_lists, compute(block))], [USER, *names]
            )

    if reducer:
        return packed_df.mapInArrow(
            lambda batches: reducer.apply(map_partition(batches)), reducer.schema
        )
    return packed_df.mapInArrow(
        map_partition,
        ", ".join([f"{USER} bigint", *(f"{name} array<double>" for name in names)]),
    )


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0, so that a zero vector has a cosine of 0."""
    return numerator * np.divide(
        1.0, denominator, out=np.zeros_like(denominator), where=denominator != 0
    )


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a NumPy matrix. Null entries become NaN."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a NumPy matrix to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _stripes_to_batches(stripes: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for offsets in itertools.batched(
        (offset for offset, values in stripes.items() if values.any()),
        _STRIPES_PER_BATCH,
    ):
        yield pa.record_batch(
            {
                "start": offsets,
                "numbers": [stripes[offset].tobytes() for offset in offsets],
            }
        )


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    stripes = defaultdict(float)
    for batch in batches:
        for offset, buffer in zip(
            batch["start"].to_pylist(), batch["numbers"].to_pylist()
        ):
            stripes[offset] += np.frombuffer(buffer)
    return stripes
