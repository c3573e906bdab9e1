"""Helpers for processing Arrow batches with NumPy in bounded-size chunks and adding the results to a DataFrame."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20


def make_arrow_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], schema: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an iterator Arrow UDF. It must yield one value per input row, in batches of any size."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(arrays)

    # Mark the UDF as nondeterministic so that the optimiser doesn't re-evaluate it for every reference to its result.
    return F.arrow_udf(apply, schema).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting any with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {f: F.col(temp_col)[f] for f in struct_df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` sum to about ``limit``; only a slice's last element can overshoot."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` of about ``limit`` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return [text or "" for text in texts.to_pylist()]


def iter_text_chunks(
    arrays: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield all texts in order, in lists of about ``limit`` bytes."""
    for texts in arrays:
        for chunk_slice in text_slices(texts, limit):
            yield to_python_strings(texts[chunk_slice])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str], target_rows: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``keys`` into tables of about ``target_rows`` rows, without splitting any group.

    Yields ``(table, group_sizes)`` tuples.
    """
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        key_changed = np.any(
            [np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        group_sizes = np.diff(group_starts)
        for group_slice in slices_by_size(group_sizes, target_rows):
            yield table[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ], group_sizes[group_slice]
        pending = table[group_starts[-1] :]
    if pending:
        yield pending, np.array([len(pending)])


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
