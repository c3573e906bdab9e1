"""Exact substring deduplication: remove long repeated byte strings using prefix doubling over sampled suffixes.

A full suffix array would be many times the size of the corpus. Sorting a content-defined sample is sufficient: each
window of the threshold length selects its minimiser, the position of the smallest hash in its first half, so equal
windows select the same suffix (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).

Spark ranks the short prefixes at those positions and at the following offsets, then sorts rank pairs at doubling
offsets and reranks. A position is pruned as soon as its rank is unique. The final doubling step, up to the threshold,
runs for every window that selected a suffix: it pairs the suffix's rank with the window's bytes on either side of the
ranked prefix. Hashes are only used for sampling and pruning; substring equality is decided by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    sizes_to_offsets,
    make_binary_array,
    get_string_buffers,
    make_arrow_udf,
    slices_by_size,
    lists,
    concat_ranges,
    temp_column_name,
    make_struct_array,
    text_slices,
    rebatch_by_group,
    with_struct_fields,
)
from tallyloom.llm.tables import (
    digest,
    repartition_by_bucket,
    salted_join,
    store,
    store_bucketed,
    store_and_count,
    text_or_empty,
)
from tallyloom.llm.words import mix64
from tallyloom.workspace import default_settings, get_parallelism, temporary_results

# Suffixes that share a rank are salted into parts of roughly this size.
PART_SUFFIXES = 2048

_POSITIONS_AT_ONCE = 1 << 16
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# The offset is a byte position within the concatenated prefixes of a text's sampled suffixes.
_POSITION = ["text_id", "offset"]
# Without this, Spark only uses bucketing when the join keys exactly match the bucket columns.
_JOIN_IN_BUCKETS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class _PrefixLengths:
    """Prefix lengths for doubling, which runs from ``seed`` bytes to ``ranked`` bytes, about half the ``threshold``."""

    threshold: int

    @property
    def seed(self) -> int:
        return max(self.threshold // 8, 1)

    @property
    def ranked(self) -> int:
        return self.seed << max(self.threshold // 2 // self.seed, 1).bit_length() - 1

    @property
    def rest(self) -> int:
        return self.threshold - self.ranked


def remove_repeated_substrings(docs: DataFrame, threshold: int = 200) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a ``threshold``-byte substring that occurs more than once.

    Adds ``removed``, the maximal removed byte ranges (start, end), and ``kept``, the remaining bytes. ``kept`` is
    binary because a range may end inside a character. All occurrences are removed, including overlapping ones and
    those within one text. Substrings never cross document boundaries, and null text is treated as empty. Each row is
    a separate document regardless of its id, so duplicate rows match each other. Texts shorter than the threshold are
    always retained, and there is no maximum length. Other columns are preserved; empty input gives empty output.
    """
    if threshold < 1:
        raise ValueError("The threshold is a positive number of bytes.")
    spark = docs.sparkSession
    lengths = _PrefixLengths(threshold)
    # This is the only shuffle of full texts. Later results are shuffled to match this bucketing.
    bucketed_docs = store_bucketed(
        repartition_by_bucket(_assign_text_ids(docs), "text_id"), "text_id"
    )
    texts = bucketed_docs.select("text_id", "row.text").withColumn(
        "text", text_or_empty()
    )
    with temporary_results(spark):
        content_counts = bucketed_docs.groupBy("content").agg(
            F.min("text_id").alias("text_id"), F.count("*").alias("copies")
        )
        content_counts, total_rows = store_and_count(content_counts, "copies")
        with temporary_results(spark):
            suffixes = _suffixes_with_shared_seed(
                texts, content_counts.select("text_id"), lengths
            )
            suffixes = store_bucketed(suffixes, "text_id", outlive=True)
        with temporary_results(spark):
            ranks = store_bucketed(
                repartition_by_bucket(
                    _rank_by_prefix_doubling(suffixes, lengths), "text_id"
                ),
                "text_id",
                outlive=True,
            )
        with default_settings(spark, _JOIN_IN_BUCKETS):
            ranges = _repeated_strings(suffixes.join(ranks, _POSITION), lengths)
        long_texts = bucketed_docs.filter(f"size >= {threshold}").selectExpr(
            "content", "text_id", "0 AS start", "size AS end"
        )
        duplicates = content_counts.filter("copies > 1").drop("text_id")
        duplicates = salted_join(
            long_texts, duplicates, ["content"], "copies", total_rows, F.col("text_id")
        ).select(*ranges.columns)
        ranges = repartition_by_bucket(ranges.union(duplicates), "text_id").groupBy(
            "text_id"
        )
        ranges = ranges.agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS runs")
        )
        ranges_by_text = store_bucketed(ranges, "text_id", outlive=True)

    ranges = temp_column_name()
    joined = bucketed_docs.join(ranges_by_text, "text_id", "left").select(
        "row.*", F.col("runs").alias(ranges)
    )
    remove_ranges_udf = make_arrow_udf(
        _remove_byte_ranges, "removed array<struct<start: int, end: int>>, kept binary"
    )
    udf_input = F.struct(text_or_empty().alias("text"), F.col(ranges).alias("runs"))
    return with_struct_fields(joined, remove_ranges_udf(udf_input)).drop(ranges)


def _assign_text_ids(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a unique ``text_id``, its byte ``size`` and ``content`` hash."""
    text = text_or_empty()
    rows = docs.select(
        digest(text).alias("content"),
        F.octet_length(text).alias("size"),
        F.struct("*").alias("row"),
    )
    # Sort deterministically so that a retried task assigns the same id to each row.
    sorted_rows = rows.withColumn(
        "turn", F.xxhash64(F.col("row").cast("string"))
    ).sortWithinPartitions("turn")
    return sorted_rows.withColumn("text_id", F.monotonically_increasing_id()).drop(
        "turn"
    )


def _suffixes_with_shared_seed(
    texts: DataFrame, distinct_ids: DataFrame, lengths: _PrefixLengths
) -> DataFrame:
    """Sample suffixes from the texts in ``distinct_ids``, dropping those whose seed (leading bytes) hash is unique.

    The ``count`` consecutive windows beginning at ``start`` all select the suffix at ``start + lead``. ``prefix``
    holds the suffix's bytes to rank, located at ``offset``, and ``flanks`` holds the other bytes of those windows.
    """

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_multipliers = mix64(np.arange(1, lengths.seed + 1, dtype=np.uint64)).view(
            np.int64
        )
        for batch in batches:
            data, text_offsets = get_string_buffers(batch["text"])
            for row_idx, start, count, minimisers in _select_minimisers(
                data, text_offsets, lengths
            ):
                seed_hashes = (
                    sliding_window_view(data, lengths.seed)[minimisers]
                    @ hash_multipliers
                )
                int32_columns = (
                    values.astype(np.int32)
                    for values in (
                        start - text_offsets[row_idx],
                        count,
                        minimisers - start,
                    )
                )
                yield pa.record_batch(
                    [seed_hashes, batch["text_id"].take(row_idx), *int32_columns],
                    ["seed", "text_id", "start", "count", "lead"],
                )

    def extract_prefixes_and_flanks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, text_offsets), row_idx = (
                get_string_buffers(batch["text"]),
                batch["places"].value_parent_indices().to_numpy(),
            )
            location_fields = [
                field.to_numpy() for field in batch["places"].flatten().flatten()
            ]
            prefix_offsets = (
                np.arange(len(row_idx)) - row_idx.searchsorted(row_idx)
            ) * lengths.ranked
            for chunk in slices_by_size(
                np.full(len(row_idx), lengths.threshold), 1 << 20
            ):
                start, count, lead = (field[chunk] for field in location_fields)
                abs_start = text_offsets[row_idx[chunk]] + start
                flank_sizes = lengths.rest + count - 1
                prefix_bytes = sliding_window_view(data, lengths.ranked)[
                    abs_start + lead
                ]
                flank_ranges = (
                    np.stack([abs_start, abs_start + lead + lengths.ranked], 1).ravel(),
                    np.stack([lead, flank_sizes - lead], 1).ravel(),
                )
                prefix = make_binary_array(
                    np.arange(len(abs_start) + 1) * lengths.ranked, prefix_bytes
                ).cast(pa.binary())
                flanks = make_binary_array(
                    sizes_to_offsets(flank_sizes), data[concat_ranges(*flank_ranges)]
                ).cast(pa.binary())
                columns = [
                    batch["text_id"].take(row_idx[chunk]),
                    start,
                    count,
                    lead,
                    prefix_offsets[chunk],
                    prefix,
                    flanks,
                ]
                yield pa.record_batch(
                    columns,
                    ["text_id", "start", "count", "lead", "offset", "prefix", "flanks"],
                )

    location_schema = "text_id bigint, start int, count int, lead int"
    with temporary_results(texts.sparkSession):
        distinct_texts = texts.join(distinct_ids, "text_id", "left_semi")
        sampled, total_rows = store_and_count(
            distinct_texts.mapInArrow(
                sample_suffixes, f"seed bigint, {location_schema}"
            )
        )
        shared_seeds = store(
            sampled.groupBy("seed").agg(F.count("*").alias("size")).filter("size > 1")
        )
        candidates = salted_join(
            sampled,
            shared_seeds,
            ["seed"],
            "size",
            total_rows,
            F.struct("text_id", "start"),
        )
        locations = repartition_by_bucket(candidates, "text_id").groupBy("text_id")
        locations = locations.agg(
            F.expr("collect_list(struct(start, count, lead)) AS places")
        )
        locations = store_bucketed(locations, "text_id", outlive=True)
    return texts.join(locations, "text_id").mapInArrow(
        extract_prefixes_and_flanks,
        f"{location_schema}, offset bigint, prefix binary, flanks binary",
    )


def _select_minimisers(
    data: np.ndarray, text_offsets: np.ndarray, lengths: _PrefixLengths
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows that share a minimiser, as (text index, run start, window count, minimiser position)."""
    breakpoints = np.sort(
        np.concatenate([text_offsets, text_offsets - lengths.threshold + 1])
    )
    unused_bits = 8 * max(8 - lengths.seed, 0)
    for chunk_start in range(0, len(data) - lengths.threshold + 1, _POSITIONS_AT_ONCE):
        num_windows = min(
            _POSITIONS_AT_ONCE, len(data) - lengths.threshold + 1 - chunk_start
        )
        padded = np.append(
            data[chunk_start : chunk_start + num_windows + lengths.threshold],
            np.zeros(8, np.uint8),
        )
        ngrams = (
            np.ndarray(num_windows + lengths.rest, "<u8", padded, strides=1)
            << unused_bits
        )
        # Pack the position into the low bits so that the minimum is the first occurrence of the smallest hash.
        window_min = (ngrams * _HASH_FACTOR) >> 32 << 32 | np.arange(
            len(ngrams), dtype=np.uint64
        )
        while len(window_min) > num_windows:
            step = min(len(ngrams) - len(window_min) + 1, len(window_min) - num_windows)
            window_min = np.minimum(window_min[:-step], window_min[step:])
        is_run_start = np.append(True, window_min[1:] != window_min[:-1])
        is_run_start[
            breakpoints[
                slice(
                    *breakpoints.searchsorted([chunk_start, chunk_start + num_windows])
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        row_idx = text_offsets.searchsorted(chunk_start + run_starts, "right") - 1
        in_bounds = (
            chunk_start + run_starts + lengths.threshold <= text_offsets[row_idx + 1]
        )
        minimisers = chunk_start + window_min[run_starts].astype(np.uint32).astype(
            np.int64
        )
        yield row_idx[in_bounds], chunk_start + run_starts[in_bounds], np.diff(
            run_starts, append=num_windows
        )[in_bounds], minimisers[in_bounds]


def _rank_by_prefix_doubling(suffixes: DataFrame, lengths: _PrefixLengths) -> DataFrame:
    """Return the ``rank`` of each suffix whose ranked prefix is not unique, and the ``size`` of its rank group."""
    exploded = suffixes.selectExpr(
        "*", f"explode(sequence(0, {lengths.ranked - 1}, {lengths.seed})) AS at"
    )
    seeds = exploded.selectExpr(
        "text_id",
        "offset + at AS offset",
        f"substring(prefix, at + 1, {lengths.seed}) AS bytes",
    )
    ranks = _rerank(seeds, ["bytes"])
    prefix_len = lengths.seed
    while prefix_len < lengths.ranked:
        first_half = ranks.filter(f"offset % {2 * prefix_len} = 0").selectExpr(
            *_POSITION, "rank AS first"
        )
        shifted = ranks.selectExpr(
            "text_id", f"offset - {prefix_len} AS offset", "rank AS second"
        )
        second_half = shifted.filter(f"offset % {2 * prefix_len} = 0")
        ranks = _rerank(
            store(first_half.join(second_half, _POSITION)), ["first", "second"]
        )
        prefix_len = 2 * prefix_len
    return ranks


def _rerank(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each position the sort rank of its ``keys``, dropping positions whose key is unique."""
    with temporary_results(positions.sparkSession):
        duplicate_keys = (
            positions.groupBy(*keys).agg(F.count("*").alias("size")).filter("size > 1")
        )
        ranked_keys, total_rows = store_and_count(
            duplicate_keys.orderBy(*keys).withColumn(
                "rank", F.monotonically_increasing_id()
            ),
            "size",
        )
        ranks = salted_join(
            positions, ranked_keys, keys, "size", total_rows, F.struct(*_POSITION)
        )
        return store(ranks.select(*_POSITION, "rank", "size"), outlive=True)


def _repeated_strings(ranked: DataFrame, lengths: _PrefixLengths) -> DataFrame:
    """Return the byte ranges (text_id, start, end) of windows that match on rank, lead and flank bytes.

    This is the final doubling step. If a rank is salted into several parts, each part also emits one representative
    of each distinct window, so that duplicates can be matched across parts.
    """

    def find_duplicate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, _ in rebatch_by_group(batches, ["rank", "part"], PART_SUFFIXES // 4):
            flanks, flank_offsets = get_string_buffers(table["flanks"].combine_chunks())
            inputs = {
                name: table[name].to_numpy()
                for name in ("text_id", "start", "count", "lead", "rank", "parts")
            }
            row_idx = np.repeat(np.arange(len(table)), inputs["count"])
            shift = concat_ranges(np.zeros(len(table), np.int64), inputs["count"])
            keys = np.empty(
                len(row_idx),
                [("rank", "i8"), ("lead", "i4"), ("flanks", "u1", (lengths.rest,))],
            )
            keys["rank"], keys["lead"] = (
                inputs["rank"][row_idx],
                inputs["lead"][row_idx] - shift,
            )
            keys["flanks"] = sliding_window_view(flanks, lengths.rest)[
                flank_offsets[row_idx] + shift
            ]
            encoded_keys = make_binary_array(
                np.arange(len(row_idx) + 1) * keys.itemsize, keys.view(np.uint8)
            ).dictionary_encode()
            key_ids = encoded_keys.indices.to_numpy()

            # The windows of one suffix overlap, so the range from its first to its last duplicate covers the rest.
            duplicate_idx = np.flatnonzero(np.bincount(key_ids)[key_ids] > 1)
            first = duplicate_idx[np.diff(row_idx[duplicate_idx], prepend=-1) != 0]
            last = duplicate_idx[np.diff(row_idx[duplicate_idx], append=-1) != 0]
            salted_idx = np.flatnonzero(inputs["parts"][row_idx] > 1)
            distinct_idx = salted_idx[
                np.unique(key_ids[salted_idx], return_index=True)[1]
            ]
            outputs = (first, last, pa.nulls(len(first))), (
                distinct_idx,
                distinct_idx,
                encoded_keys.dictionary.take(key_ids[distinct_idx]),
            )
            for first, last, window_key in outputs:
                start, end = (
                    inputs["start"][row_idx[first]] + shift[idx].astype(np.int32)
                    for idx in (first, last)
                )
                columns = [
                    inputs["text_id"][row_idx[first]],
                    start,
                    end + lengths.threshold,
                    window_key.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, ["text_id", "start", "end", "string"])

    salted = ranked.withColumn("parts", F.ceil(F.col("size") / PART_SUFFIXES))
    salted = salted.withColumn("part", F.pmod(F.xxhash64(*_POSITION), "parts")).drop(
        "offset", "prefix", "size"
    )
    salted = salted.repartition(
        get_parallelism(ranked.sparkSession), "rank", "part"
    ).sortWithinPartitions("rank", "part")
    candidates = store(
        salted.mapInArrow(
            find_duplicate_windows, "text_id bigint, start int, end int, string binary"
        )
    )
    cross_part_matches = (
        candidates.dropna()
        .withColumn("parts", F.count("*").over(Window.partitionBy("string")))
        .filter("parts > 1")
    )
    return (
        candidates.filter("string IS NULL")
        .union(cross_part_matches.drop("parts"))
        .drop("string")
    )


def _remove_byte_ranges(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Merge each text's sorted byte ranges where they overlap or are adjacent, and remove them from the text."""
    for batch in arrays:
        for chunk in text_slices(batch.field("text")):
            (data, text_offsets), ranges = (
                get_string_buffers(batch.field("text")[chunk]),
                batch.field("runs")[chunk],
            )
            row_idx = np.repeat(
                np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
            )
            start, end = (
                text_offsets[row_idx] + field.to_numpy()
                for field in ranges.flatten().flatten()
            )
            running_max_end = np.maximum.accumulate(end)
            is_range_start = (np.diff(row_idx, prepend=-1) > 0) | (
                start > np.roll(running_max_end, 1)
            )
            row_idx, start, end = (
                row_idx[is_range_start],
                start[is_range_start],
                running_max_end[np.roll(is_range_start, -1)],
            )
            range_offsets = np.searchsorted(row_idx, np.arange(len(ranges) + 1))
            remaining = make_binary_array(
                text_offsets - sizes_to_offsets(end - start)[range_offsets],
                np.delete(data, concat_ranges(start, end - start)),
            )
            spans = make_struct_array(
                start=(start - text_offsets[row_idx]).astype(np.int32),
                end=(end - text_offsets[row_idx]).astype(np.int32),
            )
            yield make_struct_array(
                removed=lists(range_offsets, spans), kept=remaining.cast(pa.binary())
            )
