"""Benchmark decontamination: detect exact and near-duplicate copies of benchmark items in a corpus.

A 64-bit SimHash is computed for each item-sized sliding window of every document, with a stride of one word. To limit
the number of window sizes, an item's size is rounded down by up to a fifth, and its first, middle and last windows are
indexed. Fingerprints are split into three blocks. Two fingerprints within the Hamming radius differ by at most a third
of the radius in at least one block, and the index stores every such block variant, so the lookup has no false negatives
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each candidate is then
verified against the shingles of the whole item.

A truncated or heavily edited passage may have no matching window. It must still contain one of the item's anchors: its
highest-weighted shingles, whose total weight exceeds what a match may omit. Each anchor hit is therefore a candidate too.

The corpus is not shuffled. The benchmark is broadcast in slices of bounded size, with one corpus scan per slice.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    lists,
    concat_ranges,
    temp_column_name,
    to_python_strings,
    text_slices,
)
from tallyloom.llm.tables import document_key, salted_join, store, store_and_count
from tallyloom.llm.words import TokenisedTexts, letters_and_digits, mix64, shingle_sets
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ranking import with_exclusive_cumsum
from tallyloom.workspace import temporary_results

_BLOCKS, _BLOCK_BITS, _WINDOWS_PER_ITEM = 3, 21, 3
# Short words are the most frequent, so longer words get double weight (two votes) in the SimHash.
_SHORT_WORD_LENGTH = 3
# Sized so that the vote counts for one batch of windows fit in the CPU cache.
_WINDOW_BATCH_SIZE = 4096
_ANCHOR_MASK = (1 << 21) - 1
_MATCH_SCHEMA = pa.schema(
    {
        "document": pa.binary(),
        "item": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "similarity": pa.float64(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    radius: int = 8,
    slice_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the best match for each ``benchmark`` item (item_id, text) in each document that contains it.

    The output columns are ``document`` (see ``document_key``), ``item_id``, ``start`` and ``end`` in code points, and
    ``similarity``: the weighted fraction of the item's ``width``-word shingles found in the passage. Shingles shared
    by many items, such as a common instruction, are down-weighted. Ties go to the earliest match.

    Case, punctuation and whitespace are ignored. Null texts and texts without words never match, on either side. An
    item shorter than one shingle only matches a document with exactly those words. Duplicate rows count once, null
    ids are treated as ordinary ids, and there is no limit on text length. Other columns are ignored. The result is
    empty if either input is empty.
    """
    spark = docs.sparkSession
    corpus = docs.select(document_key().alias("document"), "text")
    with temporary_results(spark):
        items = _prepare_benchmark_items(benchmark, width, radius, slice_bytes)
        slice_matches = [
            _search(
                corpus,
                items.filter(F.col("slice") == slice_id).drop("item_id").toArrow(),
                similarity,
                width,
                radius,
            )
            for slice_id in [
                row.slice for row in items.select("slice").distinct().collect()
            ]
            or [0]
        ]
        matches = functools.reduce(DataFrame.union, slice_matches).join(
            items.select("item", "item_id"), "item"
        )
        best_matches = matches.groupBy("document", "item_id").agg(
            F.expr("min(struct(-similarity, start, end, similarity)) AS best")
        )
        return store(
            best_matches.select(
                "document", "item_id", "best.start", "best.end", "best.similarity"
            ),
            outlive=True,
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop documents matched by ``find_contamination``, which receives ``kwargs``. Other rows are left unchanged."""
    join_key = temp_column_name()
    contaminated = find_contamination(docs, benchmark, **kwargs).select(
        F.col("document").alias(join_key)
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(broadcast_if_small(contaminated), join_key, "left_anti")
        .drop(join_key)
    )


def window_size(n_words: int) -> int:
    """Return the window size for an item of ``n_words`` words, rounded down to three significant bits.

    Items over eight words exclude their first and last word, which may be concatenated with the surrounding text.
    """
    n_inner_words = n_words - 2 if n_words > 8 else n_words
    shift = max(n_inner_words.bit_length() - 3, 0)
    return n_inner_words >> shift << shift


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, sizes: list[int]
) -> dict[int, np.ndarray]:
    """Return the SimHash fingerprint of every sliding window of words, keyed by window size."""
    fingerprints_by_size = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    }
    max_size = max((size for size in sizes if size <= len(hashes)), default=1)
    step = max(_WINDOW_BATCH_SIZE, max_size)
    for start in range(0, len(hashes), step):
        word_slice = slice(start, start + step + max_size - 1)
        bits = (
            np.unpackbits(hashes[word_slice].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
        )
        vote_sums = {1: (bits + bits - 1) * weights[word_slice, None]}
        for size, fingerprints in fingerprints_by_size.items():
            if start < len(fingerprints):
                fingerprints[start : start + step] = np.packbits(
                    _sum_window_votes(vote_sums, size)[:step] > 0
                ).view(np.uint64)
    return fingerprints_by_size


def _sum_window_votes(vote_sums: dict[int, np.ndarray], size: int) -> np.ndarray:
    """Sum the bit votes of every ``size``-word window from two shorter windows, memoising in ``vote_sums``."""
    if size not in vote_sums:
        head_size = 1 << (size - 1).bit_length() - 1
        head = _sum_window_votes(vote_sums, head_size)[: head_size - size]
        tail = _sum_window_votes(vote_sums, size - head_size)[head_size:]
        vote_sums[size] = np.add(head, tail, dtype=np.min_scalar_type(-2 * size - 1))
    return vote_sums[size]


class HammingIndex:
    """Multi-index hash tables for finding all fingerprints within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        bit_combinations = itertools.chain(
            *(
                itertools.combinations(range(_BLOCK_BITS), n)
                for n in range(radius // _BLOCKS + 1)
            )
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int32
        )
        for block in range(_BLOCKS):
            variants = (self._block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            order = variants.argsort()
            is_present = np.zeros(1 << _BLOCK_BITS, bool)
            is_present[variants] = True
            self.tables.append(
                (
                    np.packbits(is_present, bitorder="little"),
                    variants[order],
                    (order // len(flip_masks)).astype(np.int32),
                )
            )

    def within_radius(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for block, (bitmap, variants, fingerprint_idx) in enumerate(self.tables):
            values = self._block(queries, block)
            hits = np.flatnonzero(
                (bitmap.take(values >> 3) >> (values.astype(np.uint8) & 7) & 1).view(
                    bool
                )
            )
            range_starts = variants.searchsorted(values[hits])
            counts = variants.searchsorted(values[hits], "right") - range_starts
            query_idx = np.repeat(hits, counts)
            stored_idx = fingerprint_idx[concat_ranges(range_starts, counts)]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self.fingerprints[stored_idx])
                <= self.radius
            )
            pairs.update(
                zip(query_idx[in_radius].tolist(), stored_idx[in_radius].tolist())
            )
        return pairs

    @staticmethod
    def _block(fingerprints: np.ndarray, block: int) -> np.ndarray:
        return (fingerprints >> block * _BLOCK_BITS).astype(np.int32) & (
            1 << _BLOCK_BITS
        ) - 1


def _tokenise_and_hash(
    texts: list[str],
) -> tuple[TokenisedTexts, np.ndarray, np.ndarray]:
    words = TokenisedTexts([text.casefold() for text in texts], letters_and_digits)
    return (
        words,
        words.hashes(),
        np.int8(1) + (words.ends - words.starts > _SHORT_WORD_LENGTH),
    )


def _positional_shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle at every position, using the same hash as ``shingle_sets``."""
    n_shingles = max(len(hashes) - width + 1, 0)
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    return mix64(
        sum(hashes[i : i + n_shingles] * factor for i, factor in enumerate(factors))
    ).view(np.int64)


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, radius: int, slice_bytes: int
) -> DataFrame:
    """Return each distinct item with its word hashes, SimHash weights, weighted shingles and ``slice`` number."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words, hashes, weights = _tokenise_and_hash(
                    to_python_strings(batch["text"][row_slice])
                )
                shingles, shingle_offsets = shingle_sets(hashes, words.bounds, width)
                word_columns = [
                    lists(words.bounds, values)
                    for values in (hashes.view(np.int64), weights)
                ]
                columns = [*word_columns, lists(shingle_offsets, shingles)]
                yield pa.record_batch(
                    [batch["item_id"][row_slice], *columns],
                    names=["item_id", "words", "votes", "shingles"],
                )

    id_type = benchmark.select("item_id").dtypes[0][1]
    schema = f"item_id {id_type}, words array<bigint>, votes array<tinyint>, shingles array<bigint>"
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .mapInArrow(extract_features, schema)
    )
    items, n_postings = store_and_count(
        items.withColumn("item", F.monotonically_increasing_id()), "size(shingles)"
    )
    postings = items.selectExpr("item", "explode(shingles) AS shingle")
    postings_with_counts = salted_join(
        postings,
        store(postings.groupBy("shingle").count()),
        ["shingle"],
        "count",
        n_postings,
        F.col("item"),
    )
    weighted_shingles = postings_with_counts.groupBy("item").agg(
        F.expr(
            "sort_array(collect_list(struct(shingle, 1 / count AS weight))) AS shingles"
        )
    )
    items = store(items.drop("shingles").join(weighted_shingles, "item"))
    n_variants = _BLOCKS * sum(
        math.comb(_BLOCK_BITS, n) for n in range(radius // _BLOCKS + 1)
    )
    estimated_bytes = F.expr(
        f"{8 * _WINDOWS_PER_ITEM * n_variants}L + 9L * size(words) + 16L * size(shingles)"
    )
    return with_exclusive_cumsum(items, estimated_bytes, ["item"], "before").withColumn(
        "slice", F.expr(f"before DIV {slice_bytes}")
    )


def _search(
    corpus: DataFrame, items: pa.Table, similarity: float, width: int, radius: int
) -> DataFrame:
    items_broadcast = corpus.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _BenchmarkMatcher(items_broadcast.value, similarity, width, radius)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                doc_keys = batch["document"][row_slice].to_pylist()
                matches = [
                    (doc_keys[row], *match)
                    for row, *match in matcher.matches(
                        to_python_strings(batch["text"][row_slice])
                    )
                ]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_MATCH_SCHEMA.names, match)) for match in matches],
                    _MATCH_SCHEMA,
                )

    matches_df = store(
        corpus.mapInArrow(
            search_partition,
            "document binary, item bigint, start int, end int, similarity double",
        )
    )
    items_broadcast.destroy()
    return matches_df


class _BenchmarkMatcher:
    """Matches texts against one benchmark slice, using a Hamming index per window size and the items' anchors."""

    def __init__(self, items: pa.Table, similarity: float, width: int, radius: int):
        self.items = items
        self.similarity = similarity
        self.width = width
        self.windows: dict[int, list[tuple[int, int]]] = {}
        fingerprints_by_size: dict[int, list[int]] = {}
        for item, (words, weights) in enumerate(zip(items["words"], items["votes"])):
            size = window_size(len(words))
            fingerprints = window_fingerprints(
                words.values.to_numpy().view(np.uint64),
                weights.values.to_numpy(),
                [size],
            )[size]
            for offset in {0, len(fingerprints) // 2, len(fingerprints) - 1}:
                self.windows.setdefault(size, []).append((item, offset))
                fingerprints_by_size.setdefault(size, []).append(fingerprints[offset])
        self.indexes = {
            size: HammingIndex(np.array(fingerprints), radius)
            for size, fingerprints in fingerprints_by_size.items()
        }
        anchors = np.hstack(
            [np.empty((3, 0), np.int64), *map(self._anchors_of, range(len(items)))]
        )
        self.anchors, self.anchor_items, self.anchor_offsets = anchors.take(
            anchors[0].argsort(), axis=1
        )
        self.may_be_anchor = np.zeros(_ANCHOR_MASK + 1, bool)
        self.may_be_anchor[self.anchors & _ANCHOR_MASK] = True

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield the best match for each item in each text as (text index, item, start, end, similarity)."""
        words, hashes, weights = _tokenise_and_hash(texts)
        word_to_row, best_matches = words.owners(), {}
        candidates = self._anchored(hashes, word_to_row)
        for size, fingerprints in window_fingerprints(
            hashes, weights, list(self.indexes)
        ).items():
            for pos, window_idx in self.indexes[size].within_radius(fingerprints):
                item, offset = self.windows[size][window_idx]
                if word_to_row[pos] == word_to_row[pos + size - 1]:
                    candidates.add((int(word_to_row[pos]), item, pos - offset))
        for row, item, pos in sorted(candidates):
            if (best_score := best_matches.get((row, item), (0,))[0]) < 1:
                item_length = len(self.items["words"][item])
                text_bounds = words.bounds[row : row + 2]
                # Pad the span, since insertions can make the passage longer than the item.
                padding = max(item_length // 5, 1)
                start, end = np.clip(
                    [pos - padding, pos + item_length + padding], *text_bounds
                )
                score = self._share_held(item, hashes[start:end])
                if score >= self.similarity - 1e-12 and score > best_score:
                    best_matches[row, item] = score, *self._extent(
                        item, hashes, start, end
                    )
        for (row, item), (score, first_word, last_word) in best_matches.items():
            span = (
                np.array([words.starts[first_word], words.ends[last_word]])
                - words.text_starts[row]
            )
            yield row, self.items["item"][item].as_py(), *_map_to_original_offsets(
                texts[row], span
            ), score

    def _anchors_of(self, item: int) -> np.ndarray:
        """Return an item's anchors as a three-row array: shingle hashes, item index and word offsets in the item."""
        shingles, weights = (
            field.to_numpy() for field in self.items["shingles"][item].values.flatten()
        )
        weight_order = np.argsort(-weights, kind="stable")
        cutoff = np.searchsorted(
            weights[weight_order].cumsum() / weights.sum(), 1 - self.similarity + 1e-9
        )
        shingle_hashes = _positional_shingle_hashes(
            self.items["words"][item].values.to_numpy().view(np.uint64), self.width
        )
        offsets = np.flatnonzero(
            np.isin(shingle_hashes, shingles[weight_order[: cutoff + 1]])
        )
        return np.stack([shingle_hashes[offsets], np.full_like(offsets, item), offsets])

    def _anchored(
        self, hashes: np.ndarray, word_to_row: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return a candidate (text index, item index, implied start word of the item) for each anchor hit."""
        shingles = _positional_shingle_hashes(hashes, self.width)
        hits = np.flatnonzero(self.may_be_anchor.take(shingles & _ANCHOR_MASK))
        hits = hits[word_to_row[hits] == word_to_row[hits + self.width - 1]]
        range_starts = self.anchors.searchsorted(shingles[hits])
        counts = self.anchors.searchsorted(shingles[hits], "right") - range_starts
        positions = np.repeat(hits, counts)
        anchor_idx = concat_ranges(range_starts, counts)
        item_starts = positions - self.anchor_offsets[anchor_idx]
        return set(
            zip(
                word_to_row[positions].tolist(),
                self.anchor_items[anchor_idx].tolist(),
                item_starts.tolist(),
            )
        )

    def _share_held(self, item: int, passage: np.ndarray) -> float:
        shingles, weights = (
            field.to_numpy() for field in self.items["shingles"][item].values.flatten()
        )
        passage_shingles, _ = shingle_sets(
            passage, np.array([0, len(passage)]), self.width
        )
        return float(
            weights[np.isin(shingles, passage_shingles, assume_unique=True)].sum()
            / weights.sum()
        )

    def _extent(
        self, item: int, hashes: np.ndarray, start: int, end: int
    ) -> tuple[int, int]:
        """Return the first and last word positions in [``start``, ``end``) covered by one of the item's shingles."""
        item_hashes = (
            self.items["words"][item].values.to_numpy().view(np.uint64).tolist()
        )
        width = min(self.width, len(item_hashes))
        passage = hashes[start:end].tolist()
        shingles = {
            tuple(item_hashes[i : i + width])
            for i in range(len(item_hashes) - width + 1)
        }
        match_offsets = [
            i
            for i in range(len(passage) - width + 1)
            if tuple(passage[i : i + width]) in shingles
        ]
        return start + match_offsets[0], start + match_offsets[-1] + width - 1


def _map_to_original_offsets(text: str, positions: np.ndarray) -> list[int]:
    """Map offsets in the case-folded text back to offsets in ``text``.

    Case folding expands some characters, such as U+00DF (sharp s) to "ss", which shifts all later offsets.
    """
    if len(text.casefold()) != len(text):
        positions = np.searchsorted(
            np.cumsum([0, *(len(character.casefold()) for character in text)]),
            positions,
        )
    return positions.tolist()
