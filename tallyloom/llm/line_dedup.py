"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

Each line is normalised to its lower-case words and fingerprinted with a SimHash of four 32-bit blocks. Words are
assigned to blocks by hash, and each block is the bitwise majority vote of its words. Only the 15 smallest hashes in a
block vote, so most votes are unaffected even when a long line has many edits. By the pigeonhole principle, two lines
share a block if their fingerprints differ in at most three bits. They also share one if up to three words are inserted
or deleted, which would affect every block of a standard SimHash. A block with too few words to distinguish lines falls
back to the words of the whole line.

Similar lines often differ by more words than that, so each line also has bottom-k MinHash sketches: the sorted smallest
hashes of its long words and of its character n-grams. Every three consecutive sketch entries form a bucket key.
Inserting or deleting a hash only changes the adjacent buckets, so two sketches share a bucket if they have more than
2 * (d + 1) hashes in common and d that differ. Shorter lines use shorter n-grams. The shortest lines have too few
n-grams and instead get one bucket per deletion variant within the edit budget; two similar short lines always share
one of these.

Unrelated lines can collide on frequent features, but contain them at unrelated positions. A positional filter therefore
treats two lines in a bucket as candidates only if the bucket's features can be aligned within the edit budget. Unedited
features always pass this filter, as do SimHash blocks and deletion variants, which have no positions.

Candidates are verified by edit distance alone. To avoid generating all pairs up front, lines are first compared with
their bucket's leader, and then with each other only if they are not already connected. Pairs in large buckets are never
materialised: their lines are compared in a tiled join, and each task emits only the matching edges.
"""

import functools
import itertools
import math
import string
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import temp_column_name
from tallyloom.llm.components import label_components
from tallyloom.llm.tables import (
    document_key,
    document_order,
    salted_join,
    store,
    store_and_count,
)
from tallyloom.operators.joins import skew_join
from tallyloom.workspace import get_parallelism, temporary_results

# Longer lines are first compared in aligned chunks of this many characters, which accepts many pairs in linear time.
PIECE_CHARS = 2048
MIN_VOTERS, MAX_VOTERS = 3, 15
SKETCH_HASHES = 64
# Bucket entries are larger than the lines themselves, so a large corpus is shuffled in several passes.
LINES_PER_PASS, MAX_PASSES = 125_000, 16
# Each pair is shuffled with a line's text. A pass compares this many pairs, or half the line count if that is larger.
PAIRS_PER_PASS = 200_000
# Above this bucket size, the pair list is larger than the lines themselves, so they are compared in a tiled join.
MAX_LISTED_LINES = 256

# N-gram size, keyed by the minimum length of the longer line in a pair.
_GRAM_CHARS = {15: 3, 30: 5, 60: 6, 120: 8}
# Minimum word length for sketches. Shorter words are frequent, so unrelated lines share them too.
_LONG_WORD = 5
# A sketch entry's low byte is the feature's start position, quantised to 255 bins. This value marks a repeated feature.
_ANYWHERE = 255
_MARGIN = "  "
# Unless a line is very repetitive, this many of its smallest hashes contain enough distinct values to fill a sketch.
_USUALLY_ENOUGH = SKETCH_HASHES * 5 // 4
_LOW_HALF = (1 << 32) - 1
_STEP_CHARS, _ANCHOR_CHARS = 48, 8
_PROBE_CHARS = (3, 4, 5, 6, 8, 12, 24, 64, 256)
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Java matches an explicit character list several times faster than a Unicode class.
_WORDS_AND_SPACES = f"(?:[ {string.ascii_lowercase}]++|{_WORD_CHARACTER})++"

# Hash range boundaries that assign words to SimHash blocks.
_BORDERS = (-(1 << 62), 0, 1 << 62)
_BLOCKS = range(len(_BORDERS) + 1)
_EVERY_NIBBLE = 0x1111111111111111
_SIGN = -(1 << 63)
# A block occupies two bits in each of 16 nibbles. The high and low columns each interleave two blocks.
_BUCKETS = ", ".join(
    f"(shiftright({column}, {shift}) & {3 * _EVERY_NIBBLE}L) | {block << 2}"
    for block, (column, shift) in enumerate(itertools.product(("high", "low"), (0, 2)))
)


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the number removed as ``n_lines_removed``.

    Two lines match if they are equal after normalisation, or if they are a candidate pair with an edit similarity of at
    least ``similarity``. Candidate generation is approximate and can miss similar lines, especially when most words
    contain typos. The first occurrence in each connected component is kept, ordered by ``doc_id`` (nulls last) and then
    by line number.

    Text is split on line feeds. Lines without a letter or digit are always kept, so null and empty texts are unchanged.
    Rows with the same id and text are treated as one document and get the same result. Edit distance is exact at any
    length. Lines are identified by a 64-bit hash. Other columns are preserved, and empty input gives empty output.
    """
    flagged_df, mask_col = _flag_duplicate_lines(docs, similarity)
    n_removed = F.when(F.isnull(mask_col), 0).otherwise(
        F.size(F.array_remove(mask_col, False))
    )
    return flagged_df.withColumns(
        {"text": _remove_masked_lines(mask_col), "n_lines_removed": n_removed}
    ).drop(mask_col)


def drop_duplicate_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Like ``dedup_lines``, but omit the count column and drop documents whose words were all removed."""
    flagged_df, mask_col = _flag_duplicate_lines(docs, similarity)
    deduped_df = flagged_df.withColumn("text", _remove_masked_lines(mask_col))
    return deduped_df.filter(
        F.isnull(mask_col) | F.col("text").rlike(_WORD_CHARACTER)
    ).drop(mask_col)


def with_fingerprint(lines: DataFrame) -> DataFrame:
    """Add ``key``, a hash of the normalised ``line``, and its SimHash as two bigints, ``high`` and ``low``."""
    return _compute_fingerprints(lines, _word_hashes())


def _compute_fingerprints(lines: DataFrame, word_hashes: Column) -> DataFrame:
    boundaries = f"array({', '.join(f'{boundary}L' for boundary in _BORDERS)})"
    positions = [
        "0",
        *(f"int(array_position(hashes, {boundary}L))" for boundary in _BORDERS),
        "size(hashes) + 1",
    ]
    fallback_hashes = f"slice(array_except(hashes, {boundaries}), 1, {MAX_VOTERS})"
    voter_exprs = []
    for block in _BLOCKS:
        count = f"place{block + 1} - place{block} - 1"
        block_hashes = f"slice(hashes, place{block} + 1, least({count}, {MAX_VOTERS}))"
        voter_exprs.append(
            f"if({count} < {MIN_VOTERS}, {fallback_hashes}, {block_hashes}) AS voters{block}"
        )
    high, low = (
        f"{_majority_bits_sql(f'voters{block}')} | shiftleft({_majority_bits_sql(f'voters{block + 1}')}, 2)"
        for block in (0, 2)
    )
    return (
        lines.withColumn("words", word_hashes)
        .selectExpr(
            *lines.columns,
            "xxhash64(words) AS key",
            f"sort_array(array_union(words, {boundaries})) AS hashes",
        )
        .selectExpr(
            "*", *(f"{position} AS place{i}" for i, position in enumerate(positions))
        )
        .selectExpr(*lines.columns, "key", *voter_exprs)
        .selectExpr(*lines.columns, "key", f"{high} AS high", f"{low} AS low")
    )


def _split_normalised_words() -> Column:
    word_runs = F.regexp_extract_all(F.lower("line"), F.lit(_WORDS_AND_SPACES), 0)
    return F.split(F.array_join(word_runs, " "), " ")


def _word_hashes() -> Column:
    return F.array_remove(
        F.transform(_split_normalised_words(), lambda word: F.xxhash64(word)),
        F.xxhash64(F.lit("")),
    )


def _majority_bits_sql(hashes_col: str) -> str:
    """Build SQL that computes one SimHash block as the bitwise majority of the hashes in ``hashes_col``.

    The sums are unrolled because Spark does not generate code for lambdas. A nibble holds up to 15 votes, so one sum
    counts 16 bit positions at once. Each nibble is initialised so that a majority carries into its top bit, and the
    overall sum starts negative to avoid overflow.
    """
    bit_planes = []
    for bit in range(2):
        votes = (
            f"(shiftright(nvl(get({hashes_col}, {i}), 0L), {bit}) & {_EVERY_NIBBLE}L)"
            for i in range(MAX_VOTERS)
        )
        total = " + ".join(
            [
                f"((7 - size({hashes_col}) DIV 2) * {_EVERY_NIBBLE}L ^ ({_SIGN}L))",
                *votes,
            ]
        )
        bit_planes.append(
            f"shiftleft(shiftright(({total}) ^ ({_SIGN}L), 3) & {_EVERY_NIBBLE}L, {bit})"
        )
    return f"({' | '.join(bit_planes)})"


def _flag_duplicate_lines(docs: DataFrame, similarity: float) -> tuple[DataFrame, str]:
    """Return ``docs`` with a mask of the lines to remove (see ``_build_line_masks``), and the mask column's name."""
    texts = docs.select("doc_id", "text", document_key().alias("document"))
    with temporary_results(docs.sparkSession):
        occurrences, n_occurrences = store_and_count(_line_occurrences(texts))
        with temporary_results(docs.sparkSession):
            lines, n_lines = store_and_count(
                _distinct_lines(texts, similarity), "int(kind = 0)"
            )
            batches = (
                _candidate_members(batch, similarity)
                for batch in _bucket_members(lines, n_lines)
            )
            members = functools.reduce(
                DataFrame.union, (store(batch, outlive=True) for batch in batches)
            )
            line_counts = store(
                lines.filter("kind = 0").select("key", "copies"), outlive=True
            )
        normalised = store(
            _lookup_normalised_lines(
                members.selectExpr("explode(array(key, leader)) AS key"),
                occurrences,
                texts,
            )
        )
        components = _find_fuzzy_components(
            members, normalised, similarity, max(PAIRS_PER_PASS, n_lines // 2)
        )

        duplicate_keys = line_counts.join(components, "key", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        duplicate_keys = store(
            duplicate_keys.selectExpr(
                "key", "copies", "nvl(component, key) AS component"
            )
        )
        id_cols = ["document", "line_no"]
        duplicates = store(
            salted_join(
                occurrences,
                duplicate_keys,
                ["key"],
                "copies",
                n_occurrences,
                F.struct(*id_cols),
            )
        )
        canonical = duplicates.groupBy("component").agg(
            F.min(F.struct(*document_order(), "line_no")).alias("first")
        )
        masks = store(
            _build_line_masks(
                duplicates.join(canonical.select("first.*"), id_cols, "left_anti")
            ),
            outlive=True,
        )
    join_key = temp_column_name()
    mask_col = temp_column_name()
    return (
        docs.withColumn(join_key, document_key())
        .join(masks.toDF(join_key, mask_col), join_key, "left")
        .drop(join_key),
        mask_col,
    )


def _lines_with_words(texts: DataFrame) -> DataFrame:
    raw_lines = texts.select(
        "doc_id",
        "document",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    return raw_lines.filter(F.col("line").rlike(_WORD_CHARACTER))


def _line_occurrences(texts: DataFrame) -> DataFrame:
    return (
        _lines_with_words(texts)
        .withColumn("key", F.xxhash64(_word_hashes()))
        .drop("line")
    )


def _distinct_lines(texts: DataFrame, similarity: float) -> DataFrame:
    """Return each normalised line's ``key``, count (``copies``), length (``chars``) and bucketing features.

    Each line has one row per applicable ``kind`` of ``sketch``, always including kind 0.
    """
    normalised = _lines_with_words(texts).select(
        F.array_join(F.array_remove(_split_normalised_words(), ""), " ").alias("line")
    )
    lines = normalised.groupBy("line").agg(F.count("*").alias("copies"))
    lines = _compute_fingerprints(
        lines, F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    )
    lines = lines.withColumn("chars", F.length("line")).selectExpr(
        "*", f"{_deletion_variants_sql(similarity)} AS remnants"
    )
    return _with_sketches(lines, similarity).drop("line")


def _deletion_variants_sql(similarity: float) -> str:
    """Build SQL that hashes every deletion variant within the edit budget, for lines too short for n-grams."""
    deletions = "transform(sequence(1, length(rest) + 1), at -> concat(left(rest, at - 1), substring(rest, at + 1)))"
    step = f"(rests, unused) -> array_distinct(flatten(transform(rests, rest -> {deletions})))"
    variants = f"aggregate(array_repeat(0, {_max_edits_sql('chars', similarity)}), array(line), {step})"
    return f"if(chars < {min(_GRAM_CHARS)}, transform({variants}, rest -> xxhash64(rest)), array())"


def _features_sql(similarity: float) -> str:
    """Build SQL for a line's features: long words, and n-grams of each size used by it or by a longer, similar line.

    Each feature is a bigint with a hash in the high 32 bits and the word index or n-gram byte position in the low 32.
    """
    features = [
        "transform(long_words, (word, number) -> shiftleft(bigint(hash(word)), 32) | number)"
    ]
    for start, end in itertools.pairwise([*_GRAM_CHARS, 1 << 31]):
        ngram_bytes = 4 * _GRAM_CHARS[start]
        offsets = f"sequence(1, greatest(length(padded) - {ngram_bytes - 1}, 1), 4)"
        ngrams = f"transform({offsets}, at -> shiftleft(bigint(hash(substring(padded, at, {ngram_bytes}))), 32) | at)"
        # A fixed-width encoding avoids scanning from the line's start, and a lambda variable avoids copying the bytes.
        ngrams = (
            f"flatten(transform(array(encode(spaced, 'UTF-32')), padded -> {ngrams}))"
        )
        features.append(
            f"if(chars >= {start} * {similarity:.6f}BD AND chars < {end}, {ngrams}, array())"
        )
    return f"array({', '.join(features)})"


def _with_sketches(lines: DataFrame, similarity: float) -> DataFrame:
    """Return one row per line and ``kind`` of ``sketch``.

    A sketch lists the smallest feature hashes in order. Each entry packs three hash bytes and one position byte.
    """

    def ngram_offset(feature: str) -> str:
        return f"shiftright({feature} & {_LOW_HALF}L, 2)"

    def word_offset(feature: str) -> str:
        word_index = f"int({feature} & {_LOW_HALF}L)"
        # Every preceding long word has a minimum length, so the search can skip that many characters.
        return f"locate(concat(' ', long_words[{word_index}], ' '), spaced, {word_index} * {_LONG_WORD + 1} + 1)"

    # Outside a lambda, Spark generates code for the sort and the entries and runs it on unboxed values.
    fast_path = ", ".join(
        _sketch_entry_sql(f"get(ordered, {i})", str(i), ngram_offset)
        for i in range(_USUALLY_ENOUGH)
    )
    fast_path = f"if(kind = 0, {_general_sketch_sql(word_offset)}, array_distinct(slice(array({fast_path}), 1, size(ordered))))"
    is_complete = f"kind = 0 OR size(usual) >= {SKETCH_HASHES} OR size(ordered) <= {_USUALLY_ENOUGH}"
    sketch = f"if({is_complete}, usual, {_general_sketch_sql(ngram_offset)})"
    return (
        lines.selectExpr(
            "*",
            f"concat('{_MARGIN}', line, '{_MARGIN}') AS spaced",
            f"chars + {2 * len(_MARGIN)}L AS span",
            f"filter(split(line, ' '), word -> length(word) >= {_LONG_WORD}) AS long_words",
        )
        .selectExpr("*", f"posexplode({_features_sql(similarity)}) AS (kind, features)")
        .filter("kind = 0 OR size(features) > 0")
        .selectExpr("*", "sort_array(features) AS ordered")
        .selectExpr("*", f"{fast_path} AS usual")
        .selectExpr(
            *lines.columns, "kind", f"slice({sketch}, 1, {SKETCH_HASHES}) AS sketch"
        )
    )


def _sketch_entry_sql(feature: str, index: str, offset_fn: Callable[[str], str]) -> str:
    """Build SQL for the sketch entry of ``feature`` at ``index`` in ``ordered``. Duplicates get the same entry."""
    is_repeated = " OR ".join(
        f"shiftright({feature} ^ get(ordered, {index} {step}), 32) = 0"
        for step in ("- 1", "+ 1")
    )
    position = (
        f"if({is_repeated}, {_ANYWHERE}L, {offset_fn(feature)} * {_ANYWHERE}L DIV span)"
    )
    return f"int(shiftright(shiftleft({feature}, 8), 32) & -256L | {position})"


def _general_sketch_sql(offset_fn: Callable[[str], str]) -> str:
    """Build SQL for the sketch of the features in ``ordered``, handling any number of duplicates."""
    prefix_len = f"int(nvl(array_position(hashes, get(array_distinct(hashes), {SKETCH_HASHES})) - 1, size(hashes)))"
    prefix_len = f"transform(array(transform(ordered, feature -> shiftright(feature, 32))), hashes -> {prefix_len})[0]"
    prefix = f"if(size(ordered) <= {SKETCH_HASHES}, ordered, slice(ordered, 1, {prefix_len}))"
    return f"array_distinct(transform({prefix}, (feature, at) -> {_sketch_entry_sql('feature', 'at', offset_fn)}))"


def _build_line_masks(locations: DataFrame) -> DataFrame:
    """Build a boolean mask per document that is true for each line in ``locations`` and ends at the last such line."""
    line_numbers = locations.groupBy("document").agg(
        F.sort_array(F.collect_set("line_no")).alias("lines")
    )
    segment = (
        "array_append(array_repeat(false, line - nvl(get(lines, i - 1), -1) - 1), true)"
    )
    return line_numbers.selectExpr(
        "document", f"flatten(transform(lines, (line, i) -> {segment})) AS marks"
    )


def _remove_masked_lines(mask_col: str) -> Column:
    kept_lines = F.zip_with(
        F.split("text", "\n"),
        mask_col,
        lambda line, flag: F.when(~flag.eqNullSafe(True), line),
    )
    return F.when(F.isnull(mask_col), F.col("text")).otherwise(
        F.array_join(kept_lines, "\n")
    )


def _bucket_entries(lines: DataFrame, pass_index: int, n_passes: int) -> DataFrame:
    """Return one row per distinct line and ``bucket`` for the given pass.

    A bucket key is a SimHash block, a deletion variant, or a hash of three consecutive sketch entries. Because there
    are many rows, ``shape`` packs the copy count (1 byte), length (4 bytes) and positions (3 bytes) into one bigint.
    """
    lines = lines.selectExpr(
        "*", "shiftleft(least(copies, 127), 56) | shiftleft(bigint(chars), 24) AS shape"
    )
    sketch_buckets = lines.selectExpr(
        "key", "shape", "sketch", "posexplode(sketch) AS (at, head)"
    )
    # The first entry of each triple determines its pass, so buckets for other passes are never computed.
    sketch_buckets = sketch_buckets.filter(
        f"pmod(shiftright(head, 8), {n_passes}) = {pass_index} AND at + 2 < size(sketch)"
    )
    triple = ["head", "sketch[at + 1]", "sketch[at + 2]"]
    hashes = ", ".join(f"shiftright({entry}, 8)" for entry in triple)
    positions = " | ".join(
        f"shiftleft({entry} & 255, {8 * i})" for i, entry in enumerate(triple)
    )
    sketch_buckets = sketch_buckets.selectExpr(
        f"xxhash64({hashes}) AS bucket", "key", f"shape | {positions} AS shape"
    )
    positionless_buckets = lines.filter("kind = 0").selectExpr(
        f"explode(concat(array({_BUCKETS}), remnants)) AS bucket",
        "key",
        f"shape | {_ANYWHERE * 0x010101} AS shape",
    )
    return sketch_buckets.union(
        positionless_buckets.filter(f"pmod(bucket, {n_passes}) = {pass_index}")
    )


def _bucket_members(lines: DataFrame, n_lines: int) -> Iterator[DataFrame]:
    """Yield each pass's entries in multi-line buckets, with the bucket's ``count`` and most frequent line, ``x``."""
    n_passes = min(n_lines // LINES_PER_PASS + 1, MAX_PASSES)
    bucket_window = Window.partitionBy("bucket")
    rank = F.struct(F.shiftright("shape", 56).alias("copies"), "key", "shape")
    for pass_index in range(n_passes):
        # Nearly all buckets are singletons, so a groupBy would save nothing and require a join back to the entries.
        entries = _bucket_entries(lines, pass_index, n_passes).withColumn(
            "count", F.count("*").over(bucket_window)
        )
        yield entries.filter("count > 1").withColumn(
            "x", F.max(rank).over(bucket_window)
        )


def _candidate_members(members: DataFrame, similarity: float) -> DataFrame:
    """Keep the ``members`` that may need comparing with their ``leader`` (``fits_leader``) or with another member."""
    can_align = _can_align_sql(
        *_unpack_shape_sql("x.shape"), *_unpack_shape_sql("shape"), similarity
    )
    with_leader = members.selectExpr(
        "bucket",
        "count",
        "key",
        "shape",
        "x.key AS leader",
        f"{can_align} AS fits_leader",
    )
    return with_leader.filter("key != leader AND (count > 2 OR fits_leader)")


def _unpack_shape_sql(shape: str) -> tuple[str, str]:
    return f"(shiftright({shape}, 24) & {_LOW_HALF}L)", f"({shape} & {(1 << 24) - 1})"


def _can_align_sql(
    x_length: str, x_positions: str, y_length: str, y_positions: str, similarity: float
) -> str:
    """Build a SQL predicate for whether three features can be aligned between lines x and y within the edit budget.

    The shift between the lines starts at zero, passes through each feature's shift, and ends at the length difference.
    Each edit changes it by at most one. Like positions, lengths and shifts are measured in 255ths of a character.
    """
    x_padded_len, y_padded_len = (
        f"({length} + {2 * len(_MARGIN)}L)" for length in (x_length, y_length)
    )
    shifts = []
    for bits in (0, 8, 16):
        x, y = (
            f"nullif(shiftright({packed}, {bits}) & 255, {_ANYWHERE})"
            for packed in (x_positions, y_positions)
        )
        shifts.append(f"{y} * {y_padded_len} - {x} * {x_padded_len}")
    end_shift = f"({y_length} - {x_length}) * {_ANYWHERE}L"
    max_shift = (
        f"greatest(0, {end_shift}, greatest({', '.join(shifts)}) - {x_padded_len})"
    )
    min_shift = f"least(0, {end_shift}, least({', '.join(shifts)}) + {y_padded_len})"
    edit_budget = f"(greatest({x_length}, {y_length}) * (1 - {similarity:.6f}D) + 0.001D) * {_ANYWHERE}"
    return f"(2 * ({max_shift} - {min_shift}) - abs({end_shift}) <= {edit_budget})"


def _find_fuzzy_components(
    members: DataFrame, spelled: DataFrame, similarity: float, batch_size: int
) -> DataFrame:
    """Return the ``key`` and connected ``component`` of each distinct line that has a fuzzy match."""

    def dedup_pairs(pairs: DataFrame) -> DataFrame:
        # Comparisons are distributed by b. Preserve one of the pair's input orderings so that a leader stays in a.
        grouped = pairs.toDF("a", "b").groupBy(
            F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
        )
        return grouped.agg(F.min("a").alias("a")).selectExpr(
            "a", "if(a = low, high, low) AS b"
        )

    def verify_pairs(pairs: DataFrame, n_pairs: int) -> DataFrame:
        n_passes = n_pairs // batch_size + 1
        n_partitions = get_parallelism(pairs.sparkSession)
        # Repartition explicitly: pairs are small but expensive to compare, so Spark would use too few tasks.
        batches = (
            pairs.filter(f"pmod(b, {n_passes}) = {i}").repartition(
                n_partitions, "a", "b"
            )
            for i in range(n_passes)
        )
        return functools.reduce(
            DataFrame.union,
            (store(similar_pairs(batch, spelled, similarity)) for batch in batches),
        )

    leader_pairs, n_leader_pairs = store_and_count(
        dedup_pairs(members.filter("fits_leader").select("leader", "key"))
    )
    leader_components = label_components(
        verify_pairs(leader_pairs, n_leader_pairs)
    ).toDF("key", "component")

    # Each leader has now been checked against its whole bucket, so only pairs of non-leaders remain.
    is_large = f"count > {MAX_LISTED_LINES}"
    mixed, n_large_rows = store_and_count(
        _filter_mixed_buckets(members.filter("count > 2"), leader_components),
        f"int({is_large})",
    )
    small_buckets = mixed.filter(f"NOT {is_large}").select(
        "bucket", F.struct("key", "shape", "star", "main").alias("y")
    )
    can_align = _can_align_sql(
        *_unpack_shape_sql("x.shape"), *_unpack_shape_sql("y.shape"), similarity
    )
    candidates = (
        small_buckets.filter("y.star != y.main")
        .toDF("bucket", "x")
        .join(small_buckets, "bucket")
    )
    candidates = dedup_pairs(
        candidates.filter(
            f"(y.star = y.main OR y.star < x.star) AND {can_align}"
        ).select("x.key", "y.key")
    )
    edges = verify_pairs(
        *store_and_count(
            candidates.join(
                leader_pairs.union(leader_pairs.select("b", "a")),
                ["a", "b"],
                "left_anti",
            )
        )
    )

    n_passes = math.ceil(n_large_rows / batch_size)
    for pass_index in range(n_passes):
        large_buckets = mixed.filter(
            f"{is_large} AND pmod(leader, {n_passes}) = {pass_index}"
        )
        edges = edges.union(_find_links_by_tile(large_buckets, spelled, similarity))
    return label_components(edges.union(leader_components)).toDF("key", "component")


def _filter_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the ``members`` of buckets that span several components.

    Adds each member's component as ``star`` and the largest component in its bucket as ``main``.
    """
    labelled = members.join(components, "key", "left").withColumn(
        "star", F.coalesce("component", "key")
    )
    with_sizes = labelled.repartition("bucket").withColumn(
        "size", F.count("*").over(Window.partitionBy("bucket", "star"))
    )
    with_sizes = with_sizes.withColumn(
        "largest", F.max(F.struct("size", "star")).over(Window.partitionBy("bucket"))
    )
    mixed = with_sizes.filter("largest.size < count - 1")
    return mixed.selectExpr(
        "bucket", "count", "leader", "key", "shape", "star", "largest.star AS main"
    )


def _find_links_by_tile(
    large_buckets: DataFrame, spelled: DataFrame, similarity: float
) -> DataFrame:
    """Return edges (a, b) between components with similar lines in one of ``large_buckets``, checking every candidate.

    Buckets with the same leader and main component contain mostly the same lines, so they share a join key (``crowd``)
    and each text is shuffled once per key. The comparison runs as the join condition, so non-matching pairs are never
    materialised.
    """
    with temporary_results(large_buckets.sparkSession):
        entries = F.collect_list(F.struct("bucket", "shape")).alias("entries")
        lines = large_buckets.groupBy(
            F.xxhash64("leader", "main").alias("crowd"), "key", "star", "main"
        ).agg(entries)
        lines = lines.join(spelled, "key").withColumn("chars", F.length("line"))
        lines = store(
            lines.selectExpr("*", f"{_max_edits_sql('chars', similarity)} AS edits")
        )
        non_main_lines = lines.filter("star != main").select(
            "crowd", "star", "entries", "edits", "line", "chars"
        )
        all_lines = lines.select(
            "crowd",
            "star",
            "main",
            "entries.bucket",
            "entries.shape",
            "edits",
            "line",
            "chars",
        )
        pairs = skew_join(
            non_main_lines.toDF(
                "crowd", "a", "entries", "own_edits", "first", "n_first"
            ),
            all_lines.toDF(
                "crowd", "b", "main", "buckets", "shapes", "edits", "second", "n_second"
            ),
            ["crowd"],
        )
        can_align = _can_align_sql(
            "n_first", "entry.shape", "n_second", "shape", similarity
        )
        shape = "slice(shapes, int(array_position(buckets, entry.bucket)), 1)"
        shares_bucket = f"exists(entries, entry -> array_contains(buckets, entry.bucket) AND exists({shape}, shape -> {can_align}))"
        is_candidate = f"(b = main OR b < a) AND abs(n_first - n_second) <= allowed AND {shares_bucket}"
        pairs = _with_alignment_params(
            pairs.withColumn("allowed", F.greatest("own_edits", "edits"))
        )
        edges = pairs.filter(
            f"CASE WHEN {is_candidate} THEN int({_is_similar_sql()}) END = 1"
        )
        return store(edges.select("a", "b").distinct(), outlive=True)


def _lookup_normalised_lines(
    keys: DataFrame, occurrences: DataFrame, texts: DataFrame
) -> DataFrame:
    """Rebuild the normalised line for each of ``keys`` from one of its ``occurrences``, to avoid storing every line."""
    locations = occurrences.groupBy("key").agg(
        F.expr("min(struct(document, line_no)) AS place")
    )
    locations = locations.join(keys.distinct(), "key", "left_semi").select("place.*")
    selected = F.zip_with(
        F.split("text", "\n"), "marks", lambda line, flag: F.when(flag, line)
    )
    lines = (
        texts.join(_build_line_masks(locations), "document")
        .select(F.explode(selected).alias("line"))
        .dropna()
        .distinct()
    )
    lines = lines.select(F.array_remove(_split_normalised_words(), "").alias("words"))
    return lines.selectExpr(
        "xxhash64(transform(words, word -> xxhash64(word))) AS key",
        "concat_ws(' ', words) AS line",
    )


def similar_pairs(pairs: DataFrame, spelled: DataFrame, similarity: float) -> DataFrame:
    """Return the key pairs (a, b) whose lines in ``spelled`` (key, line) meet the edit ``similarity`` threshold."""
    text_pairs = (
        pairs.join(spelled.toDF("a", "first"), "a")
        .join(spelled.toDF("b", "second"), "b")
        .selectExpr("*", "length(first) AS n_first", "length(second) AS n_second")
        .selectExpr(
            "*",
            f"{_max_edits_sql('greatest(n_first, n_second)', similarity)} AS allowed",
        )
    )
    # A plain filter would be pushed down into the join and recompute the lengths at every step.
    return _with_alignment_params(text_pairs).selectExpr(
        "a", f"explode(if({_is_similar_sql()}, array(b), NULL)) AS b"
    )


def _max_edits_sql(length: str, similarity: float) -> str:
    return f"int({length} * (1 - {similarity:.6f}BD))"


def _with_alignment_params(pairs: DataFrame) -> DataFrame:
    stride = f"greatest({_STEP_CHARS}, int(sqrt(n_first))) AS stride"
    return pairs.selectExpr(
        "*", stride, "shiftright(n_second - n_first - allowed, 1) AS least_shift"
    )


def _is_similar_sql() -> str:
    """Build a SQL predicate for whether the edit distance between ``first`` and ``second`` is at most ``allowed``.

    A lower bound rejects most unrelated pairs and upper bounds accept most similar ones, without affecting the result.
    Only the remaining pairs need the quadratic comparison.
    """
    chunk_distance = f"levenshtein(substring(first, at, {PIECE_CHARS}), substring(second, at, {PIECE_CHARS}), allowed - edits)"
    # levenshtein returns -1 above its threshold, which pmod maps to a value over the edit budget.
    add_chunk = f"(edits, at) -> if(edits > allowed, edits, edits + pmod({chunk_distance}, allowed + 2))"
    chunked_upper_bound = f"aggregate(sequence(1, greatest(n_first, n_second), {PIECE_CHARS}), 0, {add_chunk})"
    return f"""
        abs(n_first - n_second) <= allowed AND NOT {_exceeds_edit_lower_bound_sql()} AND (
            {_edit_upper_bound_sql()} <= allowed
            OR (greatest(n_first, n_second) > {PIECE_CHARS} AND {chunked_upper_bound} <= allowed)
            OR {_trimmed_edit_distance_sql()} >= 0
        )
    """


def _trimmed_edit_distance_sql() -> str:
    """Build SQL for the edit distance, or -1 if it exceeds ``allowed``.

    The common prefix and suffix do not affect the distance, so they are trimmed first.
    """

    def common_affix_length(side: str, max_len: str) -> str:
        next_len = "(known + shiftleft(1, bit))"
        step = f"(known, bit) -> if({next_len} <= {max_len} AND {side}(first, {next_len}) = {side}(second, {next_len}), {next_len}, known)"
        return f"array(aggregate(sequence(int(log2({max_len} + 1)), 0, -1), 0, {step}))"

    trimmed = (
        f"substring({line}, head + 1, n_{line} - head - tail)"
        for line in ("first", "second")
    )
    distance = f"levenshtein({', '.join(trimmed)}, allowed)"
    shorter_len = "least(n_first, n_second)"
    distance = f"transform({common_affix_length('right', f'{shorter_len} - head')}, tail -> {distance})[0]"
    return (
        f"transform({common_affix_length('left', shorter_len)}, head -> {distance})[0]"
    )


def _exceeds_edit_lower_bound_sql() -> str:
    """Build a SQL predicate for whether a lower bound on the edit distance exceeds ``allowed``.

    The bound counts disjoint substrings of the first line that do not occur nearby in the second, since each costs at
    least one edit. Because the line ends must also align, an unedited substring is shifted by between ``least_shift``
    and ``least_shift + allowed``. The scan greedily takes the shortest missing substring at each step.
    """
    search_window = "greatest(at + least_shift, 1), allowed"
    probes = " ".join(
        f"WHEN NOT contains(string(substring(other, {search_window} + {size + 1})), string(substring(own, at, {size}))) "
        f"THEN at + {size}"
        for size in _PROBE_CHARS
    )
    step = f"(at, unused) -> CASE WHEN at > n_first THEN n_first + 2 {probes} ELSE n_first + 2 END"
    scan = f"(own, other) -> aggregate(array_repeat(0, allowed + 1), 1, {step})"
    return f"(zip_with(array({_last_bytes_sql('first')}), array({_last_bytes_sql('second')}), {scan})[0] <= n_first + 1)"


def _last_bytes_sql(line: str) -> str:
    """Build SQL that keeps only the last UTF-8 byte of each character.

    Equal substrings stay equal and can be sliced by byte offset without counting characters.
    """
    leading_bytes = r"r'[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])'"
    last_bytes = f"encode(regexp_replace(decode(binary({line}), 'ISO-8859-1'), {leading_bytes}, ''), 'ISO-8859-1')"
    return f"if(octet_length({line}) = n_{line}, binary({line}), {last_bytes})"


def _edit_upper_bound_sql() -> str:
    """Build SQL for a usually tight upper bound on the edit distance: the sum of distances between short segments.

    Each segment of the second line ends at a nearby match of the anchor, the text following the first line's segment.
    """
    anchor = f"substring(first, at + stride, {_ANCHOR_CHARS})"
    expected_pos = "walk.at + stride"
    anchor_pos = f"walk.at - 1 + nullif(instr(substring(second, walk.at, 2 * stride), {anchor}), 0)"
    segment_end = f"""
        CASE
            WHEN at + stride > n_first THEN greatest(n_second + 1, walk.at)
            WHEN substring(second, {expected_pos}, {_ANCHOR_CHARS}) = {anchor} THEN {expected_pos}
            ELSE nvl({anchor_pos}, {expected_pos})
        END
    """
    segment_a = "substring(first, at, stride)"
    segment_b = "substring(second, walk.at, next - walk.at)"
    next_state = f"struct(next AS at, walk.edits + if({segment_a} = {segment_b}, 0, levenshtein({segment_a}, {segment_b})) AS edits)"
    step = f"(walk, at) -> if(walk.edits > allowed, walk, transform(array({segment_end}), next -> {next_state})[0])"
    return f"aggregate(sequence(1, n_first, stride), struct(1 AS at, 0 AS edits), {step}).edits"
