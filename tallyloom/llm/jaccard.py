"""Exact Jaccard similarity self-join over document word shingles, using prefix filtering and tries.

1. Deduplicate documents that have identical shingle sets.
2. Prefilter the sets. Similar sets must share many of their smallest hashes, which eliminates most sets cheaply and
   without false negatives.
3. Sort the remaining shingles by ascending document frequency. Shingles that occur in exactly the same sets are merged
   into one weighted token, and those unique to a single set are only counted.
4. Assign each set to the blocks of its prefix tokens, since the first common token of two similar sets lies in both
   prefixes. Large blocks are split into tiles.
5. Within each tile, index one side in a trie and probe it with the other. Overlap is computed once for all sets under
   a node, and a subtree is pruned as soon as the remaining lengths cannot reach the threshold.

Tiles emit match counts and a spanning forest, never the matching pairs themselves.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    sizes_to_offsets,
    lists,
    concat_ranges,
    temp_column_name,
    to_python_strings,
    text_slices,
    rebatch_by_group,
)
from tallyloom.llm.components import label_components
from tallyloom.llm.tables import (
    document_key,
    document_order,
    salted_join,
    store,
    store_and_count,
)
from tallyloom.llm.words import TokenisedTexts, shingle_sets
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.workspace import get_parallelism, temporary_results

# Approximate maximum number of sets and tokens on each side of a tile.
TILE_SETS, TILE_TOKENS = 384, 100_000

# A set's sample covers the number of shingles allowed to differ, plus this percentage of the set's size.
# A set can only have a match if at least that many extra sampled shingles are shared.
_SAMPLE_MARGIN = 10
_WHITE_SPACE = " \t\n\v\f\r"


def group_similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Returns one row per input row with ``doc_id``, the ``document`` key, ``n_shingles``, ``component_id`` (the smallest
    id in the connected component), ``n_links`` (the number of other rows it matches) and ``is_first`` (whether it is
    the first document in its group).

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``width`` words forms a single
    shingle. Texts that are null or have no words match nothing. Duplicate rows match each other, but rows that share
    only an id do not. ``component_id`` is null only if every id in the group is null. Shingles are compared by 64-bit
    hash. Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the threshold is a percentage above 0."
        )
    texts = docs.select("doc_id", document_key().alias("document"), "text")
    with temporary_results(docs.sparkSession):
        summaries, row_count = store_and_count(
            _summarise_shingle_sets(texts, width, percent).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        first_doc = F.min(F.struct(*document_order())).alias("first")
        sets = store(
            summaries.groupBy("content", "size").agg(
                first_doc, F.expr("min(row) AS set_id"), F.expr("count(*) AS copies")
            )
        )
        ordered_sets = _build_ordered_sets(
            _prefilter_sets(summaries, sets, percent), texts, width, percent
        )
        matches = store(_search_tiles(ordered_sets, percent))

        labels = label_components(matches.selectExpr("set_id AS a", "root AS b")).toDF(
            "set_id", "component"
        )
        link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
        sets = sets.join(labels, "set_id", "left").join(link_counts, "set_id", "left")
        sets = store(sets.withColumn("component", F.coalesce("component", "set_id")))
        components = store(
            sets.groupBy("component").agg(
                F.min("first").alias("head"), F.count("*").alias("count")
            )
        )
        sets = store(
            salted_join(
                sets, components, ["component"], "count", row_count, F.col("set_id")
            )
        )
        result = salted_join(
            summaries.drop("size"), sets, ["content"], "copies", row_count, F.col("row")
        ).selectExpr(
            "doc_id",
            "document",
            "size AS n_shingles",
            "head.doc_id AS component_id",
            "if(size = 0, 0, nvl(links, 0) + copies - 1) AS n_links",
            "document = head.document AS is_first",
        )
        return store(result, outlive=True)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each ``group_similar_documents`` group.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    key_col = temp_column_name()
    duplicates = (
        group_similar_documents(docs, width, percent)
        .filter("NOT is_first")
        .select(F.col("document").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(duplicates.distinct(), key_col, "left_anti")
        .drop(key_col)
    )


def _normalise_char(character: str) -> str:
    return (
        " "
        if character in _WHITE_SPACE
        else character.lower() if character.isascii() else character
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = TokenisedTexts(
                to_python_strings(batch["text"][row_slice]), _normalise_char
            )
            yield batch[row_slice].drop_columns("text"), *shingle_sets(
                words.hashes(), words.bounds, width
            )


def _summarise_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Summarise each row's shingle set as a ``content`` digest, a ``size`` and a ``sample`` of its smallest hashes."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingles, offsets in _shingle_batches(batches, width):
            spans = zip(
                itertools.pairwise(offsets.tolist()), batch["document"].to_pylist()
            )
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end]) if start < end else doc_key
                for (start, end), doc_key in spans
            ]
            sizes = np.diff(offsets)
            sample_sizes = sizes - sizes * max(percent - _SAMPLE_MARGIN, 0) // 100
            samples = lists(
                sizes_to_offsets(sample_sizes),
                shingles[concat_ranges(offsets[:-1], sample_sizes)],
            )
            yield pa.record_batch(
                [*batch.columns, pa.array(digests), sizes, samples],
                [*batch.schema.names, "content", "size", "sample"],
            )

    summary_schema = (
        "document binary, content binary, size bigint, sample array<bigint>"
    )
    return texts.mapInArrow(
        summarise_batches,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {summary_schema}",
    )


def _prefilter_sets(summaries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate sets: those that share enough of their sample with other samples to possibly have a match."""
    representatives = broadcast_if_small(sets.select("set_id"))
    samples = summaries.selectExpr("row AS set_id", "sample").join(
        representatives, "set_id", "left_semi"
    )
    by_shingle = samples.selectExpr("set_id", "explode(sample) AS shingle").groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("count")
    ).filter("count = 1")
    sets_with_counts = sets.join(
        singletons.groupBy("set_id").agg(F.count("*").alias("lone")), "set_id", "left"
    )
    shared_count_sql = (
        f"size - size * {max(percent - _SAMPLE_MARGIN, 0)} DIV 100 - nvl(lone, 0)"
    )
    candidates = sets_with_counts.filter(
        f"size > 0 AND 100 * ({shared_count_sql}) >= {min(percent, _SAMPLE_MARGIN)} * size"
    )
    return store(candidates.select("set_id", "size", "copies", "first.document"))


def _build_ordered_sets(
    sets: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each set's shared ``tokens`` in global order, and the ``routes`` (blocking keys) of its prefix tokens.

    A token's route is the smallest id among the sets that contain it, so the many tokens shared by a cluster of
    near-duplicates map to only a few blocks.
    """

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles, offsets in _shingle_batches(batches, width):
            yield batch.append_column("shingles", lists(offsets, shingles))

    candidate_texts = (
        texts.join(broadcast_if_small(sets), "document")
        .select("set_id", "text")
        .dropDuplicates(["set_id"])
    )
    shingled, posting_count = store_and_count(
        candidate_texts.mapInArrow(
            add_shingles, "set_id bigint, shingles array<bigint>"
        ),
        "size(shingles)",
    )
    postings = shingled.selectExpr("set_id", "explode(shingles) AS shingle")
    agg_exprs = (
        "count(*) AS holders",
        "bit_xor(xxhash64(set_id)) AS token",
        "min(set_id) AS route",
    )
    shared_shingles = store(
        postings.groupBy("shingle").agg(*map(F.expr, agg_exprs)).filter("holders > 1")
    )
    tokens = salted_join(
        postings,
        shared_shingles,
        ["shingle"],
        "holders",
        posting_count,
        F.col("set_id"),
    )
    tokens = (
        tokens.groupBy("set_id", "holders", "token", "route")
        .agg(F.count("*").alias("weight"))
        .join(sets, "set_id")
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("set_id").orderBy(F.desc("holders"), F.desc("token"))
    )
    tokens = tokens.withColumn(
        "in_prefix", 100 * suffix_weight >= percent * F.col("size")
    )
    ordered_sets = tokens.groupBy("set_id", "size", "copies").agg(
        F.expr(
            "sort_array(collect_list(struct(holders, token, weight, route))) AS tokens"
        ),
        F.expr("collect_set(route) FILTER (WHERE in_prefix) AS routes"),
    )
    return ordered_sets.filter("size(routes) > 0")


def _search_tiles(ordered_sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per tile and matched set, with its ``links`` count and spanning tree ``root`` in that tile."""
    ordered_sets, entry_count = store_and_count(ordered_sets, "size(routes)")
    entries = ordered_sets.selectExpr(
        "set_id", "size(tokens) AS length", "explode(routes) AS route"
    )
    num_parts_sql = f"int(least(ceil(greatest(count(*) / {TILE_SETS}, sum(length) / {TILE_TOKENS})), count(*))) AS parts"
    blocks = store(
        entries.groupBy("route")
        .agg(F.count("*").alias("count"), F.expr(num_parts_sql))
        .filter("count > 1")
    )
    assignments = salted_join(
        entries, blocks, ["route"], "count", entry_count, F.col("set_id")
    )
    assignments = assignments.selectExpr(
        "set_id",
        "route",
        "pmod(xxhash64(set_id), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    assignments = assignments.selectExpr(
        "set_id",
        "route",
        "part",
        "least(part, other) AS stored",
        "greatest(part, other) AS probing",
    )
    tile_keys = ["route", "stored", "probing"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, tile_sizes in rebatch_by_group(batches, tile_keys, TILE_SETS):
            token_lists = table["tokens"].combine_chunks()
            flat_tokens, token_offsets = token_lists.flatten(), sizes_to_offsets(
                token_lists.value_lengths().to_numpy()
            )
            tokens = {
                name: flat_tokens.field(name).to_numpy()
                for name in flat_tokens.type.names
            }
            sets = {
                name: table[name].to_numpy()
                for name in table.column_names
                if name != "tokens"
            }
            sets["length"] = np.diff(token_offsets)
            tile_results = [
                _link_tile(
                    {k: v[start:end] for k, v in sets.items()},
                    {
                        k: v[token_offsets[start] : token_offsets[end]]
                        for k, v in tokens.items()
                    },
                    percent,
                )
                for start, end in itertools.pairwise(
                    sizes_to_offsets(tile_sizes).tolist()
                )
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_results, axis=1)),
                names=["set_id", "root", "links"],
            )

    tiles = assignments.join(ordered_sets.drop("routes"), "set_id").repartition(
        get_parallelism(ordered_sets.sparkSession), *tile_keys
    )
    return tiles.sortWithinPartitions(*tile_keys).mapInArrow(
        search_partition, "set_id bigint, root bigint, links bigint"
    )


@dataclass
class _Node:
    """A trie node with its incoming ``edge`` tokens, the sets ``ending`` at it, and pruning bounds for its subtree."""

    edge: np.ndarray
    ending: list[int]
    most_weight: int
    least_unshared: int
    children: list["_Node"] = field(default_factory=list)


def _build_trie(
    paths: dict[int, list[int]], weight: np.ndarray, unshared_counts: np.ndarray
) -> list[_Node]:
    """Build a path-compressed (radix) trie from ``paths`` and return its top-level nodes."""
    roots: list[_Node] = []
    stack = [(roots, sorted(paths, key=paths.get), 0)]
    while stack:
        siblings, members, depth = stack.pop()
        for _, group in itertools.groupby(members, lambda member: paths[member][depth]):
            subtree_sets = list(group)
            first_path, last_path = paths[subtree_sets[0]], paths[subtree_sets[-1]]
            end = next(
                (
                    i
                    for i in range(depth, len(first_path))
                    if first_path[i] != last_path[i]
                ),
                len(first_path),
            )
            terminal_sets = [
                member for member in subtree_sets if len(paths[member]) == end
            ]
            siblings.append(
                _Node(
                    np.array(first_path[depth:end]),
                    terminal_sets,
                    weight[subtree_sets].max(),
                    unshared_counts[subtree_sets].min(),
                )
            )
            stack.append(
                (siblings[-1].children, subtree_sets[len(terminal_sets) :], end)
            )
    return roots


def _link_tile(
    sets: dict[str, np.ndarray], tokens: dict[str, np.ndarray], percent: int
) -> np.ndarray:
    """Return a 3 x N array for the matched sets in a tile: set ids, union-find root ids and matching row counts."""
    left, right = _find_similar_pairs(sets, tokens, percent)
    set_ids = sets["set_id"]
    copies = sets["copies"]
    root = np.arange(len(sets["set_id"]))
    link_counts = np.bincount(left, copies[right], len(set_ids)) + np.bincount(
        right, copies[left], len(set_ids)
    )
    while np.any(root[left] != root[right]):
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while np.any(root[root] != root):
            root = root[root]
    return np.stack([set_ids, set_ids[root], link_counts.astype(np.int64)])[
        :, link_counts > 0
    ]


def _find_similar_pairs(
    sets: dict[str, np.ndarray], tokens: dict[str, np.ndarray], percent: int
) -> np.ndarray:
    """Find similar pairs by traversing the stored side's trie with all probe sets at once.

    To avoid double counting, a pair is reported only under the route of its first common token.
    """
    _, first_indices, ranks = np.unique(
        tokens["token"], return_index=True, return_inverse=True
    )
    order = np.argsort(tokens["holders"][first_indices], kind="stable")
    first_indices, ranks = first_indices[order], np.argsort(order)[ranks]
    token_weights = tokens["weight"][first_indices]
    is_local_token = tokens["route"][first_indices] == sets["route"][0]

    sizes = sets["size"]
    offsets = sizes_to_offsets(sets["length"])
    cumulative_weights = sizes_to_offsets(tokens["weight"])
    set_indices = np.repeat(np.arange(len(sizes)), sets["length"])
    set_weights = np.diff(cumulative_weights[offsets])
    membership = np.zeros((len(token_weights), len(sizes)), bool)
    membership[ranks, set_indices] = True
    search_keys = set_indices * len(token_weights) + ranks

    paths = {
        set_idx: ranks[offsets[set_idx] : offsets[set_idx + 1]].tolist()
        for set_idx in np.flatnonzero(sets["part"] == sets["stored"]).tolist()
    }
    probes = np.flatnonzero(sets["part"] == sets["probing"])
    is_off_diagonal = sets["stored"][0] != sets["probing"][0]
    stack = [
        (node, 0, probes, np.zeros(len(probes), np.int64))
        for node in _build_trie(paths, set_weights, sizes - set_weights)
    ]
    pairs = [np.empty((2, 0), np.int64)]
    while stack:
        node, path_weight, candidates, overlap = stack.pop()
        edge_membership = membership[node.edge][:, candidates]
        edge_overlap = token_weights[node.edge] @ edge_membership
        is_local_pair = (
            (overlap > 0)
            | (edge_overlap == 0)
            | is_local_token[node.edge[edge_membership.argmax(0)]]
        )
        path_weight, overlap = (
            path_weight + token_weights[node.edge].sum(),
            overlap + edge_overlap,
        )
        next_token = search_keys.searchsorted(
            candidates * len(token_weights) + node.edge[-1], "right"
        )
        remaining_weight = (
            cumulative_weights[offsets[candidates + 1]] - cumulative_weights[next_token]
        )
        max_overlap = overlap + np.minimum(
            remaining_weight, node.most_weight - path_weight
        )
        min_union = sizes[candidates] + node.least_unshared + path_weight - overlap
        can_match = is_local_pair & (100 * max_overlap >= percent * min_union)
        candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates):
            for set_idx in node.ending:
                is_similar = 100 * overlap >= percent * (
                    sizes[candidates] + sizes[set_idx] - overlap
                )
                matches = candidates[
                    is_similar & (is_off_diagonal | (candidates > set_idx))
                ]
                pairs.append(np.stack([matches, np.full(len(matches), set_idx)]))
            stack += [
                (child, path_weight, candidates, overlap) for child in node.children
            ]
    return np.concatenate(pairs, axis=1)
