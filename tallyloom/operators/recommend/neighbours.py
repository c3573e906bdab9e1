"""Approximate nearest-neighbour search from query users to training users, without an all-pairs comparison.

Training users (*members*) are indexed in a tree: each node samples some of its users as *pivots* and assigns every
user to the nearest one. The depth is chosen to keep leaves small. Each query user (``seeker`` in the output) descends
the tree by beam search and is compared only with the members of the leaves it reaches. The beam width is tuned on a
sample of queries against an exact scan. Queries with too few neighbours are also compared with the few members whose
profiles give their items the highest weight. Reported cosine similarities are always exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import TOLERANCE, to_millionths
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.probing import ProbeHandler, probe_groups
from tallyloom.operators.ranking import top_k
from tallyloom.operators.recommend import packed
from tallyloom.operators.recommend.candidates import (
    CandidateItems,
    Candidates,
    split_ratings,
)
from tallyloom.operators.recommend.cells import ITEM, RATING, USER
from tallyloom.workspace import materialise

# Maximum pivots per node, and target average number of users per leaf.
FAN_OUT, LEAF_USERS = 512, 96
# Approximate number of a node's members and queries, respectively, that one task compares.
SHARD_USERS, PART_VISITORS = 2048, 8192

_ITEMS_AT_ONCE = 2048
_TRIAL_USERS = 256
_TRIAL_DEPTH = 10
_FIRST_BEAM = 32
# The shared-item fallback considers the top `_STRONGEST_DEPTH * k` raters of each item, by weight.
_STRONGEST_DEPTH = 3
_ROWS = "user_id bigint, items array<bigint>, ratings array<double>"
_MATCHES = "seeker bigint, user_id bigint, cosine double"


def find_similar_users(
    train_df: DataFrame,
    test_df: DataFrame,
    candidates: CandidateItems,
    k: int = 10,
    quality: float = 0.96,
) -> DataFrame:
    """Find up to ``k`` training users with positive profile cosine similarity for each test user.

    Returns seeker, user_id, cosine and rank_no. The similarities sum to roughly ``quality`` times the total for the
    exact ``k`` nearest neighbours, or more.
    """
    candidates = Candidates.of(train_df.sparkSession, candidates)
    members = _normalise_rows(split_ratings(train_df, candidates)[0], max_equal=k)
    queries = _normalise_rows(split_ratings(test_df, candidates)[0])
    n_members = members.count()
    if n_members == 0 or queries.isEmpty():
        return _select_top_matches(
            train_df.sparkSession.createDataFrame([], _MATCHES), k
        )
    levels, indexed_members = _build_pivot_tree(members, n_members)
    beam_width, n_leaves = _tune_search_params(
        materialise(queries.orderBy(F.xxhash64(USER)).limit(_TRIAL_USERS)),
        levels,
        indexed_members,
        k,
        quality,
    )
    tree_matches = materialise(
        _select_top_matches(
            _match_within_nodes(
                indexed_members, _beam_search(queries, levels, beam_width, n_leaves), k
            ).filter(F.col("cosine") > TOLERANCE),
            k,
        )
    )

    incomplete_queries = materialise(
        queries.join(
            tree_matches.filter(F.col("rank_no") == k).selectExpr(f"seeker AS {USER}"),
            USER,
            "left_anti",
        )
    )
    if incomplete_queries.isEmpty():
        return tree_matches
    matches = (
        tree_matches.drop("rank_no")
        .union(_match_by_shared_items(members, incomplete_queries, k))
        .filter(F.col("cosine") > TOLERANCE)
    )
    return _select_top_matches(
        matches.groupBy("seeker", USER).agg(F.max("cosine").alias("cosine")), k
    )


def _normalise_rows(cells: DataFrame, max_equal: int | None = None) -> DataFrame:
    """Pack each user's ratings into an L2-normalised row and materialise the result.

    If ``max_equal`` is set, keep only that many duplicates of a row. Ties go to the highest user ids, so the other
    duplicates could never be selected.
    """
    rows = (
        cells.repartition(USER)
        .groupBy(USER)
        .agg(F.sort_array(F.collect_list(F.struct(ITEM, RATING))).alias("row"))
    )
    if max_equal:
        rows = top_k(
            rows.withColumn("digest", F.xxhash64("row")),
            ["digest"],
            [F.desc(USER)],
            max_equal,
        )

    def normalise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = packed.Block.of(batch)
            norms = np.sqrt(np.bincount(block.rows, block.ratings**2))
            offsets = np.searchsorted(block.rows, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            normalised = pa.ListArray.from_arrays(
                offsets, packed.safe_divide(block.ratings, norms[block.rows])
            )
            yield batch.set_column(2, "ratings", normalised)

    rows = rows.selectExpr(USER, f"row.{ITEM} AS items", f"row.{RATING} AS ratings")
    return materialise(rows.mapInArrow(normalise_batches, _ROWS))


def _build_pivot_tree(
    members: DataFrame, n_members: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's pivots with their ``node``, and the members with their leaf. Node ids are pivot user ids."""
    n_leaves = max(n_members / LEAF_USERS, 2)
    depth = math.ceil(math.log(n_leaves, FAN_OUT))
    levels = []
    indexed_members = members.selectExpr("*", "0L AS node")
    for level in range(depth):
        pivots = top_k(
            indexed_members,
            ["node"],
            [F.xxhash64(USER, F.lit(level))],
            math.ceil(n_leaves ** (1 / depth)),
        )
        levels.append(materialise(pivots.drop("rank_no")))
        indexed_members = _assign_to_nearest_pivots(
            members, indexed_members, levels[-1], 1
        ).drop("rank_no")
    return levels, indexed_members


def _assign_to_nearest_pivots(
    rows: DataFrame, assignments: DataFrame, pivots: DataFrame, n_pivots: int
) -> DataFrame:
    """Assign each row to its ``n_pivots`` nearest pivots, searching only its current nodes in ``assignments``."""
    nearest = _select_top_matches(
        _match_within_nodes(pivots, assignments, n_pivots), n_pivots
    ).selectExpr(f"seeker AS {USER}", f"{USER} AS node", "rank_no")
    return materialise(rows.join(nearest, USER))


def _beam_search(
    queries: DataFrame, levels: list[DataFrame], beam_width: int, n_leaves: int
) -> DataFrame:
    assignments = queries.selectExpr("*", "0L AS node")
    for pivots in levels:
        assignments = _assign_to_nearest_pivots(
            queries,
            assignments,
            pivots,
            n_leaves if pivots is levels[-1] else beam_width,
        )
    return assignments


def _tune_search_params(
    sample_queries: DataFrame,
    levels: list[DataFrame],
    indexed_members: DataFrame,
    k: int,
    quality: float,
) -> tuple[int, int]:
    """Return the beam width and the number of leaves to search for ``sample_queries`` to reach ``quality``."""
    query_block = packed.Block.of(
        pa.concat_batches(sample_queries.toArrow().to_batches())
    )
    n_exact = k * _TRIAL_DEPTH

    def exact_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SHARD_USERS):
                shard = batch.slice(start, SHARD_USERS)
                query_idx, member_idx, cosine = _find_nearest_neighbours(
                    query_block, packed.Block.of(shard), n_exact
                )
                yield pa.record_batch(
                    {
                        USER: query_block.users[query_idx],
                        "node": shard["node"].take(member_idx),
                        "cosine": cosine,
                    }
                )

    exact_matches = indexed_members.mapInArrow(
        exact_scan, f"{USER} bigint, node bigint, cosine double"
    ).filter(F.col("cosine") > TOLERANCE)
    ground_truth = (
        top_k(exact_matches, [USER], [F.desc("cosine")], n_exact, "true_rank")
        .toArrow()
        .to_pandas()
        .sort_values("true_rank")
    )
    target_sum = quality * ground_truth.groupby(USER).head(k)["cosine"].sum()
    beam_width = _FIRST_BEAM
    while True:
        visited = (
            _beam_search(sample_queries, levels, beam_width, beam_width)
            .select(USER, "node", "rank_no")
            .toArrow()
            .to_pandas()
        )
        retrieved = ground_truth.merge(visited, on=[USER, "node"]).sort_values(
            "true_rank"
        )
        for n_leaves in np.unique(
            np.geomspace(1, beam_width, 24).round().astype(int)
        ).tolist():
            if (
                retrieved[retrieved["rank_no"] <= n_leaves]
                .groupby(USER)
                .head(k)["cosine"]
                .sum()
                >= target_sum
            ):
                return beam_width, n_leaves
        if len(retrieved) == len(ground_truth):
            return beam_width, beam_width
        beam_width *= 4


def _match_by_shared_items(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Match each query against the highest-weight raters of each of its items whose rating has the same sign."""

    def explode_by_item(rows: DataFrame) -> DataFrame:
        cells = rows.select(
            "*", F.inline(F.arrays_zip("items", "ratings")).alias(ITEM, RATING)
        )
        return cells.withColumn("node", F.xxhash64(ITEM, F.col(RATING) > 0))

    weights = explode_by_item(members).select("node", USER, RATING)
    top_raters = top_k(
        weights, ["node"], [F.abs(RATING).desc(), F.desc(USER)], _STRONGEST_DEPTH * k
    )
    query_items = explode_by_item(queries)
    return _match_within_nodes(
        materialise(
            members.join(top_raters.join(query_items, "node", "left_semi"), USER)
        ),
        query_items,
        k,
    )


def _match_within_nodes(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches in every shard of its ``node``. Skewed nodes are salted on both sides."""
    tagged_nodes = members.selectExpr("node", "true AS resident").union(
        queries.selectExpr("node", "false")
    )
    n_shards = f"ceil(count_if(resident) / {SHARD_USERS})"
    n_parts = f"ceil(count_if(NOT resident) / {PART_VISITORS})"
    salt_counts = tagged_nodes.groupBy("node").agg(
        F.expr(f"{n_shards} AS shards"), F.expr(f"{n_parts} AS parts")
    )
    salt_counts = materialise(salt_counts.filter("shards > 0 AND parts > 0"))

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        rows = join_lookup(rows, salt_counts, ["node"], stored=True)
        rows = rows.selectExpr(
            "*",
            f"pmod(xxhash64({USER}), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        return rows.selectExpr(
            USER,
            "items",
            "ratings",
            "shiftrightunsigned(xxhash64(node, shard, part), 2) AS tile",
        )

    def build_probe_handler(member_batch: pa.RecordBatch) -> ProbeHandler:
        shard = packed.Block.of(member_batch)

        def probe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for block in packed.iter_blocks([batch], SHARD_USERS):
                query_idx, member_idx, cosine = _find_nearest_neighbours(
                    block, shard, k
                )
                yield pa.record_batch(
                    {
                        "seeker": block.users[query_idx],
                        USER: shard.users[member_idx],
                        "cosine": cosine,
                    }
                )

        return probe

    return probe_groups(
        salt_and_replicate(members, "shard", "part"),
        salt_and_replicate(queries, "part", "shard"),
        "tile",
        build_probe_handler,
        _MATCHES,
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["seeker"], [to_millionths("cosine").desc(), F.desc(USER)], k)


def _find_nearest_neighbours(
    queries: packed.Block, members: packed.Block, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, member indices and cosine similarities of each query's top ``k`` matches."""
    shared_items = np.intersect1d(queries.items, members.items)
    cosines = np.zeros((len(queries.users), len(members.users)))
    for start in range(0, len(shared_items), _ITEMS_AT_ONCE):
        items = shared_items[start : start + _ITEMS_AT_ONCE]
        cosines += queries.dense(items) @ members.dense(items).T
    k = min(k, len(members.users))
    sort_key = np.rint(cosines * 1e6) + members.users.argsort().argsort() / len(
        members.users
    )
    member_idx = np.argpartition(-sort_key, k - 1, axis=1)[:, :k].ravel()
    query_idx = np.repeat(np.arange(len(queries.users)), k)
    return query_idx, member_idx, cosines[query_idx, member_idx]
