"""Test that the skew-handling operators return complete results and spread hot keys evenly across tasks."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.operators import joins
from tallyloom.operators.blocks import BLOCK, partition_into_blocks
from tallyloom.operators.components import ConvergenceError, connected_components
from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.operators.ranking import (
    top_k,
    with_row_index,
    with_rank,
    with_exclusive_cumsum,
)
from tests.support import assert_rows_equal, make_df, get_query_plan


def make_skewed_df(spark, n_rows):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(n_rows).selectExpr("if(id % 3 = 0, 0, id % 500) AS key", "id")


def test_hot_key_is_split_into_balanced_ordered_blocks(spark):
    blocks = partition_into_blocks(make_skewed_df(spark, 120_000), ["key"], ["id"])
    block_stats = (
        blocks.pieces(F.min("id"), F.max("id"), F.count("*"))
        .filter("key = 0")
        .orderBy(BLOCK)
        .collect()
    )
    assert all(
        previous[3] < current[2]
        for previous, current in zip(block_stats, block_stats[1:])
    )
    assert max(stats[4] for stats in block_stats) < 120_000 / 12


def test_duplicates_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(60_000).selectExpr(
        "1 AS key", "if(id % 3 = 0, 0, id) AS id"
    )
    deduplicated_df = partition_into_blocks(
        duplicates_df, ["key"], ["id"], drop_copies=True
    ).rows
    assert "HashAggregate" in get_query_plan(deduplicated_df)
    assert deduplicated_df.count() == 40_001


def test_row_index_follows_byte_order_with_nulls_first(spark, small_pieces):
    names = [None, "", "B", "a", "a10", "a9", "é", "￿", "😀"]
    rows = [(key, name, n) for key in (None, 1.5) for name in names for n in range(3)]
    df = make_df(
        spark,
        random.Random(1).sample(rows, len(rows)),
        "key double, name string, n int",
    )
    assert_rows_equal(
        with_row_index(df, ["name", "n"], "at", ["key"]),
        [(*row, i % 27) for i, row in enumerate(rows)],
    )


def test_exclusive_cumsum_and_tied_ranks(spark, small_pieces):
    df = spark.range(40).selectExpr("id", "id DIV 3 AS score")
    assert_rows_equal(
        with_exclusive_cumsum(df.select("id"), "id", ["id"], "sum"),
        [(i, sum(range(i))) for i in range(40)],
    )
    assert_rows_equal(
        with_rank(df, "score"),
        [(i, i // 3, 1 + sum(j // 3 > i // 3 for j in range(40))) for i in range(40)],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(make_skewed_df(spark, 3000), ["key"], [F.desc("id")], 2)
    assert "Partial" in get_query_plan(top_df)
    assert_rows_equal(top_df.filter("key = 0"), [(0, 2997, 1), (0, 2994, 2)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_returns_each_match_exactly_once(spark, how):
    rng = random.Random(2)
    left = [
        (rng.choice(["hot", "hot", "a", None, "left only"]), rng.randrange(30))
        for _ in range(90)
    ]
    right = [
        (rng.choice(["hot", "hot", "a", None, "right only"]), rng.randrange(30))
        for _ in range(70)
    ]
    expected = [
        (key, x, y) for key, x in left for right_key, y in right if key == right_key
    ]
    expected += [
        (key, x, None) for key, x in left if key == "left only" and how == "left"
    ]
    joined_df = joins.skew_join(
        make_df(spark, left, "k string, x int"),
        make_df(spark, right, "k string, y int"),
        ["k"],
        how,
    )
    assert_rows_equal(joined_df, expected)


def test_skew_join_distributes_hot_key_across_partitions(spark):
    joined_df = joins.skew_join(
        make_skewed_df(spark, 3000),
        make_skewed_df(spark, 3000).toDF("key", "other"),
        ["key"],
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    fact_df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(400).selectExpr("id AS key", "repeat('x', 1000) AS label")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000_000)
    broadcast_join_df = joins.join_lookup(fact_df, lookup_df, ["key"], "left")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    skew_join_df = joins.join_lookup(fact_df, lookup_df, ["key"], "left")
    assert "_left_part" not in get_query_plan(
        broadcast_join_df
    ) and "_left_part" in get_query_plan(skew_join_df)
    assert Counter(broadcast_join_df.collect()) == Counter(skew_join_df.collect())


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "b", None]), st.floats(-9, 9, width=16)
        ),
        min_size=25,
    )
)
def test_blockwise_quantiles_match_numpy(spark, small_pieces, rows):
    probabilities = {"least": 0, "q1": 0.25, "third": 1 / 3, "median": 0.5, "most": 1}
    quantiles_df = exact_quantiles(
        make_df(spark, [*rows, ("b", None)], "k string, x double"),
        "x",
        probabilities,
        ["k"],
    )
    groups = {key: [x for k, x in rows if k == key] for key, _ in rows}
    assert_rows_equal(
        quantiles_df,
        [
            (key, *np.quantile(values, list(probabilities.values())))
            for key, values in groups.items()
        ],
    )


def _make_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(100, 160), 60)
    edges = (
        [(0, a, b) for a, b in zip(path_nodes, path_nodes[1:])]
        + [(0, 7, 7), (0, 9, 8)]
        + [(1, 130, n) for n in range(5, 30)]
    )
    expected = (
        [(0, n, 100) for n in path_nodes]
        + [(0, 7, 7), (0, 8, 8), (0, 9, 8)]
        + [(1, n, 5) for n in [130, *range(5, 30)]]
    )
    return make_df(spark, edges, "graph int, a bigint, b bigint"), expected


def test_connected_components_of_small_graphs(spark):
    edges_df, expected = _make_path_and_star_graphs(spark)
    assert_rows_equal(connected_components(edges_df, "graph"), expected)


def test_connected_components_by_contraction(spark, small_graphs):
    edges_df, expected = _make_path_and_star_graphs(spark)
    assert_rows_equal(connected_components(edges_df, "graph"), expected)
    with pytest.raises(ConvergenceError):
        connected_components(edges_df, "graph", max_passes=1)
