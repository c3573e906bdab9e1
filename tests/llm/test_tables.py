import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from tallyloom.llm import batches, tables
from tallyloom.llm.components import label_components
from tests.llm.corpus import find_connected_components
from tests.support import make_df


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(100, i) for i in range(101, 700)]
        + [(999, 999)]
    )
    edges += [tuple(rng.sample(range(700, 900), 2)) for _ in range(120)]
    labels = dict(
        label_components(make_df(spark, edges, "a bigint, b bigint")).collect()
    )
    expected = find_connected_components(1000, edges)
    assert labels.keys() == {node for a, b in edges if a != b for node in (a, b)}
    assert all(
        expected[label] == expected[node] and labels[expected[node]] == label
        for node, label in labels.items()
    )


def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(spark):
    fact_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = tables.store(fact_df.groupBy("key").count()).hint("merge")
    joined_df = tables.salted_join(
        fact_df, lookup_df, ["key"], "count", 9000, F.col("id")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = joined_df.select(
            "id", "key", F.spark_partition_id().alias("task")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row.id for row in rows) == list(range(9000))
    assert len({row.task for row in rows if row.key == -1}) >= 3


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    rows = [(f"text {i}", "common") for i in range(500)] + [
        ("x" * 5000, "common"),
        ("one", "rare"),
        ("one", "rare"),
    ]
    labelled_df = make_df(spark, rows, "text string, label string")
    samples = [
        sorted(
            tables.sample_training_data(
                labelled_df.repartition(n), 50, 200, True
            ).collect()
        )
        for n in (1, 5)
    ]
    assert (
        samples[0] == samples[1]
        and 190 < sum(len(row.text) for row in samples[0]) <= 200
    )
    assert Counter(row.label for row in samples[0])["rare"] == 1


def test_rebatch_by_group_does_not_split_groups():
    keys = [[1, 1, 2], [2], [], [2, 3, 4, 4], [5]]
    tables_and_sizes = batches.rebatch_by_group(
        (pa.record_batch({"key": pa.array(k, pa.int64())}) for k in keys), ["key"], 2
    )
    result = [
        (table["key"].to_pylist(), sizes.tolist()) for table, sizes in tables_and_sizes
    ]
    assert result == [
        ([1, 1], [2]),
        ([2, 2, 2], [3]),
        ([3], [1]),
        ([4, 4], [2]),
        ([5], [1]),
    ]
