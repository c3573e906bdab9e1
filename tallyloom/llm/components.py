"""Connected components using only joins and aggregations, so no task has to hold a whole component in memory.

Each iteration contracts the graph by merging every node into the neighbour that comes first in a random ordering.
This shrinks any graph by a constant factor and collapses a clique or star immediately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import salted_join, store, store_and_count
from tallyloom.workspace import temporary_results

# Later iterations have few edges, so coalesce to avoid a task and a small file for every shuffle partition.
_EDGES_PER_TASK = 20_000


def label_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of an undirected graph given as bigint edges (a, b).

    Returns each ``node`` that has a neighbour, with its ``component``: the id of one node in that component.
    """
    with temporary_results(edges.sparkSession):
        edges, n_edges = store_and_count(edges.select("a", "b").filter("a != b"))
        merge_maps = []
        while n_edges:
            # Use each seed twice: the first pass gives a star's centre the lowest hash, the second merges its leaves.
            seed, n_partitions = len(merge_maps) // 2, n_edges // _EDGES_PER_TASK + 1
            candidate_expr = (
                f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS offer"
            )
            candidates_by_node = edges.selectExpr(
                candidate_expr, "explode(array(a, b)) AS node"
            ).groupBy("node")
            merge_target = F.expr(f"min_by(offer, xxhash64(offer, {seed})) AS into")
            merge_map = store(
                candidates_by_node.agg(
                    merge_target, F.expr("count(*) AS degree")
                ).coalesce(n_partitions)
            )
            for join_key, salt_col in ("ab", "ba"):
                targets = merge_map.toDF(join_key, f"new_{join_key}", "degree")
                edges = salted_join(
                    edges, targets, [join_key], "degree", 2 * n_edges, F.col(salt_col)
                ).drop("degree")
            edges = edges.filter("new_a != new_b").selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            )
            edges, n_edges = store_and_count(edges.distinct().coalesce(n_partitions))
            merge_maps.append(merge_map)

        if not merge_maps:
            return edges.sparkSession.range(0).selectExpr(
                "id AS node", "id AS component"
            )
        labels = merge_maps.pop().selectExpr("node", "into AS component")
        for merge_map in reversed(merge_maps):
            # Both sides come directly from a shuffle, so AQE can split partitions skewed by a common merge target.
            labels = merge_map.join(
                labels.withColumnRenamed("node", "into"), "into", "left"
            )
            labels = labels.selectExpr("node", "nvl(component, into) AS component")
        return store(labels, outlive=True)
