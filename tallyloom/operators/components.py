"""Connected components of many graphs at once.

While there are too many edges for one task, every node is contracted into its first neighbour in a random order.
Each pass shrinks a graph by a constant factor regardless of topology (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018). Each contracted graph is then labelled in one task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import materialise

# Maximum number of edges processed by a single task.
TASK_EDGES = 1_000_000


class ConvergenceError(RuntimeError):
    """Raised when an iterative job does not converge within its maximum number of passes."""


def connected_components(
    edges: DataFrame, graph_col: str, max_passes: int = 64
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges`` holds undirected edges (``graph_col``, a, b). Node ids are bigints. An isolated node needs a self-loop.
    """
    edges = materialise(edges.select(graph_col, "a", "b"))
    merge_maps = []
    while edges.count() > TASK_EDGES:
        if len(merge_maps) == max_passes:
            raise ConvergenceError(
                f"The components have not settled after {max_passes} passes."
            )
        merge_maps.append(
            materialise(_choose_merge_targets(edges, graph_col, seed=len(merge_maps)))
        )
        edges = materialise(_contract_edges(edges, merge_maps[-1], graph_col))

    schema = f"{graph_col} {edges.schema[graph_col].dataType.simpleString()}, node bigint, component bigint"
    labels = edges.groupBy(graph_col).applyInPandas(_label_local_components, schema)
    if not merge_maps:
        return labels
    for merge_map in reversed(merge_maps):
        joined = join_lookup(
            merge_map,
            labels.withColumnRenamed("node", "into"),
            [graph_col, "into"],
            "left",
        )
        labels = materialise(
            joined.select(
                graph_col, "node", F.coalesce("component", "into").alias("component")
            )
        )
    min_nodes = labels.groupBy(graph_col, "component").agg(F.min("node").alias("least"))
    return join_lookup(labels, min_nodes, [graph_col, "component"]).selectExpr(
        graph_col, "node", "least AS component"
    )


def _choose_merge_targets(edges: DataFrame, graph_col: str, seed: int) -> DataFrame:
    min_hash_node = F.when(
        F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed)), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        graph_col,
        min_hash_node.alias("offer"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return candidates.groupBy(graph_col, "node").agg(
        F.min_by("offer", F.xxhash64("offer", F.lit(seed))).alias("into")
    )


def _contract_edges(
    edges: DataFrame, merge_map: DataFrame, graph_col: str
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges,
            merge_map.toDF(graph_col, endpoint, f"new_{endpoint}"),
            [graph_col, endpoint],
            stored=True,
        )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return edges.select(graph_col, *endpoints).filter("a != b").distinct()


def _label_local_components(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoint_idx = np.unique(edges[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = endpoint_idx.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while np.any(root[a] != root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while np.any(root[root] != root):
            root = root[root]
    return pd.DataFrame(
        {edges.columns[0]: edges.iat[0, 0], "node": nodes, "component": nodes[root]}
    )
