"""Exact neighbour counts and nearest-neighbour distances for every point of one space, at any density.

Identical points are first deduplicated into one weighted *site*. A sample is then used to partition the space into
tiles with roughly equal site counts, so dense regions get small tiles. A site is routed only to the tiles that its
search boundary intersects, and each tile is queried within a single task. For counts, nearby sites are shuffled
together as packed blocks.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.operators.density import kdtree
from tallyloom.operators.density.grid import radius_neighbours
from tallyloom.operators.density.points import MIN_POINTS, Points
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.probing import ProbeHandler, probe_groups
from tallyloom.workspace import materialise, get_parallelism

# Every task holds the bounding boxes of all tiles, so the tile count is capped.
MAX_TILES = 1 << 16
MIN_TILE_SITES = 256
USUAL_TILE_SITES = 200_000

_SAMPLES_PER_TILE = 32
_LEAF_SITES = 64
# A subset of a block's sites: ``members`` is a bitmask with one bit per site, plus their packed coordinates or counts.
_BLOCK_ROW = pa.schema(
    {
        "block": pa.binary(),
        "tile": pa.int64(),
        "members": pa.binary(),
        "centres": pa.binary(),
        "counts": pa.binary(),
    }
)


@dataclass(frozen=True)
class _Tiling:
    """Materialised ``sites`` (x#, weight, tile) and a k-d ``tree`` of tile bounding boxes, with ids in ``names``."""

    axes: list[str]
    sites: DataFrame
    names: np.ndarray
    tree: kdtree.Node

    @property
    def site_schema(self) -> str:
        return ", ".join(f"{axis} double" for axis in self.axes)

    def route(self, queries_df: DataFrame) -> DataFrame:
        """Replicate each query (x#, squared_reach, home) to every ``tile`` whose bounding box is within its radius."""
        axes = self.axes
        tile_ids = self.names
        tree = self.tree

        def route_to_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                squared_radii = batch["squared_reach"].to_numpy()
                for leaf, indices in kdtree.find_leaves_within_radius(
                    tree, _coordinates(batch, axes), squared_radii
                ):
                    for tile in tile_ids[leaf.members]:
                        yield _with_columns(
                            batch.take(indices), tile=np.full(len(indices), tile)
                        )

        schema = f"{self.site_schema}, squared_reach double, home bigint, tile bigint"
        return queries_df.select(*axes, "squared_reach", "home").mapInArrow(
            route_to_tiles, schema
        )

    def route_blocks(self, squared_reach: float) -> DataFrame:
        """Emit one row per ``block`` of nearby sites and ``tile``, with the sites whose search boundary crosses it.

        Tiles entirely within the radius are counted here: an extra row holds all the block's sites and those ``counts``.
        """
        axes = self.axes
        tile_ids = self.names
        tree = self.tree

        def route_to_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                centres = _coordinates(batch, axes)
                home_tile = batch["tile"][0].as_py()
                block_id = hashlib.blake2b(centres, digest_size=16).digest()
                covered_counts = np.zeros(len(batch), np.int64)
                all_indices = np.arange(len(batch))
                for leaf, indices in kdtree.find_leaves_within_radius(
                    tree, centres, np.full(len(batch), squared_reach), covered_counts
                ):
                    for tile in tile_ids[leaf.members]:
                        yield _make_block_row(
                            block_id,
                            indices,
                            tile=tile,
                            centres=centres[:, indices].tobytes(),
                        )
                yield _make_block_row(
                    block_id,
                    all_indices,
                    tile=home_tile,
                    centres=centres.tobytes(),
                    counts=covered_counts.tobytes(),
                )

        return self.sites.mapInArrow(route_to_tiles, from_arrow_schema(_BLOCK_ROW))


def neighbour_counts(points: Points, min_points: int = MIN_POINTS) -> DataFrame:
    """Return each point's id, ``n_neighbours`` within the radius (itself included) and ``kind``: core, border or noise."""
    (space,), axes = points.spaces, points.axes("x#")
    tiling = _build_tiling(points)
    if tiling is None:
        return points.rows.selectExpr("id", "0L AS n_neighbours", "'noise' AS kind")

    squared_radius = float(space.radius) ** 2
    schema = f"{tiling.site_schema}, n_neighbours bigint"
    routed_df = tiling.route_blocks(squared_radius)
    partial_counts_df = probe_groups(
        tiling.sites,
        routed_df,
        "tile",
        lambda sites: _make_neighbour_counter(sites, axes, squared_radius),
        routed_df.schema,
    )
    site_counts_df = partial_counts_df.groupBy("block").applyInArrow(
        lambda table: _sum_block_counts(table, axes), schema
    )
    point_counts_df = materialise(join_lookup(points.rows, site_counts_df, axes))

    # A non-core point has a core neighbour unless all of its neighbours are also non-core.
    non_core = Points(
        point_counts_df.filter(F.col("n_neighbours") < min_points).drop("n_neighbours"),
        points.spaces,
    )
    non_core_counts_df = (
        radius_neighbours(non_core).groupBy("id").agg(F.count("*").alias("n_alike"))
    )
    kind = F.when(F.isnull("n_alike"), "core").when(
        F.col("n_alike") < F.col("n_neighbours"), "border"
    )
    return join_lookup(point_counts_df, non_core_counts_df, ["id"], "left").select(
        "id", "n_neighbours", kind.otherwise("noise").alias("kind")
    )


def core_distances(points: Points, min_points: int = MIN_POINTS) -> DataFrame:
    """Return each point's id and ``core_distance``, the smallest radius that makes it core (null with too few points).

    The point's own tile gives an upper bound, and only tiles within that bound are searched for closer neighbours.
    """
    (_,), axes = points.spaces, points.axes("x#")
    tiling = _build_tiling(points)
    if tiling is None:
        return points.rows.selectExpr("id", "double(NULL) AS core_distance")

    def find_nearest(queries_df: DataFrame) -> DataFrame:
        schema = f"{tiling.site_schema}, tile bigint, nearest array<double>"
        return probe_groups(
            tiling.sites,
            queries_df,
            "tile",
            lambda sites: _make_knn_finder(sites, axes, min_points),
            schema,
        )

    local_knn_df = materialise(
        find_nearest(tiling.sites.withColumn("squared_reach", F.lit(math.inf)))
    )
    queries_df = local_knn_df.withColumns(
        {"squared_reach": F.array_max("nearest"), "home": F.col("tile")}
    )
    remote_knn_df = find_nearest(tiling.route(queries_df).filter("tile != home"))
    squared_distance = F.sort_array(F.flatten(F.collect_list("nearest")))[
        min_points - 1
    ]
    core_distance = F.when(squared_distance < math.inf, F.sqrt(squared_distance)).alias(
        "core_distance"
    )
    distances_df = local_knn_df.union(remote_knn_df).groupBy(*axes).agg(core_distance)
    return join_lookup(points.rows, distances_df, axes).select("id", "core_distance")


def _build_tiling(points: Points) -> _Tiling | None:
    """Partition the points into tiles, or return None if there are no points."""
    axes, spark = points.axes("x#"), points.rows.sparkSession
    sites_df = materialise(points.rows.groupBy(*axes).agg(F.count("*").alias("weight")))
    n_sites = sites_df.count()
    if n_sites == 0:
        return None
    target_tiles = min(
        max(2 * get_parallelism(spark), n_sites // USUAL_TILE_SITES),
        n_sites // MIN_TILE_SITES + 1,
        MAX_TILES // 2,
    )
    sample = _coordinates(
        sites_df.sample(
            min(1.0, (target_tiles + 4) * _SAMPLES_PER_TILE / n_sites), seed=0
        ).toArrow(),
        axes,
    )
    partition_tree = kdtree.build(
        sample,
        sample,
        np.ones(sample.shape[1]),
        math.ceil(sample.shape[1] / target_tiles),
    )
    tile_id_by_leaf = {
        leaf.members[0]: tile_id
        for tile_id, leaf in enumerate(kdtree.get_leaves(partition_tree))
    }

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_ids = np.empty(len(batch), np.int64)
            for leaf, indices in kdtree.assign_to_leaves(
                partition_tree, _coordinates(batch, axes)
            ):
                tile_ids[indices] = tile_id_by_leaf[leaf.members[0]]
            yield _with_columns(batch, tile=tile_ids)

    tiled_df = sites_df.mapInArrow(
        assign_tiles, f"{sites_df.schema.toDDL()}, tile bigint"
    )
    tiled_df = tiled_df.repartitionById(
        get_parallelism(spark), F.col("tile").cast("int")
    )
    # Sort by tile for spatial locality, so that the sites in a batch traverse the same few tree paths.
    tiled_df = materialise(tiled_df.sortWithinPartitions("tile"))
    bbox_exprs = map(
        F.expr,
        [*points.axes("min(x#) AS lo#", "max(x#) AS hi#"), "sum(weight) AS weight"],
    )
    bboxes = tiled_df.groupBy("tile").agg(*bbox_exprs).toArrow()
    low, high = (_coordinates(bboxes, points.axes(corner)) for corner in ("lo#", "hi#"))
    return _Tiling(
        axes,
        tiled_df,
        bboxes["tile"].to_numpy(),
        kdtree.build(low, high, bboxes["weight"].to_numpy(), 1),
    )


def _make_neighbour_counter(
    sites: pa.RecordBatch, axes: list[str], squared_reach: float
) -> ProbeHandler:
    """Build a probe handler that sums the weights of one tile's sites within the radius of each site in a block."""
    site_coords = _coordinates(sites, axes)
    weights = sites["weight"].to_numpy()
    tree = kdtree.build(site_coords, site_coords, weights, _LEAF_SITES)

    def count_neighbours(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        blocks = blocks.select(_BLOCK_ROW.names).cast(_BLOCK_ROW)
        yield blocks.filter(blocks["counts"].is_valid())
        if not len(blocks := blocks.filter(blocks["counts"].is_null())):
            return
        block_coords = [
            np.frombuffer(packed).reshape(len(axes), -1)
            for packed in blocks["centres"].to_pylist()
        ]
        centres = np.hstack(block_coords)
        end_offsets = np.cumsum([coords.shape[1] for coords in block_coords])
        counts = np.zeros(end_offsets[-1], np.int64)
        for leaf, indices in kdtree.find_leaves_within_radius(
            tree, centres, np.full(len(counts), squared_reach), covered=counts
        ):
            in_radius = (
                kdtree.squared_distances(centres, indices, site_coords, leaf)
                <= squared_reach
            )
            counts[indices] += np.einsum("m,mc->c", weights[leaf.members], in_radius)
        packed_counts = [
            block_counts.tobytes()
            for block_counts in np.split(counts, end_offsets[:-1])
        ]
        yield _with_columns(
            blocks, centres=pa.nulls(len(blocks), pa.binary()), counts=packed_counts
        )

    return count_neighbours


def _make_block_row(block: bytes, members: np.ndarray, **values) -> pa.RecordBatch:
    bitmask = np.packbits(np.bincount(members)).tobytes()
    return pa.RecordBatch.from_pylist(
        [{"block": block, "members": bitmask, **values}], _BLOCK_ROW
    )


def _sum_block_counts(table: pa.Table, axes: list[str]) -> pa.Table:
    centres = np.frombuffer(table["centres"].drop_null()[0].as_py()).reshape(
        len(axes), -1
    )
    totals = np.zeros(centres.shape[1], np.int64)
    for bitmask, packed_counts in zip(
        table["members"].to_pylist(), table["counts"].to_pylist()
    ):
        totals[
            np.flatnonzero(np.unpackbits(np.frombuffer(bitmask, np.uint8)))
        ] += np.frombuffer(packed_counts, np.int64)
    return pa.table([*centres, totals], [*axes, "n_neighbours"])


def _make_knn_finder(sites: pa.RecordBatch, axes: list[str], k: int) -> ProbeHandler:
    """Build a probe handler that finds each query's ``k`` smallest squared distances in one tile, up to its radius."""
    point_coords = np.repeat(
        _coordinates(sites, axes), np.minimum(sites["weight"].to_numpy(), k), axis=1
    )
    tree = kdtree.build(
        point_coords, point_coords, np.ones(point_coords.shape[1]), _LEAF_SITES
    )

    def find_knn(queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        centres = _coordinates(queries, axes)
        squared_radii = queries["squared_reach"].to_numpy().copy()
        knn_distances = np.full((len(queries), k), np.inf)

        def search_leaf(leaf: kdtree.Node, indices: np.ndarray) -> np.ndarray:
            distances = kdtree.squared_distances(centres, indices, point_coords, leaf).T
            merged = np.partition(
                np.hstack([knn_distances[indices], distances]), k - 1, axis=1
            )[:, :k]
            squared_radii[indices] = np.minimum(squared_radii[indices], merged[:, -1])
            return merged

        # Search each query's own leaf first, only to tighten its radius so the full traversal prunes most of the tree.
        for leaf, indices in kdtree.assign_to_leaves(tree, centres):
            search_leaf(leaf, indices)
        for leaf, indices in kdtree.find_leaves_within_radius(
            tree, centres, squared_radii
        ):
            knn_distances[indices] = search_leaf(leaf, indices)
        nearest = pa.FixedSizeListArray.from_arrays(knn_distances.ravel(), k).cast(
            pa.list_(pa.float64())
        )
        yield _with_columns(queries.select([*axes, "tile"]), nearest=nearest)

    return find_knn


def _coordinates(data: pa.RecordBatch | pa.Table, axes: list[str]) -> np.ndarray:
    return np.array([data[axis].to_numpy() for axis in axes])


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})
