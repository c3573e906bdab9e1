"""Grid-based classification of core, border and noise points (after Gan and Tao, "DBSCAN Revisited", 2015).

A cell's diagonal is just under the radius, so every point in a *dense* cell (at least ``min_points`` points) is core.
One aggregation therefore classifies nearly all points. Only the *loose* points, those in sparse cells, need a
neighbour search. The full set of points is never shuffled as long as the loose points are small enough to broadcast.
"""

import json
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.density.points import MIN_POINTS, Points, Space
from tallyloom.operators.joins import broadcast_if_small, join_lookup
from tallyloom.workspace import materialise

# Relative tolerance that keeps floating-point error from moving a point across a boundary the geometry relies on.
_MARGIN = 1e-6

# Above this many dimensions, a cell covers so little of a neighbourhood that most points in sparse cells are core.
_LOW_DIMENSION_LIMIT = 3


def cell_side(space: Space) -> float:
    """Return the side length of the largest cube whose points are all neighbours of each other."""
    return space.radius / math.sqrt(len(space.features)) * (1 - _MARGIN)


@dataclass(frozen=True)
class Grid:
    """A grid index: ``rows`` holds the points with cell indices c0, c1, ..., and ``cells`` the non-empty cells.

    ``cells`` is materialised. Each cell has ``n`` points in the bounding box lo# to hi#. Its id, ``cell``, is its
    smallest point id, and that point is its representative (witness) w#. A *unit* is either a dense cell or a point
    in a sparse cell; both are identified by a point id.
    """

    points: Points
    min_points: int
    rows: DataFrame
    cells: DataFrame

    @classmethod
    def of(cls, points: Points, min_points: int) -> "Grid":
        rows = points.rows.selectExpr(
            "*", *points.axes(f"floor(x# / {points.constant(cell_side)}) AS c#")
        )
        dense_expr = f"count(*) >= {min_points} AND {points.within_radius('max(x#) - min(x#)')} AS dense"
        cells = compute_bounding_boxes(
            points,
            rows,
            ["space", *points.axes("c#")],
            "min(id) AS cell",
            "count(*) AS n",
            dense_expr,
        )
        return cls(points, min_points, rows, materialise(cells))

    @property
    def cell_key(self) -> list[str]:
        return ["space", *self.points.axes("c#")]

    @property
    def region(self) -> str:
        """SQL template for a cell's region, sized so that neighbours fall in the same or adjacent regions."""
        return f"floor(c# / {math.isqrt(self.points.dimensions) + 1})"

    def loose_points(self) -> DataFrame:
        """Materialise and return the ``rows`` in sparse cells."""
        sparse_cells = self.cells.filter("NOT dense").select(*self.cell_key)
        return materialise(
            join_lookup(self.rows, sparse_cells, self.cell_key, stored=True)
        )

    def cells_around(self, queries: DataFrame) -> DataFrame:
        """Join query points or cells to every cell that may be within the radius, prefixing its columns with to_."""
        return self._join_regions(
            _replicate_to_adjacent_regions(self.points, queries, self.region)
        )

    def contacts(self, sparse_points: DataFrame) -> DataFrame:
        """Pair each of ``sparse_points`` (id) with every ``unit`` that has a point in its radius, and add n_neighbours.

        A unit entirely within the radius is resolved from its bounding box. Other cells are counted point by point.
        """
        points = self.points
        candidates = materialise(
            self.cells_around(sparse_points)
            .filter(points.within_radius("greatest(to_lo# - x#, x# - to_hi#, 0D)"))
            .selectExpr(
                *("space", "id AS seeker", "to_cell", "to_n", "to_dense"),
                *points.axes("x# AS seeker_x#", "to_c# AS c#"),
                f"(to_dense OR to_n = 1) AND {_box_is_covered(points)} AS settled",
            )
        )
        covered_counts = candidates.filter("settled").selectExpr(
            "space", "seeker", "to_cell AS unit", "to_n AS count"
        )
        pointwise_counts = (
            join_lookup(
                self.rows,
                candidates.filter("NOT settled").drop("to_n", "settled"),
                self.cell_key,
                stored=True,
            )
            .filter(points.within_radius("x# - seeker_x#"))
            .groupBy("space", "seeker", F.expr("if(to_dense, to_cell, id) AS unit"))
            .count()
        )
        total = F.sum("count").over(Window.partitionBy("space", "seeker"))
        unit_counts = covered_counts.unionByName(pointwise_counts)
        return materialise(
            unit_counts.select(
                "space",
                F.col("seeker").alias("id"),
                "unit",
                total.alias("n_neighbours"),
            )
        )

    def with_core_flags(self, neighbours: DataFrame) -> DataFrame:
        """Add ``is_core`` and ``unit_is_core`` to the output of ``contacts``."""
        flagged = neighbours.withColumn(
            "is_core", F.col("n_neighbours") >= self.min_points
        )
        non_core = flagged.filter("NOT is_core AND id = unit").selectExpr(
            "space", "unit", "true AS _found"
        )
        return flagged.join(non_core, ["space", "unit"], "left").withColumn(
            "unit_is_core", F.isnull("_found")
        )

    def non_core_points(self) -> DataFrame:
        """Return (space, id, n_neighbours, kind) for each non-core point, where ``kind`` is 'border' or 'noise'."""
        sparse_points = self.loose_points()
        if self.points.dimensions > _LOW_DIMENSION_LIMIT:
            sparse_points = self._maybe_not_core(sparse_points)
        return (
            self.with_core_flags(self.contacts(sparse_points))
            .filter("NOT is_core")
            .groupBy("space", "id", "n_neighbours")
            .agg(
                F.when(F.bool_or("unit_is_core"), "border")
                .otherwise("noise")
                .alias("kind")
            )
        )

    def _maybe_not_core(self, sparse_points: DataFrame) -> DataFrame:
        """Filter out points that provably have enough neighbours in their own region to be core."""
        points = self.points
        with_region = sparse_points.selectExpr(
            "*", *points.axes(f"{self.region} AS region#")
        )
        unresolved = (
            self._join_regions(with_region)
            .filter(points.within_radius("x# - to_w#"))
            .groupBy("space", "id")
            .agg(F.expr(f"sum(if({_box_is_covered(points)}, to_n, 1)) AS at_least"))
            .filter(F.col("at_least") < self.min_points)
        )
        return join_lookup(sparse_points, unresolved.drop("at_least"), ["space", "id"])

    def _join_regions(self, queries: DataFrame) -> DataFrame:
        """Join ``queries`` to cells by region. Cells and loose points per region are bounded, so there are no hot keys."""
        return queries.join(
            self._cells_by_region, ["space", *self.points.axes("region#")]
        )

    @cached_property
    def _cells_by_region(self) -> DataFrame:
        prefixed_cols = (
            f"{name} AS to_{name}" for name in self.cells.columns if name != "space"
        )
        region_cols = self.points.axes(f"{self.region} AS region#")
        return broadcast_if_small(
            self.cells.selectExpr("space", *region_cols, *prefixed_cols)
        )


def compute_bounding_boxes(
    points: Points, df: DataFrame, keys: list[str], *aggregates: str
) -> DataFrame:
    """Compute each group's bounding box (lo#, hi#) and its representative w#, the point with the smallest id."""
    box_exprs = points.axes("min(x#) AS lo#", "max(x#) AS hi#", "min_by(x#, id) AS w#")
    return df.groupBy(*keys).agg(*map(F.expr, [*aggregates, *box_exprs]))


def _replicate_to_adjacent_regions(
    points: Points, df: DataFrame, region_expr: str
) -> DataFrame:
    """Replicate each row to its own region and every adjacent one, adding the region# columns."""
    offsets = F.from_json(
        F.lit(json.dumps(list(product((-1, 0, 1), repeat=points.dimensions)))),
        "array<array<int>>",
    )
    return (
        df.selectExpr("*", *points.axes(f"{region_expr} AS home#"))
        .withColumn("move", F.explode(offsets))
        .selectExpr(*df.columns, *points.axes("home# + move[#] AS region#"))
    )


def _box_is_covered(points: Points) -> str:
    return points.within_radius("greatest(to_hi# - x#, x# - to_lo#)")


def non_core_points(points: Points, min_points: int = MIN_POINTS) -> DataFrame:
    """Return border and noise points as (space, id, n_neighbours, kind). Unlike clustering, this is not iterative."""
    return Grid.of(points, min_points).non_core_points()


def kind_counts(points: Points, min_points: int = MIN_POINTS) -> DataFrame:
    """Return n_core, n_border and n_noise for every space, including empty spaces."""
    grid = Grid.of(points, min_points)
    spaces = points.rows.sparkSession.range(0, len(points.spaces), numPartitions=1)
    partial_counts = (
        grid.non_core_points()
        .selectExpr(
            "space",
            "-1L AS n_core",
            "int(kind = 'border') AS n_border",
            "int(kind = 'noise') AS n_noise",
        )
        .union(grid.cells.selectExpr("space", "n", "0", "0"))
        .union(spaces.selectExpr("int(id)", "0", "0", "0"))
    )
    return partial_counts.groupBy("space").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def noise_rows(
    df: DataFrame, id_column: str, points: Points, min_points: int = MIN_POINTS
) -> DataFrame:
    """Return the original, unscaled rows of ``df``, once per ``space`` in which they are noise, with n_neighbours."""
    noise = non_core_points(points, min_points).filter("kind = 'noise'").drop("kind")
    return df.join(noise.withColumnRenamed("id", id_column), id_column)


def radius_neighbours(points: Points) -> DataFrame:
    """Return all ordered pairs of points within the radius, including self-pairs: (space, id, neighbour, distance).

    The output grows quadratically with local density, so use this only on sparse data. ``neighbour_counts``
    counts the pairs without enumerating them.
    """
    region_expr = (
        f"floor(x# / {points.constant(lambda space: space.radius * (1 + _MARGIN))})"
    )
    queries = _replicate_to_adjacent_regions(points, points.rows, region_expr)
    candidates = points.rows.selectExpr(
        "space",
        "id AS neighbour",
        *points.axes("x# AS y#", f"{region_expr} AS region#"),
    )
    distance_expr = f"sqrt({' + '.join(points.axes('pow(x# - y#, 2)'))}) AS distance"
    pairs = join_lookup(
        queries, candidates, ["space", *points.axes("region#")], stored=True
    )
    return pairs.filter(points.within_radius("x# - y#")).selectExpr(
        "space", "id", "neighbour", distance_expr
    )
