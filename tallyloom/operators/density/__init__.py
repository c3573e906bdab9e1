"""Exact density-based clustering and outlier detection (DBSCAN) without enumerating neighbours in dense regions.

A point is *core* if at least ``min_points`` points, itself included, lie within the radius. Any other point is
*border* if a core point lies within the radius, and *noise* if none does.
"""

from tallyloom.operators.density.clusters import dbscan
from tallyloom.operators.density.grid import (
    kind_counts,
    noise_rows,
    non_core_points,
    radius_neighbours,
)
from tallyloom.operators.density.points import (
    MIN_POINTS,
    RADIUS,
    Points,
    Space,
    feature_subsets,
    points_in,
)
from tallyloom.operators.density.tiles import core_distances, neighbour_counts

__all__ = [
    "MIN_POINTS",
    "RADIUS",
    "Points",
    "Space",
    "core_distances",
    "dbscan",
    "feature_subsets",
    "kind_counts",
    "neighbour_counts",
    "noise_rows",
    "non_core_points",
    "points_in",
    "radius_neighbours",
]
