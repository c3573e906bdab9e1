"""Test the density operators against a brute-force pairwise implementation."""

import numpy as np
import pytest

from tallyloom.operators import density
from tallyloom.operators.components import ConvergenceError
from tests.support import assert_rows_equal, make_df


def make_points(spark, coordinates):
    feature_cols = tuple(f"f{axis}" for axis in range(len(coordinates[0])))
    rows = [(i, *map(float, point)) for i, point in enumerate(coordinates)]
    df = make_df(
        spark,
        rows,
        ", ".join(["id bigint", *(f"{name} double" for name in feature_cols)]),
    )
    return density.points_in(df, "id", [density.Space(feature_cols)], scale=False)


def pairwise_distances(coordinates):
    coordinates = np.asarray(coordinates, float)
    return np.sqrt(((coordinates[:, None] - coordinates[None]) ** 2).sum(axis=2))


def brute_force_labels(coordinates):
    adjacency = pairwise_distances(coordinates) <= 0.5
    is_core = adjacency.sum(axis=1) >= 5
    labels = np.full(len(adjacency), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] == -1:
            labels[seed], frontier = labels.max() + 1, [seed]
            while frontier:
                neighbours = np.flatnonzero(adjacency[frontier.pop()] & (labels == -1))
                labels[neighbours] = labels[seed]
                frontier += list(neighbours[is_core[neighbours]])
    return list(zip(range(len(adjacency)), labels.tolist(), is_core.tolist()))


def make_blobs(dimensions, seed=0):
    """Generate dense and sparse blobs and a distant outlier, with a third of all points at the same location."""
    rng = np.random.default_rng(seed)
    blobs = [
        rng.normal(rng.uniform(-3, 3, dimensions), scale, (70, dimensions))
        for scale in (0.1, 0.25, 0.5, 1.5)
    ]
    return rng.permutation(
        np.vstack(
            [
                *blobs,
                np.full((1, dimensions), 900.0),
                np.repeat(blobs[3][:1], 140, axis=0),
            ]
        )
    )


def test_dbscan_radius_is_inclusive(spark):
    coordinates = [(0, 0)] * 5 + [(0.5, 0)] + [(5, 5)] * 5 + [(9, 9)]
    labels_df = density.dbscan(make_points(spark, coordinates)).select(
        "id", "cluster_no"
    )
    assert_rows_equal(labels_df, enumerate([0] * 6 + [1] * 5 + [-1]))


def test_shared_border_point_gets_lower_label_without_merging_clusters(spark):
    coordinates = [(1.4, 0)] * 4 + [(1.0, 0), (0.5, 0), (0.0, 0)] + [(-0.4, 0)] * 4
    expected = [(i, 0 if i <= 5 else 1, i != 5) for i in range(11)]
    assert_rows_equal(
        density.dbscan(make_points(spark, coordinates)).drop("space"), expected
    )


@pytest.mark.parametrize("gap", [0.4999, 0.5001])
def test_dbscan_with_dense_cells_just_inside_or_outside_radius(spark, gap):
    x = np.linspace(0.01, 0.34, 60)
    line = np.column_stack([x, 0.35 - x])
    coordinates = np.vstack([line, line[::-1] + gap / np.sqrt(2)])
    assert_rows_equal(
        density.dbscan(make_points(spark, coordinates)).drop("space"),
        brute_force_labels(coordinates),
    )


def test_dbscan_raises_if_labels_do_not_converge(spark):
    x = np.linspace(0.01, 0.34, 60)
    line = np.column_stack([x, 0.35 - x])
    with pytest.raises(ConvergenceError):
        density.dbscan(
            make_points(spark, np.vstack([line, line + 0.5001 / np.sqrt(2)])),
            max_passes=1,
        )


@pytest.mark.parametrize("dimensions", [1, 3, 4])
def test_dbscan_matches_brute_force(spark, dimensions):
    coordinates = make_blobs(dimensions)
    assert_rows_equal(
        density.dbscan(make_points(spark, coordinates)).drop("space"),
        brute_force_labels(coordinates),
    )


def test_fully_distributed_dbscan_matches_brute_force(
    spark, no_broadcast, small_graphs, small_pieces
):
    coordinates = make_blobs(2)
    assert_rows_equal(
        density.dbscan(make_points(spark, coordinates)).drop("space"),
        brute_force_labels(coordinates),
    )


@pytest.mark.parametrize(
    "coordinates",
    [make_blobs(2), make_blobs(3).round(0) / 4],
    ids=["scattered", "on a lattice"],
)
def test_neighbour_counts_and_core_distances(spark, small_pieces, coordinates):
    points = make_points(spark, coordinates)
    distances = pairwise_distances(coordinates)
    point_types = [
        "core" if is_core else "noise" if label < 0 else "border"
        for _, label, is_core in brute_force_labels(coordinates)
    ]
    assert_rows_equal(
        density.neighbour_counts(points),
        zip(range(len(distances)), (distances <= 0.5).sum(axis=1), point_types),
    )
    assert_rows_equal(
        density.core_distances(points), enumerate(np.sort(distances)[:, 4])
    )


def test_core_distance_is_null_with_too_few_points(spark):
    assert_rows_equal(
        density.core_distances(make_points(spark, [(0, 0), (1, 1)] * 2)),
        [(i, None) for i in range(4)],
    )


def test_radius_neighbours(spark):
    coordinates = np.random.default_rng(1).uniform(-2, 2, (80, 2))
    distances = pairwise_distances(coordinates)
    expected = [(0, a, b, distances[a, b]) for a, b in np.argwhere(distances <= 0.5)]
    assert_rows_equal(
        density.radius_neighbours(make_points(spark, coordinates)), expected
    )
