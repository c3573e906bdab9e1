"""DBSCAN cluster labelling on a graph of dense cells and sparse-cell core points, far smaller than the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.components import ConvergenceError, connected_components
from tallyloom.operators.density.grid import Grid, compute_bounding_boxes, cell_side
from tallyloom.operators.density.points import MIN_POINTS, Points
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_row_index
from tallyloom.workspace import materialise

# Each subdivision pass divides box sides by this factor. It is odd so that adjacent doubles eventually separate.
_SUBDIVISION_FACTOR = 5


def dbscan(
    points: Points, min_points: int = MIN_POINTS, max_passes: int = 64
) -> DataFrame:
    """Cluster the points and return (space, id, cluster_no, is_core) for each one.

    Core points within the radius of each other share a cluster. Clusters are numbered from 0 in order of their
    smallest core point id. A border point takes the lowest cluster number within its radius, and noise is -1.
    Raises ``ConvergenceError`` rather than returning labels that have not converged.
    """
    grid = Grid.of(points, min_points)
    neighbours = materialise(grid.with_core_flags(grid.contacts(grid.loose_points())))
    components = _core_components(grid, neighbours, max_passes)
    cluster_ids = with_row_index(
        components.filter("node = component").drop("node"),
        ["component"],
        "number",
        ["space"],
    )
    unit_labels = join_lookup(
        components, cluster_ids, ["space", "component"]
    ).selectExpr("space", "node AS unit", "number")

    dense_cells = (
        grid.cells.filter("dense")
        .withColumnRenamed("cell", "unit")
        .join(unit_labels, ["space", "unit"])
    )
    dense_labels = join_lookup(
        grid.rows, dense_cells.select(*grid.cell_key, "number"), grid.cell_key
    )
    sparse_labels = (
        neighbours.join(unit_labels, ["space", "unit"], "left")
        .groupBy("space", "id", "is_core")
        .agg(F.coalesce(F.min("number"), F.lit(-1)).alias("number"))
    )
    labels = sparse_labels.unionByName(
        dense_labels.selectExpr("space", "id", "true AS is_core", "number")
    )
    return labels.selectExpr("space", "id", "int(number) AS cluster_no", "is_core")


def _core_components(grid: Grid, neighbours: DataFrame, max_passes: int) -> DataFrame:
    """Return the connected component of every core unit (a dense cell, or a core point in a sparse cell).

    Two dense cells are linked whenever their representative points are neighbours. This connects most of each
    cluster, so only the few nearby cell pairs still in different components need a point-level check.
    """
    cell_pairs = materialise(
        grid.cells_around(grid.cells.filter("dense"))
        .filter(f"to_dense AND cell <= to_cell AND {_boxes_within_radius(grid.points)}")
        .selectExpr(
            "space",
            "cell AS a",
            "to_cell AS b",
            f"{_witnesses_within_radius(grid.points)} AS linked",
        )
    )
    sparse_links = neighbours.filter("is_core AND unit_is_core").select(
        "space", "id", "unit"
    )
    confirmed_links = cell_pairs.filter("linked").drop("linked").union(sparse_links)
    components = materialise(connected_components(confirmed_links, "space", max_passes))

    unresolved_pairs = (
        cell_pairs.filter("NOT linked")
        .join(components.toDF("space", "a", "of_a"), ["space", "a"])
        .join(components.toDF("space", "b", "of_b"), ["space", "b"])
        .filter("of_a != of_b")
    )
    new_links = _find_links_by_subdivision(grid, unresolved_pairs, max_passes)
    if new_links.isEmpty():
        return components
    return materialise(
        connected_components(new_links.union(components), "space", max_passes)
    )


def _find_links_by_subdivision(
    grid: Grid, cell_pairs: DataFrame, max_passes: int
) -> DataFrame:
    """Return the cell pairs (a, b) where some point of a is within the radius of some point of b.

    Both cells are repeatedly subdivided into smaller boxes. A box pair confirms a link if its representative points
    are neighbours, and is pruned if the boxes are too far apart. This avoids a cross join of the cells' points.
    """
    points = grid.points
    pair_key = ["space", "a", "b"]
    pending_pairs = materialise(
        cell_pairs.selectExpr(*pair_key, "a AS parent", "b AS to_parent")
    )
    links = pending_pairs.select(*pair_key).limit(0)
    if pending_pairs.isEmpty():
        return links
    cell_ids = pending_pairs.select("space", F.explode(F.array("a", "b")).alias("cell"))
    cells = grid.cells.join(cell_ids, ["space", "cell"], "left_semi").select(
        *grid.cell_key, "cell"
    )
    cell_points = join_lookup(grid.rows, cells, grid.cell_key)
    cell_points = materialise(
        cell_points.selectExpr("space", "cell", "id", *points.axes("x#"), "cell AS box")
    )

    for depth in range(1, max_passes + 1):
        box_side = (
            f"({points.constant(cell_side)} / pow({_SUBDIVISION_FACTOR}, {depth}))"
        )
        child_box_id = (
            f"xxhash64(box, {', '.join(points.axes(f'rint(x# / {box_side})'))})"
        )
        cell_points = cell_points.withColumns(
            {"parent": F.col("box"), "box": F.expr(child_box_id)}
        )
        boxes = compute_bounding_boxes(
            points, cell_points, ["space", "cell", "parent", "box"]
        )
        to_boxes = boxes.toDF(
            "space", "b", *(f"to_{name}" for name in boxes.columns[2:])
        )
        candidate_pairs = materialise(
            pending_pairs.join(
                boxes.withColumnRenamed("cell", "a"), ["space", "a", "parent"]
            )
            .join(to_boxes, ["space", "b", "to_parent"])
            .filter(_boxes_within_radius(points))
            .selectExpr(
                *pair_key,
                "box AS parent",
                "to_box AS to_parent",
                f"{_witnesses_within_radius(points)} AS linked",
            )
        )
        confirmed_links = candidate_pairs.filter("linked").select(*pair_key).distinct()
        links = links.union(confirmed_links)
        pending_pairs = candidate_pairs.join(
            confirmed_links, pair_key, "left_anti"
        ).drop("linked")
        if pending_pairs.isEmpty():
            return links
    raise ConvergenceError(
        f"The links between cells have not settled after {max_passes} passes."
    )


def _boxes_within_radius(points: Points) -> str:
    return points.within_radius("greatest(to_lo# - hi#, lo# - to_hi#, 0D)")


def _witnesses_within_radius(points: Points) -> str:
    return points.within_radius("w# - to_w#")
