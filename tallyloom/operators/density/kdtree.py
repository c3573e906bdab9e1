"""A k-d tree with vectorised traversal for batches of query points."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Node:
    """A tree node with its items' bounding box and total weight. Leaves have ``members``; others have ``children``."""

    low: np.ndarray
    high: np.ndarray
    weight: int
    members: np.ndarray | None = None
    children: tuple["Node", ...] = ()
    axis: int = 0
    threshold: float = 0.0


def build(
    low: np.ndarray, high: np.ndarray, weights: np.ndarray, leaf_size: int
) -> Node:
    """Build a k-d tree over boxes, one per column. To index points, pass the same array as ``low`` and ``high``."""

    def build_subtree(indices: np.ndarray) -> Node:
        corners = low[:, indices]
        node = Node(
            corners.min(1, keepdims=True),
            high[:, indices].max(1, keepdims=True),
            int(weights[indices].sum()),
        )
        spread = np.ptp(corners, axis=1)
        if len(indices) <= leaf_size or not spread.any():
            node.members = indices
            return node
        node.axis = int(spread.argmax())
        coords = corners[node.axis]
        node.threshold = min(np.median(coords), coords[coords < coords.max()].max())
        node.children = build_subtree(indices[coords <= node.threshold]), build_subtree(
            indices[coords > node.threshold]
        )
        return node

    return build_subtree(np.arange(low.shape[1]))


def get_leaves(root: Node) -> list[Node]:
    """Return all leaves in depth-first order, which preserves spatial locality."""
    return [leaf for child in root.children for leaf in get_leaves(child)] or [root]


def assign_to_leaves(
    root: Node, points: np.ndarray
) -> Iterator[tuple[Node, np.ndarray]]:
    """Route points down the tree by split threshold, yielding each leaf reached with the indices of its points."""
    stack = [(root, np.arange(points.shape[1]))]
    while stack:
        node, indices = stack.pop()
        if not node.children:
            yield node, indices
            continue
        left_mask = points[node.axis, indices] <= node.threshold
        partitions = indices[left_mask], indices[~left_mask]
        stack += [
            (child, partition)
            for child, partition in zip(node.children, partitions)
            if len(partition)
        ]


def find_leaves_within_radius(
    root: Node,
    points: np.ndarray,
    squared_radii: np.ndarray,
    covered: np.ndarray | None = None,
) -> Iterator[tuple[Node, np.ndarray]]:
    """Yield each leaf with the indices of the points whose search radius intersects its bounding box.

    The caller may reduce ``squared_radii`` in place during iteration. If ``covered`` is given, a node entirely within
    a point's radius is not traversed; its weight is added to that point's entry in ``covered`` instead.
    """
    stack = [(root, np.arange(points.shape[1]))]
    while stack:
        node, indices = stack.pop()
        queries = points.take(indices, axis=1)
        query_squared_radii = squared_radii[indices]
        low_gap = node.low - queries
        high_gap = queries - node.high
        should_visit = (
            _squared_norm(np.maximum(np.maximum(low_gap, high_gap), 0))
            <= query_squared_radii
        )
        if covered is not None:
            contains_node = (
                _squared_norm(np.minimum(low_gap, high_gap)) <= query_squared_radii
            )
            covered[indices[contains_node]] += node.weight
            should_visit &= ~contains_node
        active_indices = indices[should_visit]
        if not len(active_indices):
            continue
        if node.children:
            stack += [(child, active_indices) for child in node.children]
        else:
            yield node, active_indices


def squared_distances(
    points: np.ndarray, indices: np.ndarray, tree_points: np.ndarray, leaf: Node
) -> np.ndarray:
    """Return squared distances, with a row per ``leaf`` member in ``tree_points`` and a column per selected point."""
    return _squared_norm(
        tree_points.take(leaf.members, axis=1)[:, :, None]
        - points.take(indices, axis=1)[:, None, :]
    )


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    """Return the sum of squares along the first axis, overwriting ``vectors`` in place."""
    total, *rest = np.square(vectors, out=vectors)
    for component in rest:
        total += component
    return total
