"""Random projection forest (Dasgupta and Freund, 2008), the part of a vector index that is shipped to every task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees in heap layout: the root is 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    A point goes right if its projection on the node's direction exceeds the node's offset. Leaf ids are unique across
    the forest, and ``sample_sizes`` holds the number of training points in each leaf.
    """

    directions: np.ndarray
    offsets: np.ndarray
    sample_sizes: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        """Fit the forest, splitting each node at the median along the line through two of its points drawn randomly."""
        rng = np.random.default_rng(seed)
        width = 1 << depth
        directions = rng.normal(size=(n_trees, width, points.shape[1])).astype(
            np.float32
        )
        offsets = np.zeros((n_trees, width))
        leaf_sizes = []
        for tree in range(n_trees):
            indices_by_node = {1: np.arange(len(points))}
            for node in range(1, width):
                indices, direction = indices_by_node.pop(node), directions[tree, node]
                if len(indices) > 1:
                    direction[:] = (
                        np.subtract(*points[rng.choice(indices, 2, replace=False)])
                        + 1e-9 * direction
                    )
                direction /= np.linalg.norm(direction)
                projections = np.einsum(
                    "nd,d->n", points[indices], direction.astype(np.float64)
                )
                # The epsilon keeps a point at the median on the same side despite later rounding of its projection.
                offsets[tree, node] = (
                    np.median(projections) + 1e-12 if len(indices) else 0
                )
                goes_right = projections > offsets[tree, node]
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                    indices[~goes_right],
                    indices[goes_right],
                )
            leaf_sizes += [len(indices) for indices in indices_by_node.values()]
        return cls(directions, offsets, np.array(leaf_sizes))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point in each tree."""
        n_trees, width = self.offsets.shape
        leaf_ids = np.empty((len(points), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(width.bit_length() - 1):
                projections = np.einsum(
                    "nd,nd->n", points, self.directions[tree, nodes].astype(np.float64)
                )
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaf_ids[:, tree] = (tree - 1) * width + nodes
        return leaf_ids

    def nearest_leaves(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of squared distances to the splitting hyperplanes that must be crossed to reach it.
        """
        n_trees, width = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            directions = self.directions[tree]
            offsets = self.offsets[tree]
            while node < width:
                margin = float(point.dot(directions[node]) - offsets[node])
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * width + node

    def probe(self, point: np.ndarray, min_leaves: int, min_points: int) -> list[int]:
        """Return the ``min_leaves`` nearest leaves, plus any needed to guarantee ``min_points`` distinct points."""
        n_trees, width = self.offsets.shape
        probed_leaves = []
        points_per_tree = [0] * n_trees
        max_tree_points = 0
        for leaf in self.nearest_leaves(point):
            probed_leaves.append(leaf)
            points_per_tree[leaf // width] += self.sample_sizes[leaf]
            max_tree_points = max(max_tree_points, points_per_tree[leaf // width])
            if len(probed_leaves) >= min_leaves and max_tree_points >= min_points:
                break
        return probed_leaves
