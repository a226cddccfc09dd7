"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are scored as anomalies."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees stored as arrays. The root is 1; node ``i`` has children ``2i``, ``2i + 1``.

    A point goes right if its value for the node's feature exceeds the threshold. A node that cannot be split sends all
    points left. ``path_lengths`` holds each leaf's path length, normalized by the average for the sample size.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree to a random subsample, splitting on random features at uniformly random thresholds."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        n_leaves = 1 << ceil(log2(max(sample_size, 1)))
        forest = cls(
            np.zeros((n_trees, n_leaves), np.int64),
            np.full((n_trees, n_leaves), np.inf),
            np.ones((n_trees, n_leaves)),
        )

        def split_node(
            tree: int, node: int, samples: np.ndarray, n_splits: int
        ) -> None:
            if node >= n_leaves:
                forest.path_lengths[tree, node - n_leaves] = (
                    n_splits + average_path_length(len(samples))
                ) / average_path_length(sample_size)
                return
            mins = samples.min(axis=0)
            maxs = samples.max(axis=0)
            splittable_features = np.flatnonzero(mins < maxs)
            if not len(splittable_features):
                split_node(tree, 2 * node, samples, n_splits)
                return
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = min(
                rng.uniform(mins[feature], maxs[feature]),
                np.nextafter(maxs[feature], -np.inf),
            )
            forest.features[tree, node], forest.thresholds[tree, node] = (
                feature,
                threshold,
            )
            goes_right = samples[:, feature] > threshold
            split_node(tree, 2 * node, samples[~goes_right], n_splits + 1)
            split_node(tree, 2 * node + 1, samples[goes_right], n_splits + 1)

        for tree in range(n_trees if sample_size > 1 else 0):
            split_node(
                tree, 1, points[rng.choice(len(points), sample_size, replace=False)], 0
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for clear outliers, at most 0.5 for inliers, and 0.5 without training data."""
        n_trees, n_leaves = self.features.shape
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_offsets + features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - n_leaves]
        return 2 ** (-total_path_length / n_trees)


def average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * float(np.sum(1 / np.arange(2, n_points + 1)))
