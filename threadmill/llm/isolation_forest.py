"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are scored as anomalies."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """Complete binary trees stored in heap order, one per row. Leaves above the last level route all points left."""

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    depth: int
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, sample_size: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on a random sample of ``sample_size`` points, or on all points if there are fewer."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        depth = math.ceil(math.log2(max(sample_size, 2)))
        shape = num_trees, 2 ** (depth + 1) - 1
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            depth,
            _average_path_length(sample_size),
        )
        for tree in range(num_trees):
            forest._grow(
                tree,
                0,
                0,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )
        return forest

    def _grow(
        self,
        tree: int,
        node: int,
        level: int,
        points: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if level == self.depth or not len(splittable_features):
            self.path_lengths[tree, (node + 1) * 2 ** (self.depth - level) - 1] = (
                level + _average_path_length(len(points))
            )
            return
        self.features[tree, node] = rng.choice(splittable_features)
        values = points[:, self.features[tree, node]]
        self.splits[tree, node] = rng.uniform(values.min(), values.max())
        right_mask = values > self.splits[tree, node]
        self._grow(tree, 2 * node + 1, level + 1, points[~right_mask], rng)
        self._grow(tree, 2 * node + 2, level + 1, points[right_mask], rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers and at most about 0.5 for inliers.

        All scores are 0.5 if the forest was fitted on fewer than two points.
        """
        if not self.usual_length:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.zeros(len(points), np.intp)
            for _ in range(self.depth):
                nodes = 2 * nodes + 1 + (points[rows, features[nodes]] > splits[nodes])
            total_length += path_lengths[nodes]
        return 2 ** (-total_length / len(self.features) / self.usual_length)


def _average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / n for n in range(2, num_points + 1))
