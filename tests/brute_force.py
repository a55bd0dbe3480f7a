"""Brute-force reference implementations of the density measures, for small inputs."""

import numpy as np


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, [axis]] - b[:, axis]) ** 2 for axis in range(a.shape[1])))


def scale(points: np.ndarray, reference: np.ndarray) -> np.ndarray:
    value_range = np.ptp(reference, axis=0)
    return (points - reference.min(axis=0)) / np.where(value_range > 0, value_range, 1)


def dbscan(
    points: np.ndarray, radius: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster label and a boolean mask of the core points."""
    adjacency = pairwise_distances(points, points) <= radius + 1e-9
    is_core = adjacency.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        frontier = [start] if labels[start] < 0 else []
        label = labels.max() + 1
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & (labels < 0)
            labels[reached] = label
            frontier = np.flatnonzero(reached & is_core)
    return labels, is_core
