"""Find nearest centroids for integer points, pruning most distance computations with Ptolemy's inequality.

For a point x, a centroid c and any two pivots p and s in Euclidean space (Hetland, 2015),

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s).

Pivots are fixed, so point-to-pivot distances are computed once and reused for every subsequent set of centroids.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

# Bounds are computed in single precision. This tolerance is well above the accumulated rounding error of a bound.
_ROUNDING_TOLERANCE = np.float32(2**-18)


class Nearest(NamedTuple):
    """The nearest centroid and squared distance per point, and the number of distances computed (`measured`)."""

    clusters: np.ndarray
    distances: np.ndarray
    measured: int


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute exact squared distances from each point to a single target, or row-wise to an array of targets."""
    differences = points.astype(np.int64, copy=False) - targets
    return np.einsum("ij,ij->i", differences, differences)


def choose_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct pivots by farthest-first traversal."""
    pivot_indices = [0]
    min_distances = squared_distances(candidates, candidates[0])
    while len(pivot_indices) < count and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, squared_distances(candidates, candidates[pivot_indices[-1]])
        )
    return candidates[pivot_indices]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.stack([squared_distances(points, pivot) for pivot in pivots], axis=1)
    ).astype(np.float32)


def lower_bounds(
    cached_distances: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Compute a lower bound on each squared centroid-to-point distance from cached point-to-pivot distances.

    To allow for rounding error, the subtracted product is rounded up and the other is rounded down.
    """
    centroid_to_pivot = pivot_distances(centroids, pivots)
    pivot_to_pivot = pivot_distances(pivots, pivots)
    pivot_to_point = np.ascontiguousarray(cached_distances.T)
    bounds = np.zeros((len(centroids), len(cached_distances)), np.float32)
    for p, s in combinations(range(len(pivots)), 2):
        p_term = np.outer(
            centroid_to_pivot[:, s] / pivot_to_pivot[p, s], pivot_to_point[p]
        )
        s_term = np.outer(
            centroid_to_pivot[:, p] / pivot_to_pivot[p, s], pivot_to_point[s]
        )
        np.maximum(
            bounds,
            np.abs(p_term - s_term) - _ROUNDING_TOLERANCE * (p_term + s_term),
            out=bounds,
        )
    return np.square(bounds, dtype=np.float64)


def nearest_centroids(
    points: np.ndarray,
    cached_distances: np.ndarray,
    centroids: np.ndarray,
    pivots: np.ndarray,
) -> Nearest:
    """Find each point's nearest centroid, skipping centroids whose lower bound exceeds the best distance so far.

    The centroid with the lowest bound is evaluated first. Distance ties go to the lowest centroid index.
    """
    bounds = lower_bounds(cached_distances, centroids, pivots)
    initial_clusters = bounds.argmin(axis=0)
    clusters = initial_clusters.copy()
    distances = squared_distances(points, centroids[initial_clusters])
    num_computed = len(points)
    for cluster_id, centroid in enumerate(centroids):
        candidates = np.flatnonzero(
            (bounds[cluster_id] <= distances) & (initial_clusters != cluster_id)
        )
        exact_distances = squared_distances(points[candidates], centroid)
        best_distances = distances[candidates]
        is_better = (exact_distances < best_distances) | (
            exact_distances == best_distances
        ) & (cluster_id < clusters[candidates])
        clusters[candidates[is_better]], distances[candidates[is_better]] = (
            cluster_id,
            exact_distances[is_better],
        )
        num_computed += len(candidates)
    return Nearest(clusters.astype(np.int32), distances, num_computed)
