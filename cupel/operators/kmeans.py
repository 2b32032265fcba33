"""K-means for points on the unit sphere, with centroids that are independent of partitioning.

MLlib's KMeans does not accept initial centroids, and its result depends on the partitioning.
Here most iterations run on a fixed grid of weighted cells. Only the last few, which ensure
convergence on the actual points, scan the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, count, expr, rint

from cupel.functions.geo import AXES

# Sums use fixed-point arithmetic, because floating-point sums depend on row order.
_FIXED_POINT_SCALE = 2**40
_RANDOM_STARTS = 3


def nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to the row's x, y and z."""
    scores = (
        f"{centroid @ centroid:.17e} - 2 * ({' + '.join(map('{:.17e} * {}'.format, centroid, AXES))})"
        for centroid in centroids
    )
    distances = expr(f"array({', '.join(scores)})").cast("array<double>")
    return array_position(distances, array_min(distances)).cast("int")


def fit_centroids(
    points: DataFrame, k: int, initial_group: Column, cell: Column, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to `k` centroids and return them with the mean of the points assigned to each.

    Each mean is within `tolerance` of its centroid, and the clusters are at least as compact as
    the `k` or fewer groups defined by `initial_group`. `cell` must have bounded cardinality,
    because one row per cell is collected to the driver.
    """
    groups, weights, cells = _group_means(points, initial_group, cell)
    if not len(cells):
        return cells, cells
    rng = np.random.default_rng(0)
    group_centroids = _weighted_means(cells, weights, groups)
    starts = [
        group_centroids,
        *(cells[[rng.integers(len(cells))]] for _ in range(_RANDOM_STARTS)),
    ]
    solutions = (
        _run_lloyd_iterations(cells, weights, _add_centroids(cells, weights, s, k, rng))
        for s in starts
    )
    centroids = min(
        solutions, key=lambda c: weights @ _squared_distances(cells, c).min(axis=1)
    )
    while True:
        cluster_ids, _, means = _group_means(points, nearest_centroid(centroids))
        centroids = centroids[cluster_ids - 1]
        if np.linalg.norm(means - centroids, axis=1).max() <= tolerance:
            return centroids, means
        centroids = means


def _group_means(
    points: DataFrame, *keys: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's first key, row count and mean, sorted by key."""
    sums = (
        F.sum(rint(col(a) * _FIXED_POINT_SCALE).cast("long").cast("decimal(18)"))
        for a in AXES
    )
    means = (total.cast("double") / _FIXED_POINT_SCALE / count("*") for total in sums)
    rows = sorted(points.groupBy(*keys).agg(count("*"), *means).collect())
    stats = np.array(rows, dtype=float).reshape(len(rows), len(keys) + 1 + len(AXES))
    return stats[:, 0].astype(int), stats[:, len(keys)], stats[:, len(keys) + 1 :]


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(cells).sum(axis=1)[:, None] + np.square(centroids).sum(
        axis=1
    )
    return (squared_norms - 2 * cells @ centroids.T).clip(min=0)


def _weighted_means(
    cells: np.ndarray, weights: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    sizes = np.bincount(groups, weights)
    sums = np.column_stack([np.bincount(groups, weights * axis) for axis in cells.T])
    return sums[sizes > 0] / sizes[sizes > 0, None]


def _add_centroids(
    cells: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Add centroids using k-means++ seeding, up to a total of `k`."""
    while len(centroids) < k:
        cost = weights * _squared_distances(cells, centroids).min(axis=1)
        if not cost.any():
            break
        centroids = np.vstack([centroids, rng.choice(cells, p=cost / cost.sum())])
    return centroids


def _run_lloyd_iterations(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    while True:
        means = _weighted_means(
            cells, weights, _squared_distances(cells, centroids).argmin(axis=1)
        )
        if means.shape == centroids.shape and np.allclose(means, centroids, atol=1e-4):
            return means
        centroids = means
