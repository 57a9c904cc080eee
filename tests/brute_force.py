"""Single-machine reference implementations for testing the clustering operators."""

import numpy as np
from pyspark.sql import DataFrame


def collect_points(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a small DataFrame into a feature matrix (one row per point) and a label array."""
    rows = points.select("features", "grp").collect()
    return np.array([row.features for row in rows]), np.array(
        [str(row.grp) for row in rows]
    )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance to each center, one row per point."""
    return ((points[:, None] - np.asarray(centers)[None]) ** 2).sum(axis=2)


def phi(points: np.ndarray, labels: np.ndarray, centers: np.ndarray) -> float:
    """Return the fair k-means objective: the larger of the two groups' mean costs."""
    costs = squared_distances(points, centers).min(axis=1)
    return max(costs[labels == label].mean() for label in "AB" if label in labels)


def run_lloyd(
    points: np.ndarray, centers: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run up to ``max_iterations`` Lloyd iterations, until no center moves more than 0.0001."""
    for _ in range(max_iterations):
        assignments = squared_distances(points, centers).argmin(axis=1)
        previous_centers = centers
        centers = np.array(previous_centers, dtype=float)
        for cluster in set(assignments):
            centers[cluster] = points[assignments == cluster].mean(axis=0)
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= 1e-4:
            break
    return centers


def silhouette_scores(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise squared distances."""
    distances = squared_distances(points, points)
    scores = np.zeros(len(points))
    for i, cluster in enumerate(clusters):
        inter_distances = [
            distances[i, clusters == other].mean()
            for other in set(clusters) - {cluster}
        ]
        if inter_distances and (n_other_members := (clusters == cluster).sum() - 1):
            intra_distance = distances[i, clusters == cluster].sum() / n_other_members
            scores[i] = (min(inter_distances) - intra_distance) / max(
                min(inter_distances), intra_distance
            )
    return scores
