"""Minimum covariance determinant (MCD) estimator of multivariate location and scatter.

MCD searches for the fixed fraction of points whose covariance has the smallest determinant, so the
remaining points cannot affect the estimate however extreme they are. Many small initial subsets are
refined with concentration steps, or C-steps (Rousseeuw and Van Driessen, "A Fast Algorithm for the
Minimum Covariance Determinant Estimator", 1999). A variance floor keeps the covariance invertible
when most points have the same value in some dimension.
"""

from collections.abc import Iterable
from itertools import count
from operator import itemgetter
from statistics import NormalDist

import numpy as np

# Each initial subset gets two C-steps on a sample; the best then run to convergence on all rows.
RANDOM_STARTS = 40
TRIAL_ROWS = 500
N_BEST_CANDIDATES = 3

# Points within this chi-square quantile of the raw estimate are used in the reweighted estimate.
REWEIGHTING_QUANTILE = 0.999


def chi_square_quantile(probability: float, dim: int) -> float:
    """Approximate the quantile with Wilson-Hilferty, accurate to a few percent for ``dim >= 3``."""
    variance = 2 / (9 * dim)
    return dim * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3


def mcd_subset(
    points: np.ndarray, support_fraction: float, variance_floor: np.ndarray
) -> np.ndarray:
    """Search for the ``support_fraction`` of ``points`` with the lowest covariance determinant."""
    rng = np.random.default_rng(0)
    sample = rng.permutation(points)[:TRIAL_ROWS]
    initial_subsets = [np.median(points, axis=0, keepdims=True)]
    initial_subsets += list(rng.choice(sample, (RANDOM_STARTS, points.shape[1] + 1)))
    candidates = [
        _run_c_steps(sample, subset, support_fraction, variance_floor, range(2))
        for subset in initial_subsets
    ]
    best_candidates = sorted(candidates, key=itemgetter(0))[:N_BEST_CANDIDATES]
    results = [
        _run_c_steps(points, subset, support_fraction, variance_floor, count())
        for _, subset in best_candidates
    ]
    return min(results, key=itemgetter(0))[1]


def mcd_inliers(
    points: np.ndarray, support_fraction: float, variance_floor: np.ndarray
) -> np.ndarray:
    """Return the rows of ``points`` whose mean and covariance form the reweighted MCD estimate."""
    dim = points.shape[1]
    sq_distances = _squared_mahalanobis(
        points, mcd_subset(points, support_fraction, variance_floor), variance_floor
    )
    # Consistency correction: the subset holds only central points and underestimates the variance.
    correction = max(1.0, np.median(sq_distances) / chi_square_quantile(0.5, dim))
    return points[
        sq_distances <= correction * chi_square_quantile(REWEIGHTING_QUANTILE, dim)
    ]


def whitening(covariance: np.ndarray) -> np.ndarray:
    """Return the lower triangular matrix W such that ||W x|| is the Mahalanobis norm of x."""
    return np.linalg.inv(np.linalg.cholesky(covariance))


def _regularized_covariance(
    subset: np.ndarray, variance_floor: np.ndarray
) -> np.ndarray:
    centred = subset - subset.mean(axis=0)
    return centred.T @ centred / len(subset) + np.diag(variance_floor)


def _squared_mahalanobis(
    points: np.ndarray, subset: np.ndarray, variance_floor: np.ndarray
) -> np.ndarray:
    """Return the squared Mahalanobis distances of ``points`` from ``subset``."""
    whitened = (points - subset.mean(axis=0)) @ whitening(
        _regularized_covariance(subset, variance_floor)
    ).T
    return np.einsum("ij,ij->i", whitened, whitened)


def _run_c_steps(
    points: np.ndarray,
    subset: np.ndarray,
    support_fraction: float,
    variance_floor: np.ndarray,
    steps: Iterable[int],
) -> tuple[float, np.ndarray]:
    """Refit to the nearest points while the log determinant decreases; return it and the subset."""
    support_size = int(np.ceil(support_fraction * len(points)))
    best_log_det = np.inf
    for _ in steps:
        indices = np.argpartition(
            _squared_mahalanobis(points, subset, variance_floor), support_size - 1
        )[:support_size]
        nearest = points[np.sort(indices)]
        log_det = np.linalg.slogdet(_regularized_covariance(nearest, variance_floor))[1]
        if log_det > best_log_det - 1e-9:
            break
        best_log_det, subset = log_det, nearest
    return best_log_det, subset
