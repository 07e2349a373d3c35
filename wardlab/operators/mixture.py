"""Full-covariance Gaussian mixture models, fitted by expectation-maximization with one data pass per iteration.

Spark ML's estimator fails when a component collapses onto identical patients, which are common in small feature
sets. It also gives outliers uniform membership probabilities because their densities underflow. This implementation
regularizes the covariances with a small ridge term and computes memberships in log space.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from wardlab.functions.batches import from_matrix, log_softmax, to_matrix
from wardlab.functions.vectors import array_argmax
from wardlab.operators.kmeans import MAX_ITERATIONS, N_CLUSTERS, SEED, PointSet
from wardlab.plans.passes import Batches, Totals, apply_model, sum_partitions
from wardlab.plans.storage import cached

RIDGE = 1e-6
SEEDS_PER_COMPONENT = 5

# Convergence tolerance: stop once an iteration improves the mean log-likelihood per point by less than this.
MIN_GAIN = 1e-4

# Mixing weights (k), means (k x d) and covariances (k x d x d).
Mixture = tuple[np.ndarray, np.ndarray, np.ndarray]


def _log_joint(mixture: Mixture, offsets: np.ndarray) -> np.ndarray:
    """Compute log(weight * density) per point and component, up to a constant, from the offsets to each mean."""
    weights, _, covariances = mixture
    cholesky_factors = np.linalg.cholesky(covariances)
    sq_mahalanobis = np.square(offsets @ np.linalg.inv(cholesky_factors).mT).sum(axis=2)
    return (
        np.log(weights)
        - np.log(cholesky_factors.diagonal(axis1=1, axis2=2)).sum(axis=1)
        - sq_mahalanobis.T / 2
    )


def _expected_moments(mixture: Mixture, batches: Batches) -> Iterator[Totals]:
    for batch in batches:
        offsets = to_matrix(batch["point"]) - mixture[1][:, None]
        log_joint = _log_joint(mixture, offsets)
        log_memberships = log_softmax(log_joint)
        memberships = np.exp(log_memberships).T
        weighted_offsets = offsets * memberships[:, :, None]
        log_likelihood = (log_joint.max(axis=1) - log_memberships.max(axis=1)).sum()
        yield log_likelihood, memberships.sum(axis=1), weighted_offsets.sum(
            axis=1
        ), weighted_offsets.mT @ offsets


def _initialize_mixture(points: PointSet, k: int, seed: int) -> Mixture:
    """Initialize equal-weight spherical components, each at the mean of a few patients sampled by seeded ID hash."""
    sample_df = points.rows.orderBy(xxhash64("patient_id", lit(seed))).limit(
        k * SEEDS_PER_COMPONENT
    )
    samples = np.resize(
        to_matrix(sample_df.select("point").toArrow()["point"]),
        (k, SEEDS_PER_COMPONENT, points.dimension),
    )
    covariance = (samples.var(axis=(0, 1)).mean() + RIDGE) * np.eye(points.dimension)
    return np.full(k, 1 / k), samples.mean(axis=1), np.stack([covariance] * k)


def fit_mixture(
    points: PointSet,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> Mixture:
    """Fit `k` components to all points by maximum likelihood."""
    if not points.n_points:
        return np.empty(0), np.empty((0, 0)), np.empty((0, 0, 0))
    mixture = _initialize_mixture(points, k, seed)
    prev_log_likelihood = -np.inf
    with cached(points.rows.select("point")) as points_df:
        for _ in range(max_iterations):
            log_likelihood, counts, first_moments, second_moments = sum_partitions(
                points_df, mixture, _expected_moments
            )
            counts = np.maximum(counts, np.finfo(float).eps)
            mean_shift = first_moments / counts[:, None]
            covariances = (
                second_moments / counts[:, None, None]
                - mean_shift[:, :, None] * mean_shift[:, None, :]
            )
            mixture = (
                counts / counts.sum(),
                mixture[1] + mean_shift,
                covariances + RIDGE * np.eye(points.dimension),
            )
            if log_likelihood - prev_log_likelihood < MIN_GAIN * points.n_points:
                break
            prev_log_likelihood = log_likelihood
    return mixture


def assign_memberships(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each patient's posterior `memberships` and most likely `cluster_id`. Ties go to the lowest cluster ID."""

    def predict_memberships(mixture: Mixture, batch: pa.RecordBatch) -> pa.RecordBatch:
        log_joint = _log_joint(mixture, to_matrix(batch["point"]) - mixture[1][:, None])
        return pa.record_batch(
            {
                "patient_id": batch["patient_id"],
                "memberships": from_matrix(np.exp(log_softmax(log_joint))),
            }
        )

    scored = apply_model(
        points,
        mixture,
        predict_memberships,
        "patient_id string, memberships array<double>",
    )
    return scored.select(
        "patient_id",
        array_argmax(col("memberships")).alias("cluster_id"),
        "memberships",
    )
