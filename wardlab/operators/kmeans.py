"""Batch and streaming k-means clustering of patient feature vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, size

from wardlab.functions.vectors import literal_points, array_argmin, squared_distances
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import materialize_with_metrics

N_CLUSTERS = 3
MAX_ITERATIONS = 20
SEED = 6250
INITIAL_WEIGHT = 0.5
POINTS_PER_TASK = 100_000

# A cluster is dying when its weight falls below this fraction of the largest weight. The largest cluster is then
# split in two, with the new centers offset by this relative perturbation.
DYING_CLUSTER_RATIO = 1e-8
SPLIT_PERTURBATION = 1e-14

CENTERS_SCHEMA = "cluster_id int, center array<double>, weight double"


@dataclass(frozen=True)
class PointSet:
    """Rows of `patient_id` and `point`, materialized for reuse by iterative algorithms."""

    rows: DataFrame
    n_points: int
    dimension: int

    @classmethod
    def of(cls, points: DataFrame, expected_points: int) -> Self:
        """Materialize points with deterministic partitioning and order, so seeded fits reproduce on any cluster."""
        n_partitions = expected_points // POINTS_PER_TASK + 1
        partitioned = points.repartition(
            n_partitions, "patient_id"
        ).sortWithinPartitions("patient_id")
        df, metrics = materialize_with_metrics(
            partitioned, n_points=F.count("*"), dimension=F.max(size("point"))
        )
        return cls(df, metrics["n_points"], metrics["dimension"] or 0)


def assign_nearest(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the nearest center's `cluster_id`, `center` and `sq_distance`. Ties go to the lowest cluster ID."""
    distances = col("distances")
    return (
        points.withColumn("distances", squared_distances("point", centers))
        .withColumns(
            {"cluster_id": array_argmin(distances), "sq_distance": array_min(distances)}
        )
        .withColumn("center", literal_points(centers)[col("cluster_id")])
        .drop("distances")
    )


def fit_kmeans(
    points: PointSet,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> np.ndarray:
    """Fit Spark ML k-means and return `k` cluster centers, or fewer if there are fewer distinct points."""
    if not points.n_points:
        return np.empty((0, 0))
    vectors = points.rows.select(array_to_vector("point").alias("features"))
    return np.array(
        KMeans(k=k, maxIter=max_iterations, seed=seed).fit(vectors).clusterCenters()
    )


@dataclass(frozen=True)
class StreamingCenters:
    """Streaming k-means state. Each center's weight is the decayed count of the points assigned to it."""

    centers: np.ndarray
    weights: np.ndarray

    @classmethod
    def at(cls, centers: np.ndarray, weight: float = INITIAL_WEIGHT) -> Self:
        return cls(np.asarray(centers, dtype=float), np.full(len(centers), weight))

    @classmethod
    def random(
        cls,
        dimension: int,
        k: int = N_CLUSTERS,
        weight: float = INITIAL_WEIGHT,
        seed: int = SEED,
    ) -> Self:
        """Initialize centers by sampling from a standard normal distribution."""
        return cls.at(
            np.random.default_rng(seed).standard_normal((k, dimension)), weight
        )

    def update(
        self, points: DataFrame, decay: float = 1.0, time_unit: str = "points"
    ) -> Self:
        """Move each center to the weighted mean of its current position and its assigned points in the batch.

        Existing weights are first multiplied by `decay`: once per point, or once per batch if `time_unit` is
        'batches'. A dying cluster is replaced by splitting the cluster with the largest weight.
        """
        if time_unit not in ("points", "batches"):
            raise ValueError(
                f"time_unit must be 'points' or 'batches', not {time_unit!r}"
            )
        coordinate_sums = expr(
            f"array({', '.join(f'sum(point[{i}])' for i in range(self.centers.shape[1]))})"
        )
        cluster_stats = (
            assign_nearest(points, self.centers)
            .groupBy("cluster_id")
            .agg(F.count("*"), coordinate_sums)
        )
        counts = np.zeros_like(self.weights)
        sums = np.zeros_like(self.centers)
        for cluster_id, count, total in cluster_stats.collect():
            counts[cluster_id], sums[cluster_id] = count, total

        decayed_weights = self.weights * decay ** (
            counts.sum() if time_unit == "points" else 1
        )
        weights = decayed_weights + counts
        centers = self.centers.copy()
        np.divide(
            decayed_weights[:, None] * centers + sums,
            weights[:, None],
            out=centers,
            where=counts[:, None] > 0,
        )

        smallest = weights.argmin()
        largest = weights.argmax()
        if weights[smallest] < DYING_CLUSTER_RATIO * weights[largest]:
            perturbation = SPLIT_PERTURBATION * np.maximum(np.abs(centers[largest]), 1)
            centers[[largest, smallest]] = (
                centers[largest] + perturbation,
                centers[largest] - perturbation,
            )
            weights[[largest, smallest]] = (weights[largest] + weights[smallest]) / 2
        return type(self)(centers, weights)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with `cluster_id`, `center` and `weight`."""
        return create_literal_df(
            spark,
            CENTERS_SCHEMA,
            zip(range(len(self.weights)), self.centers.tolist(), self.weights),
        )

    def describe(self, points: DataFrame) -> DataFrame:
        """Return `table` with an added `n_patients` column counting the points assigned to each cluster."""
        sizes = (
            assign_nearest(points, self.centers)
            .groupBy("cluster_id")
            .agg(F.count("*").alias("n_patients"))
        )
        return (
            self.table(points.sparkSession)
            .join(sizes, "cluster_id", "left")
            .fillna(0, "n_patients")
        )
