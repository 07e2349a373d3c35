"""K-means on embeddings in integer arithmetic, with the nearest centroids found by LAESA (Micó et al., 1994).

Each vector's distances to a few fixed *pivots* are precomputed and stored with it. By the triangle inequality, the
distance from a vector to a centroid is at least the difference of their distances to any pivot. Each iteration uses
this lower bound for pruning: an exact distance is computed only if the bound does not exceed the best distance so far.

Each iteration sends the centroids to the staged table's partitions and aggregates a count and sum per cluster. Vectors
are never shuffled, and because all sums are integers, the result is identical on any Spark cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, concat, count, lit, sha2

from wardlab.functions.batches import from_matrix, split_batch, to_matrix
from wardlab.llm.blocks import Batches
from wardlab.llm.storage import stage
from wardlab.plans.parallel import (
    create_literal_df,
    choose_task_count,
    run_concurrently,
)
from wardlab.plans.passes import Totals, apply_model, sum_partitions

DIMENSION = 64
N_CLUSTERS = 8
N_ROUNDS = 10
N_PIVOTS = 8
SCALE = 1024
SEED = 3

# Candidate vectors sampled per pivot. Pivot choice affects pruning efficiency, never the clustering result.
CANDIDATES_PER_PIVOT = 32

# Squared distances between integer vectors up to this norm fit in 64 bits.
MAX_LENGTH = 1.5e9

# Pivot distances are stored as float32, so bounds are relaxed by this fraction of the distances to allow for rounding.
PRUNING_TOLERANCE = 1e-6

# Per task: the number of bounds held in memory at once, and the total number of vector components read.
BLOCK_CELLS = 1 << 14
TASK_CELLS = 1 << 25

_PIVOT_INDEX_SCHEMA = "vec_id long, point array<int>, to_pivots array<float>"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long, n_measured int"
_CLUSTER_SCHEMA = (
    "cluster int, centroid array<long>, n_vectors long, cluster_inertia long"
)


def quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Multiply each component by `scale` and round down to an integer."""
    points = np.floor(vectors.astype(float) * scale)
    if (np.linalg.norm(points, axis=1) > MAX_LENGTH).any():
        raise ValueError(
            f"a vector is too long for 64-bit distances at the scale {scale}; choose a smaller scale"
        )
    return points.astype(np.int64)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix of shape (n_points, n_pivots)."""
    return np.sqrt(
        np.column_stack([_squared_distances(points, pivot) for pivot in pivots])
    ).astype(np.float32)


def choose_pivots(candidates: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the first candidate."""
    selected = [0]
    min_distances = _squared_distances(candidates, candidates[0])
    while len(selected) < n_pivots and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _squared_distances(candidates, candidates[selected[-1]])
        )
    return candidates[selected]


class Centroids(NamedTuple):
    """The centroids of one iteration and their distances to the pivots."""

    points: np.ndarray
    to_pivots: np.ndarray

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Return lower bounds on the squared distance from each vector to each centroid, given its pivot distances."""
        bounds = np.zeros((len(to_pivots), len(self.points)))
        for d_point, d_centroid in zip(
            to_pivots.T.astype(float)[:, :, None], self.to_pivots.T.astype(float)
        ):
            np.maximum(
                bounds,
                np.abs(d_point - d_centroid)
                - PRUNING_TOLERANCE * (d_point + d_centroid),
                out=bounds,
            )
        return np.square(bounds)

    def nearest(
        self, points: np.ndarray, to_pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid, squared distance and number of exact distances computed.

        Centroids are checked in lower-bound order until a bound exceeds the best distance. Ties go to the lowest index.
        """
        bounds = self.lower_bounds(to_pivots)
        active = np.arange(len(points))
        clusters, n_measured = np.zeros((2, len(points)), np.int32)
        best = np.full(len(points), np.iinfo(np.int64).max)
        for centroid_idx in np.argsort(bounds, axis=1).T:
            active = active[bounds[active, centroid_idx[active]] <= best[active]]
            if not len(active):
                break
            candidates = centroid_idx[active]
            distances = _squared_distances(points[active], self.points[candidates])
            is_better = (distances < best[active]) | (
                (distances == best[active]) & (candidates < clusters[active])
            )
            best[active[is_better]], clusters[active[is_better]] = (
                distances[is_better],
                candidates[is_better],
            )
            n_measured[active] += 1
        return clusters, best, n_measured

    def search(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Run `nearest` on a batch of pivot index rows, in blocks of bounded size."""
        blocks = split_batch(batch, max(BLOCK_CELLS // len(self.points), 64))
        results = (
            self.nearest(to_matrix(block["point"]), to_matrix(block["to_pivots"]))
            for block in blocks
        )
        return [np.concatenate(column) for column in zip(*results)]


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_embeddings`.

    `assignments` has one row per valid vector: `vec_id`, `cluster`, squared `distance` and `n_measured`, the number of
    centroids that were not pruned. `clusters` has one row per `cluster`: `centroid`, `n_vectors` and
    `cluster_inertia`, the sum of its squared distances. `inertia` is the total across all clusters.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int


def _filter_valid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    # NaN sorts above infinity, and `array_contains` is null rather than false if a component is null.
    all_finite = "array_max(embedding) < float('inf') AND NOT array_contains(embedding, float('-inf'))"
    return vectors.filter(f"array_size(embedding) = {dimension} AND {all_finite}")


def _build_pivot_index(vectors: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    def index_batch(pivots: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        points = quantize(to_matrix(batch["embedding"]), scale)
        columns = {
            "point": points.astype(np.int32),
            "to_pivots": pivot_distances(points, pivots),
        }
        return pa.record_batch(
            {"vec_id": batch["vec_id"]}
            | {name: from_matrix(col) for name, col in columns.items()}
        )

    return stage(
        apply_model(vectors, pivots, index_batch, _PIVOT_INDEX_SCHEMA), "pivot-table"
    )


def _sum_by_cluster(
    model: tuple[np.ndarray, np.ndarray], batches: Batches
) -> Iterator[Totals]:
    centroids = Centroids(*model)
    counts = np.zeros(len(centroids.points), np.int64)
    sums = np.zeros_like(centroids.points)
    for batch in batches:
        clusters = centroids.search(batch)[0]
        order = np.argsort(clusters)
        cluster_ids, starts, sizes = np.unique(
            clusters[order], return_index=True, return_counts=True
        )
        counts[cluster_ids] += sizes
        sums[cluster_ids] += np.add.reduceat(
            to_matrix(batch["point"])[order], starts, dtype=np.int64
        )
    yield counts, sums


def _assign_clusters(
    model: tuple[np.ndarray, np.ndarray], batch: pa.RecordBatch
) -> pa.RecordBatch:
    results = Centroids(*model).search(batch)
    return pa.record_batch(
        [batch["vec_id"], *results], ["vec_id", "cluster", "distance", "n_measured"]
    )


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int = N_CLUSTERS,
    max_iter: int = N_ROUNDS,
    dimension: int = DIMENSION,
    scale: int = SCALE,
    seed: int = SEED,
    n_pivots: int = N_PIVOTS,
) -> ClusteringResult:
    """Run k-means on rows of `vec_id` and `embedding`, with each component multiplied by `scale` and floored.

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each iteration assigns
    every vector to its nearest centroid and updates each non-empty cluster's centroid to its floored mean. After
    convergence or `max_iter` iterations, the vectors are assigned one final time.

    A vector is dropped if it is null, its length is not `dimension`, or it has a null or non-finite component.
    Distance ties go to the lower cluster id, and hash ties to the vector that sorts first. Duplicate rows are kept
    and counted separately. Null ids are kept and sort last during initialization. With fewer vectors than
    `n_clusters`, there are as many clusters as vectors; empty input produces empty output. Other columns are ignored.
    A scaled vector whose norm exceeds `MAX_LENGTH` raises an error.
    """
    if min(n_clusters, dimension, n_pivots) < 1 or max_iter < 0:
        raise ValueError(
            "clusters, dimension and pivots must be positive, and the rounds must not be negative"
        )
    spark = embeddings.sparkSession
    vectors = _filter_valid_vectors(embeddings, dimension)
    sample_hash = sha2(concat(lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sorted_df = vectors.withColumn("draw", sample_hash).orderBy(
        asc_nulls_last("draw"), "embedding"
    )
    sample_df = sorted_df.limit(max(n_clusters, CANDIDATES_PER_PIVOT * n_pivots))
    sample, n_vectors = run_concurrently(spark, sample_df.toArrow, vectors.count)
    if not n_vectors:
        return ClusteringResult(
            create_literal_df(spark, _ASSIGNMENT_SCHEMA),
            create_literal_df(spark, _CLUSTER_SCHEMA),
            0,
        )

    candidates = quantize(to_matrix(sample["embedding"]), scale)
    pivots, centers = choose_pivots(candidates, n_pivots), candidates[:n_clusters]
    n_tasks = choose_task_count(
        spark, n_vectors * dimension, TASK_CELLS // 32, TASK_CELLS
    )
    index = _build_pivot_index(vectors.coalesce(n_tasks), pivots, scale)
    for _ in range(max_iter):
        counts, sums = sum_partitions(
            index.drop("vec_id"),
            (centers, pivot_distances(centers, pivots)),
            _sum_by_cluster,
        )
        new_centers = np.where(
            counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centers
        )
        if np.array_equal(new_centers, centers):
            break
        centers = new_centers

    assigned_df = apply_model(
        index,
        (centers, pivot_distances(centers, pivots)),
        _assign_clusters,
        _ASSIGNMENT_SCHEMA,
    )
    assignments = stage(assigned_df, "centroid-assignments")
    totals = {
        row[0]: row[1:]
        for row in assignments.groupBy("cluster")
        .agg(count("*"), F.sum("distance"))
        .collect()
    }
    rows = [
        (cluster, center, *totals.get(cluster, (0, 0)))
        for cluster, center in enumerate(centers.tolist())
    ]
    return ClusteringResult(
        assignments,
        create_literal_df(spark, _CLUSTER_SCHEMA, rows),
        sum(row[3] for row in rows),
    )
