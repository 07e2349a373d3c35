"""Power iteration clustering (Lin and Cohen, 2010).

Each patient is initialized with a random value, which is iteratively replaced by the affinity-weighted mean of the
other patients' values. Values converge much faster within a community than across communities, so k-means can then
separate the communities.

Unlike Spark ML's implementation, this one also supports affinities that are never materialized as pairs. Two
communities can converge to the same value by chance, so several independent values are updated in the same passes.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import accumulate, pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from wardlab.operators.graph import bidirectional_edges
from wardlab.operators.kmeans import N_CLUSTERS, PointSet, assign_nearest, fit_kmeans
from wardlab.operators.similarity import BLOCK_SIZE, PanelGrid
from wardlab.operators.similarity_products import compute_weighted_sums
from wardlab.operators.similarity_search import with_signatures
from wardlab.plans.parallel import repartition_small_scan, choose_task_count, union_all
from wardlab.plans.resident import (
    CachedPartitions,
    in_place,
    hash_partition_column,
    resident,
    routes,
    lookup_values,
)
from wardlab.plans.storage import Measured, materialize_with_metrics, measure

MAX_ITERATIONS = 100
N_HASHES = 256
VALUES = ("value1", "value2", "value3", "value4")

# Iteration stops once the relative change in the standard deviation's shrinkage factor is within this tolerance.
CONVERGENCE_TOLERANCE = 0.01

# Fixed size of a row containing an id, a total affinity and the values.
VALUE_ROW_BYTES = 32 + 8 * len(VALUES)

# Total signature hashes per partition, and the number of hashes a task processes at a time.
PART_HASHES = 1 << 22
HASHES_PER_CHUNK = 1 << 16

# Number of materialized pairs per task.
PAIRS_PER_TASK = 1 << 20

# Approximate maximum size of the sets in a panel. Each set and its values are replicated once per panel.
PANEL_BYTES = 16 << 20

_SUM_COLUMNS = ("affinity", *VALUES)
_PATIENT_SUMS, _BUCKET_SUMS = (
    ", ".join([f"{key} bigint", *(f"{name} double" for name in _SUM_COLUMNS)])
    for key in ("patient_id", "bucket")
)


def _stored(values: DataFrame) -> tuple[Measured, float]:
    """Materialize, centre and scale the values, and return them with the combined standard deviation used to scale.

    Averaging commutes with this rescaling, so the clusters are unaffected; it only prevents loss of precision.
    Patients are weighted by their total `affinity`, so the deviation decreases steadily instead of oscillating.
    """
    means = {name: expr(f"sum(affinity * {name}) / sum(affinity)") for name in VALUES}
    mean_square = expr(
        f"sum(affinity * ({' + '.join(f'{name} * {name}' for name in VALUES)})) / sum(affinity)"
    )
    df, metrics = materialize_with_metrics(
        values, n=count("*"), mean_square=mean_square, **means
    )
    std = (
        sqrt(
            max(metrics["mean_square"] - sum(metrics[name] ** 2 for name in VALUES), 0)
        )
        if metrics["n"]
        else 0.0
    )
    if std:
        df = df.withColumns(
            {name: (col(name) - metrics[name]) / std for name in VALUES}
        )
    return Measured(df, metrics["n"], metrics["n"] * VALUE_ROW_BYTES), std


def _compute_embedding(
    patients: DataFrame,
    propagate: Callable[[Measured], DataFrame],
    max_iterations: int,
    seed: int,
) -> Measured:
    """Return the converged values (`point`) and total `affinity` of each patient with nonzero affinity.

    `propagate` returns rows with a patient, their `affinity` to some neighbours, and the affinity-weighted sums of
    those neighbours' values.
    """
    initial_values = (
        f"double(xxhash64(patient_id, {seed}L, '{name}')) AS {name}" for name in VALUES
    )
    means = [expr(f"sum({name}) / sum(affinity) AS {name}") for name in VALUES]
    values, _ = _stored(
        patients.selectExpr("patient_id", "1D AS affinity", *initial_values)
    )
    prev_values, shrinkage = values, 0.0
    for _ in range(max_iterations):
        prev_values, prev_shrinkage = values, shrinkage
        values, shrinkage = _stored(
            propagate(values)
            .groupBy("patient_id")
            .agg(expr("sum(affinity) AS affinity"), *means)
        )
        if abs(shrinkage - prev_shrinkage) <= CONVERGENCE_TOLERANCE * shrinkage:
            break

    # Values can oscillate between a hub and its neighbours. Summing the last two iterations cancels this out.
    last_two = prev_values.rows.alias("earlier").join(
        values.rows.alias("last"), "patient_id"
    )
    point_expr = f"array({', '.join(f'earlier.{name} + {shrinkage}D * last.{name}' for name in VALUES)}) AS point"
    return replace(
        values, rows=last_two.selectExpr("patient_id", point_expr, "last.affinity")
    )


def _cluster_embedding(
    embedding: DataFrame,
    n_patients: int,
    k: int,
    seed: int,
    *extra_columns: str | Column,
) -> DataFrame:
    points = PointSet.of(embedding, n_patients)
    return assign_nearest(points.rows, fit_kmeans(points, k, seed=seed)).select(
        "patient_id", "cluster_id", *extra_columns
    )


def cluster_pairs(
    pairs: DataFrame,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Return `patient_id` and `cluster_id` for each patient in a pair (`id1`, `id2`) with positive `similarity`.

    Pairs are deduplicated and treated as undirected edges. They stay partitioned on the executors, and each iteration
    shuffles the values to them; a broadcast would route all values through the driver.
    """
    affinities = measure(
        pairs.filter("similarity > 0 AND id1 <> id2")
        .select(
            bidirectional_edges(col("id1"), col("id2")).alias("patient_id", "other"),
            "similarity",
        )
        .groupBy("patient_id", "other")
        .agg(F.max("similarity").alias("affinity"))
    )
    n_tasks = choose_task_count(
        pairs.sparkSession, affinities.n_rows, PAIRS_PER_TASK // 64, PAIRS_PER_TASK
    )

    def propagate(values: Measured) -> DataFrame:
        neighbor_values = values.rows.select(
            col("patient_id").alias("other"), *VALUES
        ).repartition(n_tasks, "other")
        joined = edges.join(neighbor_values.hint("merge"), "other")
        return joined.selectExpr(
            "patient_id",
            "affinity",
            *(f"affinity * {name} AS {name}" for name in VALUES),
        )

    with in_place(
        affinities.rows.repartition(n_tasks, "other").sortWithinPartitions("other")
    ) as edges:
        embedding = _compute_embedding(
            edges.selectExpr("other AS patient_id").distinct(),
            propagate,
            max_iterations,
            seed,
        )
    return _cluster_embedding(embedding.rows, embedding.n_rows, k, seed)


def cluster_neighbors(neighbors: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Run `cluster_pairs` on nearest-neighbour lists, linking two patients if either lists the other."""
    return cluster_pairs(
        neighbors.selectExpr("patient_id AS id1", "neighbor_id AS id2", "similarity"), k
    )


def _build_sums_table(
    key: str, keys: pa.Array | np.ndarray, sums: np.ndarray
) -> pa.Table:
    """Build a table of the keys and their `sums`, keeping only rows with positive affinity."""
    return pa.table([keys, *sums.T], names=[key, *_SUM_COLUMNS]).filter(sums[:, 0] > 0)


def _with_unit_affinity(values: Measured) -> DataFrame:
    return values.rows.select("patient_id", lit(1.0).alias("affinity"), *VALUES)


def pull_over_tiles(
    panels: CachedPartitions, grid: PanelGrid, values: Measured
) -> DataFrame:
    """Sum other patients' similarity-weighted values per partition and patient, without shuffling the sets."""

    def multiply_partition(members: pa.Table, visitors: pa.Table) -> pa.Table:
        ids = np.unique(members["patient_id"].to_numpy())
        inputs = lookup_values(pa.array(ids), visitors, "patient_id", _SUM_COLUMNS).T
        sums = np.zeros_like(inputs)
        for sides in grid.meetings(members):
            rows = [
                np.searchsorted(ids, side["patient_id"].to_numpy()) for side in sides
            ]
            copies = [side["copies"].to_numpy()[:, None] for side in sides]
            partial_sums = compute_weighted_sums(
                sides,
                [n * inputs[idx] for n, idx in zip(copies, rows)],
                grid.block_size,
            )
            for idx, side_sums in zip(rows, partial_sums):
                sums[idx] += side_sums
            if len(sides) == 1:
                sums[rows[0]] += (copies[0] - 1) * inputs[rows[0]]
        return _build_sums_table("patient_id", ids, sums)

    return panels.meet(
        grid.deal(_with_unit_affinity(values)).drop("panel", "low", "high"),
        multiply_partition,
        _PATIENT_SUMS,
    )


def cluster_sets(
    sets: Measured,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster `patient_sets` like `cluster_pairs` on all-pairs Jaccard similarity, without materializing the pairs.

    Patients with identical sets have the same values in every iteration, so sets are deduplicated and keyed by their
    lowest patient id. The sets are partitioned once, into pairs of panels. Each iteration shuffles the values to those
    partitions, where the similarity matrix is computed in chunks and multiplied by the values.
    """
    by_set = sets.rows.filter("size(concepts) > 0").groupBy("concepts")
    distinct_sets = measure(
        by_set.agg(F.min("patient_id").alias("patient_id"), count("*").alias("copies"))
    )
    grid = PanelGrid.of(
        distinct_sets,
        block_size,
        ceil(PANEL_BYTES * distinct_sets.n_rows / max(distinct_sets.n_bytes, 1)),
    )
    with resident(grid.deal(distinct_sets.rows), grid.n_parts) as panels:
        embedding = _compute_embedding(
            distinct_sets.rows,
            partial(pull_over_tiles, panels, grid),
            max_iterations,
            seed,
        )
    embedded_sets = distinct_sets.rows.join(
        embedding.lookup("patient_id", "point"), "patient_id"
    )
    points = sets.rows.join(
        embedded_sets.select("concepts", "point"), "concepts"
    ).select("patient_id", "point")
    return _cluster_embedding(points, sets.n_rows, k, seed)


def _encode_signatures(
    members: pa.Table,
) -> tuple[pa.Array, list[tuple[slice, np.ndarray]]]:
    """Dictionary-encode a partition's signatures into distinct buckets and (row slice, bucket codes) chunks."""
    n_hashes = len(members["signature"][0])
    chunks = [
        batch["signature"]
        for batch in members.to_batches(max(HASHES_PER_CHUNK // n_hashes, 1))
        if batch.num_rows
    ]
    encoded = pc.dictionary_encode(
        pa.chunked_array([chunk.flatten() for chunk in chunks])
    ).chunks
    codes = [chunk.indices.to_numpy().reshape(-1, n_hashes) for chunk in encoded]
    bounds = pairwise(accumulate(map(len, codes), initial=0))
    return encoded[-1].dictionary, [
        (slice(*rows), chunk_codes) for rows, chunk_codes in zip(bounds, codes)
    ]


def _sum_by_bucket(members: pa.Table, visitors: pa.Table) -> pa.Table:
    buckets, chunks = _encode_signatures(members)
    inputs = lookup_values(members["patient_id"], visitors, "patient_id", _SUM_COLUMNS)
    sums = np.zeros((len(inputs), len(buckets)))
    for rows, codes in chunks:
        for total, column in zip(sums, inputs):
            np.add.at(total, codes.ravel(), np.repeat(column[rows], codes.shape[1]))
    return _build_sums_table("bucket", buckets, sums.T)


def _sum_over_bucket_neighbors(members: pa.Table, visitors: pa.Table) -> pa.Table:
    buckets, chunks = _encode_signatures(members)
    totals = lookup_values(buckets, visitors, "bucket", _SUM_COLUMNS)
    inputs = lookup_values(members["patient_id"], visitors, "patient_id", _SUM_COLUMNS)
    is_shared = totals[0] > 0
    means = []
    for rows, codes in chunks:
        sums = np.column_stack([column[codes].sum(axis=1) for column in totals])
        means.append(
            (sums - (is_shared[codes].sum(axis=1) * inputs[:, rows]).T) / codes.shape[1]
        )
    return _build_sums_table("patient_id", members["patient_id"], np.vstack(means))


def pull_over_buckets(
    signatures: CachedPartitions,
    send: Callable[[DataFrame], DataFrame],
    values: Measured,
) -> DataFrame:
    """For each patient, sum the values of other patients in the same bucket and average over all hashes.

    The signatures are not shuffled. Each partition pre-aggregates its patients' values by bucket, and `send` routes
    the totals of shared buckets back to the partitions that contain them.
    """
    inputs = _with_unit_affinity(values).select(
        "*", hash_partition_column("patient_id", signatures.n_parts)
    )
    partial_sums = signatures.meet(inputs, _sum_by_bucket, _BUCKET_SUMS)
    totals = partial_sums.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return signatures.meet(
        union_all([inputs, send(totals)]), _sum_over_bucket_neighbors, _PATIENT_SUMS
    )


def cluster_sets_approx(
    sets: Measured,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
    n_hashes: int = N_HASHES,
) -> DataFrame:
    """Approximate `cluster_sets` in linear time, and estimate each patient's `total_similarity` to all others.

    The similarity of two patients equals their MinHash collision probability. A similarity-weighted sum over all other
    patients is therefore estimated by the sum over those in the same bucket, averaged over `n_hashes` hashes.
    """
    n_partitions = choose_task_count(
        sets.rows.sparkSession, sets.n_rows * n_hashes, PART_HASHES // 16, PART_HASHES
    )
    hashed = with_signatures(
        repartition_small_scan(sets.rows, "patient_id"), n_hashes, seed
    )
    with resident(
        hashed.select(
            "patient_id", "signature", hash_partition_column("patient_id", n_partitions)
        ),
        n_partitions,
    ) as signatures:
        bucket_counts = (
            signatures.rows.select("part", explode("signature").alias("bucket"))
            .groupBy("bucket", "part")
            .count()
        )
        shared_buckets = bucket_counts.withColumn(
            "count", F.sum("count").over(Window.partitionBy("bucket"))
        ).filter("count > 1")
        with routes(shared_buckets, "bucket") as send:
            embedding = _compute_embedding(
                signatures.rows,
                partial(pull_over_buckets, signatures, send),
                max_iterations,
                seed,
            )
    return _cluster_embedding(
        embedding.rows,
        embedding.n_rows,
        k,
        seed,
        col("affinity").alias("total_similarity"),
    )


def include_unclustered_patients(patients: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return every patient with their `cluster_id`, which is null if they have no similar patients."""
    return patients.select("patient_id").join(clusters, "patient_id", "left")
