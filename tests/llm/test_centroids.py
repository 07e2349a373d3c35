"""Test integer k-means with pivot-based pruning against a brute-force Lloyd's algorithm using Python integers."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_rows_equal_unordered,
    make_documents_df,
    read_table_rows,
)
from wardlab.llm import queries
from wardlab.llm.centroids import (
    Centroids,
    choose_pivots,
    cluster_embeddings,
    pivot_distances,
)


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, cluster string, point string, draw string"
    return make_documents_df(
        spark, [(*row, "clashing", "column", "names") for row in rows], schema
    )


def reference_clustering(rows, k=8, n_rounds=10, dimension=64):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimension
        and all(x is not None and isfinite(x) for x in vector)
    ]
    valid_rows.sort(
        key=lambda row: (
            row[0] is None,
            sha256(f"3:{row[0]}".encode()).hexdigest(),
            row[1],
        )
    )
    points = [[floor(1024 * x) for x in vector] for _, vector in valid_rows]
    centroids = points[:k]

    def find_nearest(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(n_rounds):
        labels = [find_nearest(point)[1] for point in points]
        for i in set(labels):
            members = [point for point, label in zip(points, labels) if label == i]
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    assignments = [
        (vec_id, *find_nearest(point)[::-1])
        for (vec_id, _), point in zip(valid_rows, points)
    ]
    cluster_dists = [
        [row[2] for row in assignments if row[1] == i] for i in range(len(centroids))
    ]
    return assignments, [
        (i, centroids[i], len(dists), sum(dists))
        for i, dists in enumerate(cluster_dists)
    ]


def assert_matches_reference(spark, rows, k, n_rounds, dimension, **kwargs):
    result = cluster_embeddings(
        make_embeddings_df(spark, rows), k, n_rounds, dimension, **kwargs
    )
    assignments, clusters = reference_clustering(rows, k, n_rounds, dimension)
    assert_rows_equal_unordered(result.assignments.drop("n_measured"), assignments)
    assert_rows_equal_unordered(result.clusters, clusters)
    assert result.inertia == sum(row[2] for row in assignments)
    return result


@pytest.mark.parametrize(
    "dimension, step, offset", [(1, 1, 0), (2, 1, 0), (3, 10**7 + 1, 0), (2, 1, 10**9)]
)
def test_lower_bounds_never_prune_nearest_or_tied_centroid(dimension, step, offset):
    rng = np.random.default_rng(0)
    points, centres = (
        rng.integers(-4, 5, (n, dimension)) * step + offset for n in (3000, 20)
    )
    pivots = choose_pivots(np.vstack([np.zeros(dimension, int), points[:50]]), 4)
    centroids = Centroids(centres, pivot_distances(centres, pivots))
    pivot_dists = pivot_distances(points, pivots)
    distances = np.square(points[:, None] - centres).sum(axis=2)
    labels, min_distances, _ = centroids.nearest(points, pivot_dists)
    assert (centroids.lower_bounds(pivot_dists) <= distances).all()
    assert (labels == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


@pytest.mark.parametrize("n_pivots, most_measured", [(1, 10), (8, 3)])
def test_pivots_prune_distances_without_changing_results(
    spark, as_if_large, monkeypatch, n_pivots, most_measured
):
    monkeypatch.setattr("wardlab.llm.centroids.TASK_CELLS", 1024)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 6))[rng.integers(20, size=900)] + rng.normal(
        0, 0.05, (900, 6)
    )
    result = assert_matches_reference(
        spark, list(enumerate(vectors.tolist())), 20, 4, 6, n_pivots=n_pivots
    )
    assert result.assignments.groupBy().avg("n_measured").first()[0] <= most_measured


@pytest.mark.parametrize("k, n_rounds", [(3, 10), (3, 0), (40, 2)])
def test_handles_invalid_vectors_ties_and_duplicates(spark, k, n_rounds):
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 50_000,
        [None, 1.0],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    lattice = [[float(x), float(y)] for x in (-1, 0, 1) for y in (-1, 0, 1)]
    rows = [
        *enumerate(invalid + lattice + [[-0.0001, 0.0001]] * 6),
        (None, [2.0, 0.0]),
        (None, [1.0, 0.5]),
    ]
    rows += [
        (-7, [0.5, 0.5]),
        (-7, [0.5, 0.5]),
        (-7, [-0.5, 0.5]),
        (2**62, [1e6, -3.0]),
    ]
    assert_matches_reference(spark, rows, k, n_rounds, 2)


def test_identical_initial_centroids_leave_later_clusters_empty(spark):
    result = assert_matches_reference(
        spark, [(vec_id, [0.25, -0.25]) for vec_id in range(30)], 4, 10, 2
    )
    assert sorted(row.n_vectors for row in result.clusters.collect()) == [0, 0, 0, 30]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [nan, 0.0])]], ids=["no rows", "no complete vector"]
)
def test_handles_input_without_valid_vectors(spark, rows):
    assert_matches_reference(spark, rows, 8, 10, 2)


def test_raises_if_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="too long"):
        cluster_embeddings(make_embeddings_df(spark, [(1, [1e30, 0.0])]), dimension=2)


def test_the_report_on_stored_embeddings(spark, medium_dir):
    assignments, clusters = reference_clustering(
        read_table_rows(medium_dir, "embeddings", ("vec_id", "embedding"))
    )
    digests = [
        sha256(",".join(map(str, row[1])).encode()).hexdigest() for row in clusters
    ]
    inertia = sum(row[2] for row in assignments)
    expected = [
        (*row, clusters[row[1]][3], inertia, digests[row[1]]) for row in assignments
    ]
    report_df = queries.centroid_clustering(spark, medium_dir)
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_rows_equal_unordered(report_df, expected)
