"""Tests for PCA and clustering, compared with dense single-machine reference implementations."""

from collections import Counter
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, col, lit, xxhash64

from tests import brute_force
from tests.comparison import (
    assert_rows_equal,
    collect_sorted_rows,
    shuffled_columns,
    sql_rows,
)
from wardlab.functions.batches import to_matrix
from wardlab.operators import clustering, covariance, kmeans, mixture, pca, scaling
from wardlab.operators.features import as_ml_vectors
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import materialize
from wardlab.queries import clustering as queries
from wardlab.queries import features_sql, phenotyping_sql
from wardlab.queries.features import all_features

FEATURES_SCHEMA = (
    "patient_id string, domain string, feature string, feature_value double"
)


def make_point_set(spark, points):
    df = create_literal_df(
        spark,
        "patient_id string, point array<double>",
        ((f"{i:04}", list(p)) for i, p in enumerate(points)),
    )
    return kmeans.PointSet.of(df, len(points))


def collect_column(df, name):
    return np.array([row[df.columns.index(name)] for row in collect_sorted_rows(df)])


def collect_components(loadings_df):
    rows = collect_sorted_rows(loadings_df)
    n_components = rows[-1][0] + 1
    values = np.array([row[3:] for row in rows]).reshape(n_components, -1, 2)
    return values[:, 0, 1], values[:, :, 0].T


def assert_equal_up_to_signs(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


@pytest.fixture(scope="module")
def scaled(medium_dir):
    return brute_force.standardize(
        brute_force.build_feature_matrix(
            sql_rows(features_sql.ALL_FEATURES, medium_dir)
        )[2]
    )


@pytest.fixture(scope="module")
def points(spark, medium_dir):
    return collect_column(queries.pca_projection(spark, medium_dir), "point")


def test_components_match_reference(spark, medium_dir, scaled):
    variances, components = collect_components(
        queries.pca_components(spark, medium_dir)
    )
    expected_variances, expected_components = brute_force.principal_components(scaled)
    np.testing.assert_allclose(variances, expected_variances, atol=1e-9)
    assert_equal_up_to_signs(components, expected_components)


def test_approximate_components_capture_nearly_all_variance(spark, medium_dir, scaled):
    variances, components = collect_components(
        queries.pca_components_approx(spark, medium_dir)
    )
    np.testing.assert_allclose(components.T @ components, np.eye(10), atol=1e-9)
    np.testing.assert_allclose(
        variances, (scaled @ components).var(axis=0, ddof=1), atol=1e-9
    )
    assert (np.diff(variances) <= 0).all()
    assert (
        0.98 <= variances.sum() / brute_force.principal_components(scaled)[0].sum() <= 1
    )


def test_standardize_matches_spark_ml_standard_scaler(spark, awkward_dir):
    space = scaling.build_feature_space(all_features(spark, awkward_dir))
    vectors_df = as_ml_vectors(space.vectors.rows)
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled").fit(
        vectors_df
    )
    expected = collect_column(
        scaler.transform(vectors_df).select(
            "patient_id", vector_to_array("scaled").alias("x")
        ),
        "x",
    )
    np.testing.assert_allclose(
        collect_column(scaling.standardize(space), "scaled_vector"),
        expected,
        atol=1e-12,
    )


def test_projection_matches_reference(points, scaled):
    assert_equal_up_to_signs(
        points, scaled @ brute_force.principal_components(scaled)[1]
    )


@pytest.mark.parametrize(
    "fit", [pca.fit_projection, partial(pca.fit_projection_approx, min_gain=0.01)]
)
def test_component_count_is_capped_at_feature_count(spark, as_if_large, fit):
    rows = [(patient_id, "lab", "constant", 0.1) for patient_id in "abc"] + [
        ("a", "dx", "x", 1.0),
        ("b", "med", "x", 1e9),
    ]
    space = scaling.build_feature_space(create_literal_df(spark, FEATURES_SCHEMA, rows))
    variances, components = collect_components(fit(space).loadings())
    np.testing.assert_allclose(variances, [1.5, 0.5, 0], atol=1e-12)
    np.testing.assert_allclose(components.T @ components, np.eye(3), atol=1e-12)


def make_feature_space(spark, patient_ids, feature_ids, values):
    id_columns = {"patient_id": patient_ids, "feature": feature_ids}
    columns = {
        name: pc.utf8_lpad(pa.array(ids).cast(pa.string()), 7, "0")
        for name, ids in id_columns.items()
    }
    table = pa.table(
        columns | {"domain": pa.repeat("lab", len(values)), "feature_value": values}
    )
    return scaling.build_feature_space(materialize(spark.createDataFrame(table)))


def collect_projection_arrays(projection):
    table = (
        projection.table.rows.select("feature_index", "loadings")
        .toArrow()
        .sort_by("feature_index")
    )
    return np.array(projection.table.rows.first().variances), to_matrix(
        table["loadings"]
    )


def test_pca_handles_5000_features_with_close_eigenvalues_and_large_offset(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(400, 5_000)) * (rng.random((400, 5_000)) < 0.05)
    matrix[:, 0] = 1e7 + rng.normal(size=400)
    variances, components = collect_projection_arrays(
        pca.fit_projection(
            make_feature_space(spark, *matrix.nonzero(), matrix[matrix != 0])
        )
    )
    _, singular_values, directions = np.linalg.svd(
        brute_force.standardize(matrix), full_matrices=False
    )
    assert singular_values[10] > 0.95 * singular_values[0]
    np.testing.assert_allclose(variances, singular_values[:10] ** 2 / 399, atol=1e-8)
    assert_equal_up_to_signs(components, directions[:10].T)


def test_grid_partitioned_covariance_multiply_does_not_shuffle_intermediate_products(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(covariance, "PART_STRIPES", 2)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 700)) * (rng.random((60, 700)) < 0.3)
    directions = rng.normal(size=(3, 256, 2))
    space = make_feature_space(spark, *matrix.nonzero(), matrix[matrix != 0])
    blocks_df = covariance.feature_blocks(
        space, lambda stripe, block: np.hstack([block, directions[stripe]])
    )
    with covariance.resident_covariance(space) as covariance_operator:
        result_df = covariance_operator.with_images(materialize(blocks_df))
        assert covariance_operator.side == 2 and shuffled_columns(result_df) == {
            "stripe",
            "cells",
            "part",
        }
        actual = np.vstack(
            [
                block
                for _, block in covariance.read_blocks(
                    result_df.toArrow().sort_by("stripe")
                )
            ]
        )[:700]
    shifts = actual[:, covariance.SHIFT]
    input_vectors = actual[:, -4:-2]
    products = actual[:, -2:]
    expected = np.cov(brute_force.standardize(matrix).T) @ input_vectors
    np.testing.assert_allclose(
        products - np.outer(shifts, shifts @ input_vectors), expected, atol=1e-10
    )


@pytest.mark.parametrize("n_features", [4, 40])
def test_block_size_increases_when_residuals_stall(spark, monkeypatch, n_features):
    for name, value in {
        "START_CELLS": 1,
        "OVERSAMPLING": 1,
        "PATIENCE": 1,
        "PROGRESS": 1e-9,
    }.items():
        monkeypatch.setattr(pca, name, value)
    new_vector_counts = []
    original_remixed = pca._remixed
    monkeypatch.setattr(
        pca,
        "_remixed",
        lambda *args: new_vector_counts.append(args[2]) or original_remixed(*args),
    )
    matrix = np.random.default_rng(0).normal(size=(50, n_features))
    variances, components = collect_projection_arrays(
        pca.fit_projection(
            make_feature_space(spark, *matrix.nonzero(), matrix.ravel()), k=1
        )
    )
    expected_variances, expected_components = brute_force.principal_components(
        brute_force.standardize(matrix), k=1
    )
    assert any(new_vector_counts) and variances == pytest.approx(
        expected_variances, abs=1e-9
    )
    assert_equal_up_to_signs(components, expected_components)


def test_exact_pca_when_dense_covariance_would_take_40_gb(spark):
    """Each feature belongs to one patient, so a small matrix over groups of equivalent patients gives the components."""
    sizes = np.r_[np.arange(10, 20) * 10, 2]
    counts = np.r_[np.ones(10, int), 35_000]
    patient_ids = np.repeat(np.arange(counts.sum()), np.repeat(sizes, counts))
    space = make_feature_space(
        spark, patient_ids, np.arange(len(patient_ids)), np.ones(len(patient_ids))
    )
    variances, components = collect_projection_arrays(pca.fit_projection(space))
    norms = np.sqrt(sizes * counts)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (np.diag(sizes * counts.sum()) - np.outer(norms, norms)) / (counts.sum() - 1)
    )
    np.testing.assert_allclose(variances, eigenvalues[:0:-1], atol=1e-9)
    assert_equal_up_to_signs(
        components,
        np.repeat(eigenvectors[:, :0:-1] / norms[:, None], sizes * counts, axis=0),
    )
    assert (components.max(axis=0) > -components.min(axis=0)).all()


def test_approximate_pca_scales_to_over_a_million_features(spark):
    """Each feature belongs to one patient, so the small patient Gram matrix is known and has the same eigenvalues."""
    sizes = np.r_[np.arange(20, 30) * 1_000, np.full(400, 2_000)]
    patient_ids = np.repeat(np.arange(len(sizes)), sizes)
    space = make_feature_space(
        spark, patient_ids, np.arange(len(patient_ids)), np.ones(len(patient_ids))
    )
    variances, components = collect_projection_arrays(
        pca.fit_projection_approx(space, min_gain=0.02, k=3)
    )
    centering_matrix = np.eye(len(sizes)) - 1 / len(sizes)
    exact_variances = (
        np.linalg.eigvalsh(centering_matrix * sizes @ centering_matrix)[-3:]
        * len(sizes)
        / (len(sizes) - 1)
    )
    assert (
        len(components) > 1_000_000
        and 0.95 <= variances.sum() / exact_variances.sum() <= 1 + 1e-9
    )
    np.testing.assert_allclose(components.T @ components, np.eye(3), atol=1e-9)


def test_single_patient_standardizes_to_zero_and_has_no_projection(spark):
    features_df = create_literal_df(spark, FEATURES_SCHEMA, [("a", "dx", "x", 3.0)])
    assert_rows_equal(
        scaling.standardize(scaling.build_feature_space(features_df)),
        [("a", [3.0], [0.0])],
    )
    assert_rows_equal(pca.reduce_features(features_df), [])


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_new_patients_are_projected_with_model_fitted_on_earlier_patients(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train_ids = {
        row[0]
        for row in sql_rows(phenotyping_sql.ALL_PATIENTS, data_dir)
        if row[4] and row[4] < datetime(2023, 1, 1)
    }
    features = sql_rows(features_sql.ALL_FEATURES, data_dir)
    _, feature_names, train_matrix = brute_force.build_feature_matrix(
        [row for row in features if row[0] in train_ids]
    )
    new_ids, _, new_matrix = brute_force.build_feature_matrix(
        [row for row in features if row[0] not in train_ids], feature_names
    )
    _, components = brute_force.principal_components(
        brute_force.standardize(train_matrix)
    )
    expected = brute_force.standardize(new_matrix, train_matrix) @ components
    projected_df = queries.project_new_patients(spark, data_dir)
    assert_rows_equal(
        projected_df.select("patient_id", "point_norm"),
        zip(new_ids, np.linalg.norm(expected, axis=1)),
        tolerance=1e-8,
    )
    if tables == "medium_dir":
        assert_equal_up_to_signs(collect_column(projected_df, "point"), expected)


def test_kmeans_assigns_nearest_center_and_is_deterministic(spark, medium_dir, points):
    clusters_df = queries.kmeans_clusters(spark, medium_dir)
    centers = collect_column(
        clusters_df.select("cluster_id", "center").distinct(), "center"
    )
    assignments = collect_column(clusters_df, "cluster_id")
    distances = collect_column(clusters_df, "sq_distance")
    assert (
        len(centers) == 3
        and (assignments == brute_force.nearest_center(points, centers)).all()
    )
    np.testing.assert_allclose(
        distances, np.square(points - centers[assignments]).sum(axis=1)
    )
    assert distances.sum() < 0.9 * np.square(points).sum()
    assert_rows_equal(
        queries.kmeans_clusters(spark, medium_dir), collect_sorted_rows(clusters_df)
    )


def test_kmeans_centers_are_independent_of_parallelism(spark, with_cores):
    coordinates = array(*(xxhash64("id", lit(axis)) / 2.0**63 for axis in range(4)))
    points_df = spark.range(120_000).select(
        col("id").alias("patient_id"), coordinates.alias("point")
    )
    centers = []
    for n_cores in (1, 16):
        with_cores(n_cores)
        centers.append(
            kmeans.fit_kmeans(
                kmeans.PointSet.of(points_df.repartition(n_cores), 120_000),
                max_iterations=3,
            )
        )
    np.testing.assert_allclose(*centers, rtol=1e-9)


def test_gmm_fits_better_than_single_gaussian(spark, medium_dir, points):
    clusters_df = queries.gmm_clusters(spark, medium_dir)
    memberships = collect_column(clusters_df, "memberships")
    assignments = collect_column(clusters_df, "cluster_id")
    np.testing.assert_allclose(memberships.sum(axis=1), 1)
    assert (assignments == memberships.argmax(axis=1)).all() and len(
        set(assignments)
    ) >= 2
    baseline_log_likelihood = brute_force.mixture_log_likelihood(
        points, np.ones((len(points), 1))
    )
    assert (
        brute_force.mixture_log_likelihood(points, memberships)
        > baseline_log_likelihood
    )


def test_gmm_recovers_separated_blobs_including_zero_variance_blob(spark):
    rng = np.random.default_rng(3)
    blobs = make_point_set(
        spark,
        np.vstack(
            [
                np.zeros((100, 2)),
                rng.normal((30, 0), 1, (100, 2)),
                rng.normal((0, 30), 2, (100, 2)),
            ]
        ),
    )
    assignments = collect_column(
        mixture.assign_memberships(blobs.rows, mixture.fit_mixture(blobs)), "cluster_id"
    )
    assert sorted(tuple(set(blob)) for blob in assignments.reshape(3, 100)) == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("positions", [[[1.0, 2.0]] * 5, [[0.0], [1.0]]])
def test_all_methods_handle_fewer_distinct_points_than_clusters(spark, positions):
    assignments = collect_sorted_rows(
        clustering.cluster_by_all_methods(make_point_set(spark, positions))
    )
    assert len(assignments) == 3 * len(positions) and {
        row[2] for row in assignments
    } <= {0, 1, 2}


def test_streaming_kmeans_step_matches_reference(spark, medium_dir, points):
    step_df = queries.streaming_kmeans_step(spark, medium_dir)
    centers, weights = brute_force.streaming_kmeans_update(
        collect_column(step_df, "start_center"), np.full(3, 0.5), points
    )
    sizes = np.bincount(brute_force.nearest_center(points, centers), minlength=3)
    assert_rows_equal(
        step_df.drop("start_center"),
        zip(range(3), centers.tolist(), weights, sizes),
        tolerance=1e-8,
    )


@pytest.mark.parametrize("time_unit, kept", [("points", 1.0), ("batches", 2.0)])
def test_streaming_kmeans_decays_previous_weights(spark, time_unit, kept):
    updated = kmeans.StreamingCenters.at([[0.0], [10.0]], 4.0).update(
        make_point_set(spark, [[1.0], [5.0]]).rows, 0.5, time_unit
    )
    np.testing.assert_allclose(updated.weights, [kept + 2, kept])
    np.testing.assert_allclose(updated.centers, [[6 / (kept + 2)], [10]])


def test_streaming_kmeans_replaces_dying_cluster_by_splitting_largest(spark):
    updated = kmeans.StreamingCenters(
        np.array([[2.0], [99.0]]), np.array([9.0, 1e-9])
    ).update(make_point_set(spark, [[2.0]]).rows)
    np.testing.assert_allclose(updated.weights, [5, 5])
    np.testing.assert_allclose(updated.centers, [[2], [2]])
    assert updated.centers[0] != updated.centers[1]


def test_purity_counts_most_frequent_label_per_cluster(spark):
    rows = [("some", 0, 1, 5), ("some", 0, 2, 1), ("some", 1, 1, 2), ("some", 1, 3, 2)]
    contingency_df = create_literal_df(
        spark, "method string, cluster_id int, label int, n_patients bigint", rows
    )
    assert_rows_equal(
        clustering.purity(contingency_df, ["some", "none"]),
        [("some", 10, 2, 0.7), ("none", 0, 0, None)],
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_each_method_assigns_all_patients_with_filtered_features(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    patients_with_features = {
        row[0] for row in sql_rows(features_sql.FILTERED_FEATURES, data_dir)
    }
    totals = Counter(
        label
        for patient, label in sql_rows(phenotyping_sql.PHENOTYPE_LABELS, data_dir)
        if patient in patients_with_features
    )
    rows = collect_sorted_rows(queries.cluster_phenotype_table(spark, data_dir))
    assert len(rows) == 27
    assert all(
        total == totals[label] and fraction == n / total
        for _, _, label, n, total, fraction in rows
    )
