"""Tests for the Spark ML stages: parity with dense linear algebra and save/load round trips."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array

from tests import brute_force
from tests.comparison import (
    assert_rows_equal,
    collect_sorted_rows,
    shuffled_columns,
    sql_rows,
)
from tests.test_clustering import (
    FEATURES_SCHEMA,
    assert_equal_up_to_signs,
    collect_column,
)
from wardlab.ml.stages import FeatureScalerModel, PrincipalComponents, cohort_pipeline
from wardlab.plans.parallel import create_literal_df
from wardlab.queries import features_sql
from wardlab.queries.clustering import pipeline_model_clusters


def make_long_features_df(spark, matrix, *extra_rows):
    rows = [
        (f"{i:03}", "lab", f"test {j}", value)
        for (i, j), value in np.ndenumerate(matrix)
        if value
    ]
    return create_literal_df(spark, FEATURES_SCHEMA, [*rows, *extra_rows])


def test_reloaded_pipeline_gives_same_projections_and_clusters_for_new_patients(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    x_train, x_new = (
        rng.normal(3, 2, (n, 6)) * (rng.random((n, 6)) < 0.8) for n in (40, 9)
    )
    x_train[:, 0], x_train[:, 1] = 0.1, 1e7 + rng.normal(size=40)
    x_new[:, 1] = 1e7
    model = cohort_pipeline(n_components=4, n_clusters=2).fit(
        make_long_features_df(spark, x_train)
    )
    model.save(f"{tmp_path}/model")
    reloaded = PipelineModel.load(f"{tmp_path}/model")
    new_df = make_long_features_df(spark, x_new, ("000", "dx", "novel", 1.0))
    original_df, reloaded_df = (
        m.transform(new_df).withColumn("point", vector_to_array("point"))
        for m in (model, reloaded)
    )
    assert_rows_equal(reloaded_df, collect_sorted_rows(original_df), tolerance=1e-7)
    assert [stage.uid for stage in reloaded.stages] == [
        stage.uid for stage in model.stages
    ]

    variances, components = brute_force.principal_components(
        brute_force.standardize(x_train[:, 1:]), k=4
    )
    _, n_unknown, points, clusters = map(
        np.array, zip(*collect_sorted_rows(reloaded_df))
    )
    assert (
        reloaded.stages[1].variances == pytest.approx(variances)
        and n_unknown.tolist() == [1] + [0] * 8
    )
    assert_equal_up_to_signs(
        points, brute_force.standardize(x_new[:, 1:], x_train[:, 1:]) @ components
    )
    assert (
        clusters
        == brute_force.nearest_center(
            points, np.array(reloaded.stages[2].clusterCenters())
        )
    ).all()
    with pytest.raises(AssertionError, match="class name"):
        FeatureScalerModel.load(str(next(tmp_path.glob("model/stages/1_*"))))


def test_unfitted_pipeline_round_trip_preserves_params(spark, tmp_path):
    Pipeline(stages=[PrincipalComponents(k=7, outputCol="place")]).save(
        f"{tmp_path}/pipeline"
    )
    (stage,) = Pipeline.load(f"{tmp_path}/pipeline").getStages()
    assert (stage.getOrDefault("k"), stage.getOutputCol()) == (7, "place")
    assert stage.copy({stage.k: 2}).getOrDefault("k") == 2


def test_fit_requires_at_least_two_patients(spark):
    with pytest.raises(ValueError, match="two patients"):
        cohort_pipeline().fit(make_long_features_df(spark, np.ones((1, 3))))


def test_saved_pipeline_matches_reference_pca_projection(spark, medium_dir, tmp_path):
    scaled = brute_force.standardize(
        brute_force.build_feature_matrix(
            sql_rows(features_sql.ALL_FEATURES, medium_dir)
        )[2]
    )
    assigned_df = pipeline_model_clusters(spark, medium_dir, str(tmp_path))
    assert_equal_up_to_signs(
        collect_column(assigned_df, "point"),
        scaled @ brute_force.principal_components(scaled)[1],
    )
    assert (
        set(collect_column(assigned_df, "cluster_id")) == {0, 1, 2}
        and len(list(tmp_path.glob("pipeline-*/stages/*"))) == 3
    )


def test_reading_projections_does_not_reshuffle_vectors(spark):
    features_df = make_long_features_df(spark, np.random.default_rng(0).random((8, 3)))
    pca_model = Pipeline(stages=cohort_pipeline(n_components=2).getStages()[:2]).fit(
        features_df
    )
    assert shuffled_columns(pca_model.transform(features_df)) == set()
