"""PCA and clustering queries for clinic patients."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlab.functions.vectors import literal_points, norm
from wardlab.ml.stages import cohort_pipeline
from wardlab.operators import clustering, features, kmeans, mixture, pca
from wardlab.operators.scaling import FeatureSpace, build_feature_space
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import materialize, measure, resolve_output_folder
from wardlab.queries.features import all_features, read_candidates
from wardlab.sources.clinic import ClinicExtract

NEW_PATIENTS_FROM = datetime(2023, 1, 1, tzinfo=UTC)

# Approximate PCA stops once an iteration improves explained variance by less than this fraction.
APPROXIMATE_MIN_GAIN = 0.003


def _load_feature_space(spark: SparkSession, data_dir: str) -> FeatureSpace:
    return build_feature_space(materialize(all_features(spark, data_dir)))


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the top ten principal components of the standardized features."""
    return pca.fit_projection(_load_feature_space(spark, data_dir)).loadings()


def pca_components_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top ten principal components in a few passes, without computing a covariance matrix."""
    return pca.fit_projection_approx(
        _load_feature_space(spark, data_dir), APPROXIMATE_MIN_GAIN
    ).loadings()


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each patient onto the top ten principal components."""
    return pca.reduce_features(materialize(all_features(spark, data_dir))).withColumn(
        "point_norm", norm("point")
    )


def project_new_patients(
    spark: SparkSession,
    data_dir: str,
    new_from: datetime = NEW_PATIENTS_FROM,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit PCA on patients seen before `new_from`, save it as `projection`, and project the remaining patients."""
    records = ClinicExtract.from_parquet(spark, data_dir).records()
    features_df = materialize(
        features.build_features(records, F.min("event_time").alias("first_time"))
    )
    existing_ids = measure(
        features_df.filter(col("first_time") < new_from).select("patient_id").distinct()
    ).lookup("patient_id")
    path = f"{resolve_output_folder(spark, output_dir)}/projection"
    pca.fit_projection(
        build_feature_space(features_df.join(existing_ids, "patient_id", "left_semi"))
    ).save(path)
    points = pca.Projection.load(spark, path).project(
        features_df.join(existing_ids, "patient_id", "left_anti")
    )
    return points.select("patient_id", "point", norm("point").alias("point_norm"))


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of three k-means clusters, returning the centroid and squared distance to it."""
    points = clustering.reduced_points(_load_feature_space(spark, data_dir))
    assignments = kmeans.assign_nearest(points.rows, kmeans.fit_kmeans(points))
    return assignments.select("patient_id", "cluster_id", "center", "sq_distance")


def pipeline_model_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a Spark ML `PipelineModel`, then return each patient's projection and k-means cluster.

    Each run saves a new `pipeline-<time>`. With fewer patients than clusters, no model is fit and the result is empty.
    """
    features_df = materialize(all_features(spark, data_dir))
    if (
        len(features_df.select("patient_id").distinct().take(kmeans.N_CLUSTERS))
        < kmeans.N_CLUSTERS
    ):
        return create_literal_df(
            spark, "patient_id string, point array<double>, cluster_id int"
        )
    path = f"{resolve_output_folder(spark, output_dir)}/pipeline-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    cohort_pipeline().fit(features_df).save(path)
    assignments = PipelineModel.load(path).transform(features_df)
    return assignments.select(
        "patient_id", vector_to_array("point").alias("point"), "cluster_id"
    )


def gmm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's membership probabilities under a three-component Gaussian mixture model."""
    points = clustering.reduced_points(_load_feature_space(spark, data_dir))
    return mixture.assign_memberships(points.rows, mixture.fit_mixture(points))


def streaming_kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three randomly initialized centroids before and after one streaming k-means update on all patients."""
    points = clustering.reduced_points(_load_feature_space(spark, data_dir))
    initial_model = clustering.random_start(points)
    start_center = literal_points(initial_model.centers)[col("cluster_id")].alias(
        "start_center"
    )
    updated_clusters = initial_model.update(points.rows).describe(points.rows)
    return updated_clusters.select(
        "cluster_id", start_center, "center", "weight", "n_patients"
    )


def cluster_phenotype_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the filtered features with each method and return the distribution of cases, controls and others."""
    features_df, labels = features.features_and_labels(
        ClinicExtract.from_parquet(spark, data_dir).records()
    )
    feature_space = build_feature_space(
        materialize(
            features.keep_candidates(features_df, read_candidates(spark, data_dir))
        )
    )
    assignments = clustering.cluster_by_all_methods(
        clustering.reduced_points(feature_space)
    )
    return clustering.label_distribution(clustering.count_cells(assignments, labels))
