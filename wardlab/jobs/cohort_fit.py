"""Fit a PCA projection and k-means centers on a clinic extract, and save them for use on later extracts."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlab.operators.features import build_features
from wardlab.operators.kmeans import N_CLUSTERS, PointSet, fit_kmeans
from wardlab.operators.pca import Projection, fit_projection
from wardlab.operators.scaling import build_feature_space
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import list_complete_versions, materialize, write_version
from wardlab.sources.clinic import ClinicExtract

CENTERS_SCHEMA = "cluster_id int, center array<double>"


def load(spark: SparkSession, model_dir: str) -> tuple[Projection, np.ndarray]:
    """Load the projection and cluster centers from the latest complete model version in `model_dir`."""
    if not (versions := list_complete_versions(spark, f"{model_dir}/centers")):
        raise ValueError(f"no cohort model is saved in {model_dir}")
    centers = (
        spark.read.schema(CENTERS_SCHEMA)
        .parquet(f"{model_dir}/centers/{versions[-1]}")
        .collect()
    )
    projection = Projection.load(spark, f"{model_dir}/projection/{versions[-1]}")
    return projection, np.array([row.center for row in sorted(centers)])


def run(
    spark: SparkSession, input_dir: str, model_dir: str, before: str = ""
) -> DataFrame:
    """Fit on the four clinic CSV files and write a new version of `projection` and `centers` to `model_dir`.

    If `before` is set (an ISO timestamp, UTC by default), only records with a non-null, earlier event time are used.
    Returns the centers, or an empty DataFrame if there are fewer than three patients.
    """
    records = ClinicExtract.from_csv(spark, input_dir).records()
    if before:
        cutoff = datetime.fromisoformat(before)
        records = records.filter(
            col("event_time") < cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
        )
    feature_space = build_feature_space(materialize(build_features(records)))
    projection = fit_projection(feature_space)
    centers = []
    if feature_space.vectors.n_rows >= N_CLUSTERS:
        centers = fit_kmeans(
            PointSet.of(
                projection.project_vectors(feature_space.vectors.rows),
                feature_space.vectors.n_rows,
            )
        ).tolist()

    # Write the centers last to commit the version, so output from an interrupted fit never mixes with an earlier one.
    version = max(list_complete_versions(spark, f"{model_dir}/centers"), default=-1) + 1
    centers_df = create_literal_df(spark, CENTERS_SCHEMA, enumerate(centers))
    projection.save(f"{model_dir}/projection/{version}")
    write_version(centers_df.coalesce(1).write, f"{model_dir}/centers", version)
    return centers_df
