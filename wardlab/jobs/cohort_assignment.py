"""Apply a saved projection to each patient in a clinic extract and assign them to the nearest cluster center."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.functions.vectors import norm
from wardlab.jobs import cohort_fit
from wardlab.operators.features import build_features
from wardlab.operators.kmeans import assign_nearest
from wardlab.sources.clinic import ClinicExtract
from wardlab.sources.tables import store_table


def run(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Read the four clinic CSV files and apply the `cohort_fit` model in `model_dir` without refitting it.

    Overwrites and returns `assignments` in `output_dir`, which is empty if the model has no centers. Features
    not seen during fitting are ignored and counted in `n_unknown_features`.
    """
    projection, centers = cohort_fit.load(spark, model_dir)
    points = projection.project(
        build_features(ClinicExtract.from_csv(spark, input_dir).records())
    )
    assignments = assign_nearest(
        points if len(centers) else points.filter("false"), centers
    )
    columns = [
        "patient_id",
        "n_unknown_features",
        "point",
        norm("point").alias("point_norm"),
        "cluster_id",
        "center",
    ]
    return store_table(assignments.select(*columns), f"{output_dir}/assignments")
