"""Cluster a feature set with three methods and evaluate cluster assignments against the phenotype labels."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide

from wardlab.operators.kmeans import (
    N_CLUSTERS,
    PointSet,
    StreamingCenters,
    assign_nearest,
    fit_kmeans,
)
from wardlab.operators.mixture import assign_memberships, fit_mixture
from wardlab.operators.pca import N_COMPONENTS, fit_projection
from wardlab.operators.phenotype import LABELS
from wardlab.operators.scaling import FeatureSpace
from wardlab.plans.parallel import create_literal_df, run_concurrently, union_all

METHODS = ("kmeans", "gmm", "streaming_kmeans")


def reduced_points(space: FeatureSpace) -> PointSet:
    """Fit PCA on the population and project each of its patients onto the principal components."""
    return PointSet.of(
        fit_projection(space).project_vectors(space.vectors.rows), space.vectors.n_rows
    )


def random_start(points: PointSet) -> StreamingCenters:
    return StreamingCenters.random(points.dimension or N_COMPONENTS)


def cluster_by_all_methods(points: PointSet) -> DataFrame:
    """Fit all `METHODS` concurrently and return their assignments as `method`, `patient_id` and `cluster_id`."""
    assignments = run_concurrently(
        points.rows.sparkSession,
        lambda: assign_nearest(points.rows, fit_kmeans(points)),
        lambda: assign_memberships(points.rows, fit_mixture(points)),
        lambda: assign_nearest(
            points.rows, random_start(points).update(points.rows).centers
        ),
    )
    return union_all(
        df.select(lit(method).alias("method"), "patient_id", "cluster_id")
        for method, df in zip(METHODS, assignments)
    )


def count_cells(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Count `n_patients` per `method`, `cluster_id` and `label`, excluding patients without a cluster or a label."""
    return (
        assignments.join(labels, "patient_id")
        .groupBy("method", "cluster_id", "label")
        .agg(count("*").alias("n_patients"))
    )


def purity(contingency: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Return `n_patients`, `n_clusters` and `purity` (fraction matching their cluster's majority label) per method.

    Methods with no clustered patients are included with null purity.
    """
    clusters = contingency.groupBy("method", "cluster_id").agg(
        F.sum("n_patients").alias("size"), F.max("n_patients").alias("majority")
    )
    return (
        union_all(
            [
                clusters,
                create_literal_df(
                    contingency.sparkSession, "method string", zip(methods)
                ),
            ]
        )
        .groupBy("method")
        .agg(
            expr("coalesce(sum(size), 0) AS n_patients"),
            expr("count(size) AS n_clusters"),
            expr("try_divide(sum(majority), sum(size)) AS purity"),
        )
    )


def label_distribution(
    contingency: DataFrame, methods: Sequence[str] = METHODS, k: int = N_CLUSTERS
) -> DataFrame:
    """Return the zero-filled contingency table with the `label_total` per method and each cell's `share` of it."""
    zero_counts = create_literal_df(
        contingency.sparkSession,
        "method string, cluster_id int, label int, n_patients bigint",
        product(methods, range(k), LABELS, [0]),
    )
    return (
        contingency.unionByName(zero_counts)
        .groupBy("method", "cluster_id", "label")
        .agg(F.sum("n_patients").alias("n_patients"))
        .withColumn(
            "label_total",
            F.sum("n_patients").over(Window.partitionBy("method", "label")),
        )
        .withColumn("share", try_divide("n_patients", "label_total"))
    )
