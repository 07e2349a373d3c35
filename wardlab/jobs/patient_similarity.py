"""Find a patient's nearest neighbors by Jaccard similarity and by random walk, and cluster all patients."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.operators.graph import PatientGraph, distinct_links
from wardlab.operators.neighbor_descent import nearest_neighbors_approx
from wardlab.operators.power_iteration import (
    cluster_neighbors,
    cluster_sets,
    cluster_sets_approx,
)
from wardlab.operators.similarity import closest_by_overlap, patient_sets
from wardlab.operators.walks import rank_patients_by_walk_score, compute_walk_scores
from wardlab.plans.parallel import run_concurrently
from wardlab.sources.graph import GraphExtract
from wardlab.sources.tables import store_table

DEFAULT_PATIENT = 9
CLUSTERING_METHODS = {
    "all": cluster_sets,
    "estimated": cluster_sets_approx,
    "nearest": lambda concept_sets: cluster_neighbors(
        nearest_neighbors_approx(concept_sets)
    ),
}


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    patient: int = DEFAULT_PATIENT,
    top: int = 10,
    affinities: str = "all",
) -> DataFrame:
    """Read the four graph CSV files, cluster the patients, and overwrite `clusters` in `output_dir`.

    By default, clustering uses the `affinities` of 'all' pairs. For large populations, use 'estimated' (approximate
    affinities) or 'nearest' (nearest neighbors only); both avoid an all-pairs comparison.
    Returns the `top` most similar patients per `method`, with their rank (`place`), `score` and saved `cluster_id`.
    """
    if affinities not in CLUSTERING_METHODS:
        raise ValueError(
            f"unknown affinities {affinities!r}; choose one of {', '.join(CLUSTERING_METHODS)}"
        )
    extract = GraphExtract.from_csv(spark, input_dir)
    graph = PatientGraph.build(extract.patients(), distinct_links(extract.events()))
    jaccard_neighbors, walk_neighbors, clusters = run_concurrently(
        spark,
        lambda: closest_by_overlap(graph.patients, graph.links, patient, top),
        lambda: rank_patients_by_walk_score(compute_walk_scores(graph, [patient]), top),
        lambda: store_table(
            CLUSTERING_METHODS[affinities](patient_sets(graph)),
            f"{output_dir}/clusters",
        ),
    )
    neighbors = jaccard_neighbors.selectExpr(
        "'jaccard' AS method", "place", "patient_id", "similarity AS score"
    ).union(walk_neighbors.selectExpr("'random_walk'", "place", "patient_id", "score"))
    return neighbors.join(clusters, "patient_id", "left").select(
        *neighbors.columns, "cluster_id"
    )
