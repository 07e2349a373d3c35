"""Patient graph and random walk queries."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.jobs.patient_similarity import DEFAULT_PATIENT
from wardlab.operators import walks
from wardlab.operators.graph import (
    EVENT_DETAILS,
    VERTEX_COLUMNS,
    PatientGraph,
    distinct_links,
    degree_weighted_sums,
    latest_links,
)
from wardlab.operators.sharded_walks import run_cohort_walk
from wardlab.sources.graph import clean_events, clean_patients
from wardlab.sources.tables import read_table

APPROXIMATE_TOLERANCE = 1e-6
N_TOP_DEGREE_PATIENTS = 20


def load_graph_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load patients with numeric ids, deduplicated to one row per patient."""
    return clean_patients(read_table(spark, data_dir, "graph_patients"))


def load_graph_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load diagnosis, lab and medication events with numeric ids and dates."""
    return clean_events(read_table(spark, data_dir, "graph_events"))


def read_graph(spark: SparkSession, data_dir: str) -> PatientGraph:
    """Build the patient graph without event attributes on its edges."""
    return PatientGraph.build(
        load_graph_patients(spark, data_dir),
        distinct_links(load_graph_events(spark, data_dir)),
    )


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per subject and concept (diagnosis code, lab test or medication)."""
    return latest_links(load_graph_events(spark, data_dir))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a vertex with a unique id for each patient, concept, and subject that appears only in events."""
    return read_graph(spark, data_dir).vertices().select(*VERTEX_COLUMNS)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subject-concept edges in both directions, each with the attributes of its latest event."""
    graph = PatientGraph.build(
        load_graph_patients(spark, data_dir), latest_events(spark, data_dir)
    )
    return graph.edges().select(
        "src", "dst", "kind", "subject_id", "event_name", *EVENT_DETAILS
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each vertex, useful for finding hub codes and isolated patients."""
    return (
        read_graph(spark, data_dir)
        .vertices()
        .select("vertex_id", "kind", "concept_name", "out_degree")
    )


def patient_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's adjacency list, sorted by ascending vertex id."""
    graph = read_graph(spark, data_dir)
    patients = graph.neighborhoods(graph.concept_id()).filter(
        "subject_kind = 'patient'"
    )
    return patients.selectExpr("subject_id AS patient_id", "neighbors AS neighbor_ids")


def neighbor_message_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the inverse degrees of each vertex's neighbors. Patients with rare codes score highest."""
    return degree_weighted_sums(read_graph(spark, data_dir))


def personalized_pagerank(
    spark: SparkSession, data_dir: str, patient: int = DEFAULT_PATIENT
) -> DataFrame:
    """Score every vertex using a random walk with restart from `patient`."""
    return walks.compute_walk_scores(read_graph(spark, data_dir), [patient]).drop(
        "source_id"
    )


def personalized_pagerank_approx(
    spark: SparkSession, data_dir: str, patient: int = DEFAULT_PATIENT
) -> DataFrame:
    """Approximate personalized PageRank in fewer iterations, returning only positive scores.

    Each score is accurate to within 1e-6 times the degree of its vertex.
    """
    scores = walks.compute_walk_scores(
        read_graph(spark, data_dir), [patient], tolerance=APPROXIMATE_TOLERANCE
    )
    return scores.filter("score > 0").drop("source_id")


def random_walk_one_vs_all(
    spark: SparkSession, data_dir: str, patient: int = DEFAULT_PATIENT
) -> DataFrame:
    """Return the ten patients most similar to `patient` by random walk score."""
    return walks.rank_patients_by_walk_score(
        walks.compute_walk_scores(read_graph(spark, data_dir), [patient])
    ).drop("source_id")


def random_walk_many_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar patients for each of the twenty highest-degree patients, batching all walks."""
    graph = read_graph(spark, data_dir)
    return walks.rank_patients_by_walk_score(
        walks.compute_walk_scores(
            graph, walks.get_highest_degree_patients(graph, N_TOP_DEGREE_PATIENTS)
        )
    )


def random_walk_from_deceased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vertex by random walk with restart from the deceased cohort, to rank codes and living patients."""
    graph = read_graph(spark, data_dir)
    return run_cohort_walk(graph, graph.patients.filter("dod <> ''"))
