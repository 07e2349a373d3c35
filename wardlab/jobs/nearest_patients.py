"""Incrementally update each patient's nearest neighbors from a new extract, avoiding a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from wardlab.operators.graph import CONCEPT_KEY, PatientGraph, distinct_links
from wardlab.operators.neighbor_descent import (
    MIN_RECALL,
    complete_neighbor_lists,
    run_nn_descent,
)
from wardlab.operators.neighbor_lists import (
    CANDIDATES_SCHEMA,
    EligiblePatients,
    PreviousNeighborLists,
)
from wardlab.operators.similarity import patient_sets
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import list_complete_versions, write_version
from wardlab.sources.graph import GraphExtract
from wardlab.sources.tables import store_table

ROUNDS_SCHEMA = (
    "round int, list_length int, n_changed bigint, changed double, recall double"
)


def _compute_concept_digests(graph: PatientGraph) -> DataFrame:
    """Hash each patient's concept names into a `digest`. Unlike concept IDs, names are stable across extracts."""
    links_by_patient = graph.links.groupBy(col("subject_id").alias("patient_id"))
    return links_by_patient.agg(bit_xor(xxhash64(*CONCEPT_KEY)).alias("digest"))


def _read_neighbor_lists(path: str, digests: DataFrame) -> PreviousNeighborLists:
    previous_lists = digests.sparkSession.read.schema(
        f"{CANDIDATES_SCHEMA}, digest bigint"
    ).parquet(path)
    return PreviousNeighborLists(
        previous_lists,
        previous_lists.join(digests, ["patient_id", "digest"], "left_anti"),
    )


def refresh_store(
    patients: DataFrame,
    events: DataFrame,
    store_dir: str,
    top: int = 10,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Refresh the store from a full, cleaned extract in which patients may have been added, updated or deleted.

    The new version of `lists` is written last, so an interrupted run restarts from the previous version and
    produces the same rows. The version number seeds the search, so each uses different windows and recall samples.
    """
    spark = patients.sparkSession
    lists_dir = f"{store_dir}/lists"
    graph = PatientGraph.build(patients, distinct_links(events))
    version = max(list_complete_versions(spark, lists_dir), default=-1) + 1
    previous_lists = (
        _read_neighbor_lists(
            f"{lists_dir}/{version - 1}", _compute_concept_digests(graph)
        )
        if version
        else None
    )
    eligible_patients = EligiblePatients.among(patient_sets(graph), top)
    search_result = run_nn_descent(
        eligible_patients.sets,
        top,
        seed=version,
        min_recall=min_recall,
        earlier=previous_lists,
    )

    neighbors = store_table(
        complete_neighbor_lists(eligible_patients, search_result.lists.rows),
        f"{store_dir}/neighbors",
    )
    round_metrics = (
        (round_number, *metrics)
        for round_number, metrics in enumerate(search_result.rounds, 1)
    )
    store_table(
        create_literal_df(spark, ROUNDS_SCHEMA, round_metrics).coalesce(1),
        f"{store_dir}/rounds",
    )
    neighbor_lists = search_result.lists.rows.select(
        "patient_id", "neighbor_ids", "similarities"
    ).join(_compute_concept_digests(graph), "patient_id")
    write_version(neighbor_lists.write, lists_dir, version)
    return neighbors


def run(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    top: int = 10,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Read the four graph CSV files and return each patient's `top` approximate nearest neighbors.

    With high probability, recall is at least `min_recall` and all true nearest neighbors with similarity >= 0.5 are
    included. Overwrites `neighbors` in `store_dir` with the result and `rounds` with search metrics and sampled
    recall. Also writes a new version of `lists` to warm-start the next run.
    """
    extract = GraphExtract.from_csv(spark, input_dir)
    return refresh_store(
        extract.patients(), extract.events(), store_dir, top, min_recall
    )
