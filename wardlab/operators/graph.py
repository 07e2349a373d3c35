"""Bipartite graph of subjects and the *concepts* (diagnosis codes, lab tests and drugs) in their records.

Each link is stored once; its two directed edges are derived on demand. A subject has at most one link per concept,
so its adjacency list is bounded by the vocabulary size. A concept can be linked to most subjects, so to avoid skew
this module never collects a concept's links into a single partition.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    sort_array,
    struct,
)

from wardlab.plans.ordering import with_row_number
from wardlab.plans.parallel import run_concurrently, union_all
from wardlab.plans.storage import Measured, materialize_with_metrics, measure

CONCEPT_KEY = ["kind", "event_name"]
LINK_KEY = ["subject_id", *CONCEPT_KEY]
EVENT_DETAILS = ["event_date", "lab_value", "dx_sequence"]
VERTEX_COLUMNS = ["vertex_id", "kind", "concept_name", "sex", "dob", "dod"]


def latest_links(events: DataFrame) -> DataFrame:
    """Return the latest event per subject and concept from a batch or streaming DataFrame.

    Ties are broken by the highest `lab_value`, then the highest `dx_sequence`.
    """
    return (
        events.groupBy(*LINK_KEY)
        .agg(F.max(struct(*EVENT_DETAILS)).alias("latest"))
        .select(*LINK_KEY, "latest.*")
    )


def distinct_links(events: DataFrame) -> DataFrame:
    """Return the distinct link keys. Cheaper than `latest_links`, and sufficient for similarity and random walks."""
    return events.select(*LINK_KEY).distinct()


def bidirectional_edges(left: Column, right: Column) -> Column:
    """Return a generator expression that emits one (`src`, `dst`) row for each direction of a link."""
    edges = (
        struct(src.alias("src"), dst.alias("dst"))
        for src, dst in ((left, right), (right, left))
    )
    return inline(array(*edges))


def with_patients(links: DataFrame, patients: DataFrame) -> DataFrame:
    """Union links and patients so that grouping by `subject_id` also includes patients without links."""
    return union_all([links, patients.withColumn("subject_id", col("patient_id"))])


def subject_kind() -> Column:
    """Return an aggregate over `with_patients` rows that distinguishes known patients from event-only subjects."""
    return expr("if(count(patient_id) > 0, 'patient', 'unknown') AS subject_kind")


@dataclass(frozen=True)
class PatientGraph:
    """Materialized patients and links, plus concepts with their `degree` and contiguous `concept_index`.

    A subject's vertex ID is its subject ID. A concept's vertex ID is `first_concept_id` plus its index, which is
    greater than every subject ID.
    """

    patients: DataFrame
    links: DataFrame
    concepts: Measured
    first_concept_id: int

    @classmethod
    def build(cls, patients: DataFrame, links: DataFrame) -> Self:
        (patients, patient_metrics), (links, link_metrics) = run_concurrently(
            patients.sparkSession,
            lambda: materialize_with_metrics(patients, last_id=F.max("patient_id")),
            lambda: materialize_with_metrics(links, last_id=F.max("subject_id")),
        )
        max_id = max(
            (
                m["last_id"]
                for m in (patient_metrics, link_metrics)
                if m["last_id"] is not None
            ),
            default=0,
        )
        concepts = links.groupBy(*CONCEPT_KEY).agg(count("*").alias("degree"))
        return cls(
            patients,
            links,
            with_row_number(concepts, CONCEPT_KEY, "concept_index"),
            max_id + 1,
        )

    def concept_id(self) -> Column:
        return col("concept_index") + self.first_concept_id

    def indexed_links(self) -> DataFrame:
        """Return the links joined with their concept's `concept_index` and `degree`."""
        return self.links.join(self.concepts.lookup("*"), CONCEPT_KEY)

    def vertices(self) -> DataFrame:
        """Return the `VERTEX_COLUMNS` and `out_degree` of every patient, unknown subject and concept."""
        degrees = self.links.groupBy("subject_id").agg(count("*").alias("out_degree"))
        subjects = degrees.join(
            self.patients, col("subject_id") == col("patient_id"), "full"
        ).selectExpr(
            "coalesce(patient_id, subject_id) AS vertex_id",
            "if(patient_id IS NULL, 'unknown', 'patient') AS kind",
            "coalesce(out_degree, 0) AS out_degree",
            "sex",
            "dob",
            "dod",
        )
        concepts = self.concepts.rows.select(
            self.concept_id().alias("vertex_id"),
            "kind",
            col("event_name").alias("concept_name"),
            col("degree").alias("out_degree"),
        )
        return union_all([subjects, concepts]).select(*VERTEX_COLUMNS, "out_degree")

    def edges(self) -> DataFrame:
        """Return both directed edges of every link, with `src`, `dst` and the link's columns."""
        endpoints = bidirectional_edges(col("subject_id"), self.concept_id())
        return self.indexed_links().select(endpoints, *self.links.columns)

    def neighborhoods(self, neighbor_expr: Column) -> DataFrame:
        """Return each subject's `subject_kind` and sorted `neighbors`, one `neighbor_expr` value per indexed link."""
        links = self.indexed_links().select(
            "subject_id", neighbor_expr.alias("neighbor")
        )
        return (
            with_patients(links, self.patients.select("patient_id"))
            .groupBy("subject_id")
            .agg(
                subject_kind(), sort_array(collect_list("neighbor")).alias("neighbors")
            )
        )


def aggregate_messages(edges: DataFrame, messages: Measured) -> DataFrame:
    """Send each vertex's numeric columns along its edges, and sum them per destination `vertex_id`."""
    value_columns = [name for name in messages.rows.columns if name != "vertex_id"]
    return (
        edges.join(
            messages.lookup(col("vertex_id").alias("src"), *value_columns), "src"
        )
        .groupBy(col("dst").alias("vertex_id"))
        .agg(*(F.sum(name).alias(name) for name in value_columns))
    )


def degree_weighted_sums(graph: PatientGraph) -> DataFrame:
    """Compute each vertex's `message_sum`: the sum of 1 / `out_degree` over its neighbors."""
    vertices = measure(graph.vertices().select("vertex_id", "kind", "out_degree"))
    messages = vertices.rows.selectExpr(
        "vertex_id", "try_divide(1, out_degree) AS message_sum"
    )
    message_sums = aggregate_messages(
        graph.edges(), Measured(messages, vertices.n_rows, vertices.n_bytes)
    )
    return (
        vertices.rows.join(message_sums, "vertex_id", "left")
        .select("vertex_id", "kind", "message_sum")
        .fillna(0.0)
    )


def summarize_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the vertex, isolated vertex and outgoing edge counts and the ID range for each vertex kind."""
    degrees = edges.groupBy(col("src").alias("vertex_id")).agg(
        count("*").alias("n_edges")
    )
    return (
        vertices.join(degrees, "vertex_id", "left")
        .groupBy("kind")
        .agg(
            expr("count(1) AS n_vertices"),
            expr("count_if(n_edges IS NULL) AS n_isolated"),
            expr("coalesce(sum(n_edges), 0) AS n_edges"),
            expr("min(vertex_id) AS min_id"),
            expr("max(vertex_id) AS max_id"),
        )
    )
