"""Build and store the graph of patients and their diagnoses, labs and drugs."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.operators.graph import (
    VERTEX_COLUMNS,
    PatientGraph,
    latest_links,
    summarize_graph,
)
from wardlab.plans.parallel import run_concurrently
from wardlab.sources.graph import GraphExtract
from wardlab.sources.tables import store_table


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read the four graph CSV files, overwrite `vertices` and `edges` in `output_dir`, and return a graph summary."""
    extract = GraphExtract.from_csv(spark, input_dir)
    graph = PatientGraph.build(extract.patients(), latest_links(extract.events()))
    vertices, edges = run_concurrently(
        spark,
        lambda: store_table(
            graph.vertices().select(*VERTEX_COLUMNS), f"{output_dir}/vertices"
        ),
        lambda: store_table(graph.edges(), f"{output_dir}/edges"),
    )
    return summarize_graph(vertices, edges)
