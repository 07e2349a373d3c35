"""Incrementally update a table from files arriving in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.jobs.mortality_etl import read_code_map
from wardlab.networks.architectures import VISIT, get_signal_network
from wardlab.operators.kmeans import StreamingCenters
from wardlab.operators.pca import N_COMPONENTS
from wardlab.plans.storage import measure
from wardlab.sources.weights import read_weights
from wardlab.streaming import (
    cluster_centers,
    graph_links,
    lab_means,
    mortality_risk,
    phenotype_labels,
    signal_evaluation,
)
from wardlab.streaming.runner import FileStreamSource, StreamRunner

STREAMS = {
    "lab-means": lab_means,
    "phenotype-labels": phenotype_labels,
    "graph-links": graph_links,
    "cluster-centers": cluster_centers,
    "signal-evaluation": signal_evaluation,
    "mortality-risk": mortality_risk,
}


def run(
    spark: SparkSession,
    table: str,
    inbox_dir: str,
    output_dir: str,
    file_format: str = "parquet",
    interval: str = "",
    max_files: int = 0,
    state_partitions: int = 0,
    model_path: str = "",
    network: str = "mlp",
    salts: int = phenotype_labels.ENCOUNTER_SALTS,
    datasets_dir: str = "",
) -> DataFrame:
    """Follow lab-means, phenotype-labels, graph-links, cluster-centers, signal-evaluation or mortality-risk.

    With an `interval` such as '5 minutes' it runs until stopped. Without one it catches up and returns the table.
    phenotype-labels spreads each encounter id over `salts` tasks; the first start fixes that number for good.
    The last two need the `model_path` of a saved network, and mortality-risk the `datasets_dir` with its code map.
    """
    if table not in STREAMS:
        raise ValueError(f"unknown table {table!r}; choose one of {', '.join(STREAMS)}")
    stream, options = STREAMS[table], {}
    if stream is phenotype_labels:
        options = {"salts": salts}
    if stream is cluster_centers:
        options = {"initial": StreamingCenters.random(N_COMPONENTS)}
    if stream is signal_evaluation:
        if not model_path:
            raise ValueError(
                "signal-evaluation needs the model_path of a saved network"
            )
        architecture = get_signal_network(network)
        options = {
            "network": architecture,
            "weights": read_weights(spark, model_path, architecture.name),
        }
    if stream is mortality_risk:
        if not (model_path and datasets_dir):
            raise ValueError(
                "mortality-risk needs the model_path of a saved network and the datasets_dir of its codes"
            )
        weights = read_weights(spark, model_path, VISIT.name)
        options = {
            "weights": weights,
            "code_map": measure(read_code_map(spark, datasets_dir)),
        }
    source = FileStreamSource(inbox_dir, file_format, max_files)
    runner = StreamRunner(output_dir, interval, state_partitions)
    stream.start(spark, source, runner, **options)
    if interval:
        spark.streams.awaitAnyTermination()
    return stream.table(spark, output_dir).read()
