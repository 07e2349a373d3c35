"""Classify a stream of signal segments and incrementally update each split's loss, accuracy and seizure count."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from wardlab.networks.architectures import MLP, Network
from wardlab.networks.scoring import classify
from wardlab.operators.metrics import loss_and_accuracy
from wardlab.sources.signals import CLASS_NAMES, clean_signals
from wardlab.sources.upsert_table import UpsertTable
from wardlab.sources.weights import Weights
from wardlab.streaming.runner import FileStreamSource, StreamRunner


def table(spark: SparkSession, output_dir: str) -> UpsertTable:
    schema = "split_name string, n_scored bigint, n_seizures bigint, n_labelled bigint, loss double, accuracy double"
    return UpsertTable(spark, f"{output_dir}/evaluation", ["split_name"], schema)


def start(
    spark: SparkSession,
    inbox: FileStreamSource,
    runner: StreamRunner,
    weights: Weights,
    network: Network = MLP,
) -> list[StreamingQuery]:
    """Start streaming `eeg_segments`. Score each segment once into `predictions`, then aggregate metrics from it."""
    segments_df = clean_signals(inbox.stream(spark, "eeg_segments"))
    scored_df = classify(
        segments_df, network, weights, ["segment_id", "split_name", "label"]
    )
    scoring_query, predictions_df = runner.append(scored_df, "predictions")
    metrics_df = predictions_df.groupBy("split_name").agg(
        count("*").alias("n_scored"),
        count_if(col("predicted") == CLASS_NAMES.index("Seizure")).alias("n_seizures"),
        count("label").alias("n_labelled"),
        *loss_and_accuracy(),
    )
    return [
        scoring_query,
        runner.upsert(metrics_df, table(spark, runner.output_dir), "evaluation"),
    ]
