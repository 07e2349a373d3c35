"""Queries that classify EEG segments and evaluate the saved networks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlab.jobs.seizure_classification import describe_segments, train_on_segments
from wardlab.networks.architectures import CNN, MLP, RNN, Network
from wardlab.networks.scoring import classify, classify_with_networks
from wardlab.operators import metrics
from wardlab.plans.parallel import repartition_small_scan, run_concurrently
from wardlab.plans.storage import materialize, resolve_output_folder
from wardlab.sources.signals import CLASS_NAMES, clean_signals, with_layouts
from wardlab.sources.tables import read_table
from wardlab.sources.weights import Weights, load_weights


def _load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_signals(read_table(spark, data_dir, "eeg_segments"))


def _load_labelled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_segments(spark, data_dir).filter("label IS NOT NULL")


def _load_saved_weights(
    spark: SparkSession, data_dir: str, networks: Sequence[Network] = (MLP, CNN, RNN)
) -> dict[Network, Weights]:
    tensors = read_table(spark, data_dir, "network_weights")
    return dict(
        zip(
            networks,
            run_concurrently(
                spark,
                *(partial(load_weights, tensors, network.name) for network in networks)
            ),
        )
    )


def _score_segments(
    segments: DataFrame,
    data_dir: str,
    network: Network,
    passthrough_columns: Sequence[str] = ("segment_id",),
) -> DataFrame:
    weights = _load_saved_weights(segments.sparkSession, data_dir, [network])[network]
    return classify(
        repartition_small_scan(segments, "segment_id"),
        network,
        weights,
        passthrough_columns,
    )


def _evaluate_networks(
    labelled: DataFrame, weights_by_network: dict[Network, Weights]
) -> DataFrame:
    scored = classify_with_networks(
        repartition_small_scan(labelled, "segment_id"),
        weights_by_network,
        ["split_name", "label"],
    )
    return metrics.evaluate(scored, "network", "split_name")


def _rename_count_column(report: DataFrame) -> DataFrame:
    return report.withColumnRenamed("n_rows", "n_segments")


def signal_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each complete segment into the MLP, CNN and RNN input layouts."""
    return with_layouts(_load_segments(spark, data_dir)).drop("split_name", "samples")


def mlp_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for each complete segment with the saved MLP."""
    return _score_segments(_load_segments(spark, data_dir), data_dir, MLP)


def cnn_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for each complete segment with the saved CNN."""
    return _score_segments(_load_segments(spark, data_dir), data_dir, CNN)


def rnn_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for each complete segment with the saved RNN."""
    return _score_segments(_load_segments(spark, data_dir), data_dir, RNN)


def network_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy for the three saved networks on each split."""
    return _rename_count_column(
        _evaluate_networks(
            _load_labelled_segments(spark, data_dir),
            _load_saved_weights(spark, data_dir),
        )
    )


def running_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch metrics and their running averages for the saved MLP, with a batch size of 32."""
    scored = _score_segments(
        _load_labelled_segments(spark, data_dir),
        data_dir,
        MLP,
        ["segment_id", "split_name", "label"],
    )
    return _rename_count_column(
        metrics.batch_log(materialize(scored.drop("probabilities")), "segment_id")
    )


def best_network_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test confusion matrix of the saved network with the best validation accuracy (the first, if tied)."""
    labelled = _load_labelled_segments(spark, data_dir)
    weights_by_network = _load_saved_weights(spark, data_dir)
    validation_metrics = _evaluate_networks(
        labelled.filter("split_name = 'validation'"), weights_by_network
    )
    accuracies = dict(validation_metrics.select("network", "accuracy").collect())
    best_network = max(
        weights_by_network, key=lambda network: accuracies.get(network.name, 0)
    )
    scored = classify(
        repartition_small_scan(labelled.filter("split_name = 'test'"), "segment_id"),
        best_network,
        weights_by_network[best_network],
        ["label"],
    )
    matrix = _rename_count_column(metrics.confusion_matrix(scored, CLASS_NAMES))
    return matrix.select(lit(best_network.name).alias("network"), "*")


def seizure_learning_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the MLP for 50 epochs and return each epoch's loss, accuracy and whether it was checkpointed."""
    labelled = materialize(
        _load_labelled_segments(spark, data_dir).filter("split_name <> 'test'")
    )
    training_result = train_on_segments(
        labelled,
        describe_segments(labelled),
        MLP,
        resolve_output_folder(spark, output_dir),
    )
    return _rename_count_column(training_result.history)
