"""Train the saved feed-forward network reproducibly and record per-batch metrics."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wardlab.networks.architectures import MLP
from wardlab.networks.batch_training import (
    BATCH_METRICS_SCHEMA,
    PassResult,
    ordered_batches,
    run_passes,
)
from wardlab.operators.metrics import running_rates
from wardlab.plans.parallel import create_literal_df, in_background
from wardlab.plans.storage import materialize_with_metrics
from wardlab.sources.signals import clean_signals, read_signal_files
from wardlab.sources.tables import store_table
from wardlab.sources.weights import read_weights, write_weights

EPOCHS = 50
NETWORK = replace(MLP, learning_rate=0.001, batch_size=32)

# Number of tasks whose batch metrics are coalesced into one output file.
TASKS_PER_FILE = 256

_SPLITS = ("train", "validation")


def _train(
    examples: DataFrame,
    sizes: dict[str, int],
    model_path: str,
    output_dir: str,
    epochs: int,
) -> DataFrame:
    spark, best_accuracy = examples.sparkSession, 0.0
    weights = read_weights(spark, model_path, NETWORK.name)
    metrics_paths = []

    def save_epoch(result: PassResult, path: str, is_best: bool) -> None:
        metrics_df = result.tallies.drop("slot", "totals").coalesce(
            batches.n_stretches // TASKS_PER_FILE + 1
        )
        metrics_df.write.mode("overwrite").parquet(path)
        result.release()
        if is_best:
            write_weights(
                spark, f"{output_dir}/model", NETWORK.name, result.state.weights
            )

    with ordered_batches(
        examples, NETWORK, *map(sizes.get, _SPLITS)
    ) as batches, in_background(spark) as submit:
        for result in run_passes(batches, NETWORK, weights, epochs):
            accuracy = result.on_validation.accuracy or 0.0
            metrics_paths.append(f"{output_dir}/tallies/{result.n_epochs}")
            submit(
                partial(save_epoch, result, metrics_paths[-1], accuracy > best_accuracy)
            )
            best_accuracy = max(best_accuracy, accuracy)
    return spark.read.schema(BATCH_METRICS_SCHEMA).parquet(*metrics_paths)


def run(
    spark: SparkSession,
    input_dir: str,
    model_path: str,
    output_dir: str,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train the 'mlp' saved at `model_path` on the train and validation CSV files, with one Adam step per epoch.

    Segments are grouped into batches of 32 in id order, and the normalization layers use per-batch statistics during
    training. Every tenth batch is logged as the epoch runs, and a NaN loss fails the job immediately. Under
    `output_dir`, each epoch's metrics are added to `tallies`, and a new version of `model` is saved whenever
    validation accuracy strictly improves.

    Overwrites and returns `batch_log` in `output_dir`: the loss and accuracy per epoch, split and batch, with their
    running means within the epoch. The log is empty if there are fewer than two training segments.
    """
    if epochs < 1:
        raise ValueError(f"training needs at least one epoch, not {epochs}")
    segments = clean_signals(read_signal_files(spark, input_dir, _SPLITS)).filter(
        "label IS NOT NULL"
    )
    count_exprs = {split: count_if(col("split_name") == split) for split in _SPLITS}
    examples, sizes = materialize_with_metrics(
        segments.withColumnRenamed("segment_id", "example_id"), **count_exprs
    )
    metrics_df = create_literal_df(spark, BATCH_METRICS_SCHEMA)
    if sizes["train"] >= 2:
        metrics_df = _train(examples, sizes, model_path, output_dir, epochs)
    log_df = running_rates(metrics_df, "epoch", "split_name").withColumnRenamed(
        "n_rows", "n_segments"
    )
    return store_table(log_df, f"{output_dir}/batch_log")
