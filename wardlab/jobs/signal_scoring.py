"""Classify unlabelled signal files with a saved network and write the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, lit, size, when

from wardlab.functions.text import with_pushdown_barrier, is_finite
from wardlab.networks.architectures import get_signal_network
from wardlab.networks.scoring import classify
from wardlab.plans.parallel import repartition_small_scan
from wardlab.sources.signals import CLASS_NAMES, read_unlabelled_signals
from wardlab.sources.tables import SAMPLE_COLUMNS, store_table
from wardlab.sources.weights import read_weights


def run(
    spark: SparkSession, input_dir: str, model_path: str, output_dir: str, network: str
) -> DataFrame:
    """Score the CSV files in `input_dir` with the 'mlp', 'cnn' or 'rnn' `network` saved at `model_path`.

    Overwrites and returns `predictions` in `<output_dir>/<network>`, with one row per segment. Segments with
    missing or non-finite samples get a null prediction, and those samples are counted in `n_bad_samples`.
    """
    architecture = get_signal_network(network)
    weights = read_weights(spark, model_path, architecture.name)
    wide_df = read_unlabelled_signals(spark, input_dir)
    segments = wide_df.select(
        "segment_id", with_pushdown_barrier(array(*SAMPLE_COLUMNS)).alias("samples")
    )
    segments = segments.withColumn(
        "n_bad_samples", len(SAMPLE_COLUMNS) - size(F.filter("samples", is_finite))
    )

    # Zero-fill invalid segments and score them with the rest to avoid a second scan of the files.
    is_valid = col("n_bad_samples") == 0
    zeros = array_repeat(lit(0).cast("float"), len(SAMPLE_COLUMNS))
    model_input = segments.withColumn(
        "samples", when(is_valid, col("samples")).otherwise(zeros)
    )
    scored_segments = classify(
        repartition_small_scan(model_input, "segment_id"),
        architecture,
        weights,
        ["segment_id", "n_bad_samples"],
    )
    predictions = scored_segments.select(
        lit(architecture.name).alias("network"),
        "segment_id",
        "n_bad_samples",
        when(is_valid, col("predicted")).alias("predicted"),
        when(is_valid, lit(list(CLASS_NAMES))[col("predicted")]).alias("class_name"),
        when(is_valid, col("probabilities")).alias("probabilities"),
    )
    return store_table(predictions, f"{output_dir}/{architecture.name}/predictions")
