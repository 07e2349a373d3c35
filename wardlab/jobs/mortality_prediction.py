"""Train a recurrent network on stored visit sequences and write each test patient's mortality probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlab.jobs.mortality_etl import read_code_map, read_sequences
from wardlab.jobs.mortality_submission import predict_test_split
from wardlab.networks.architectures import VISIT
from wardlab.networks.training import (
    LOCAL_STEPS,
    TrainingRun,
    default_shards,
    require_examples,
    split_sizes,
    train,
)
from wardlab.sources.weights import read_weights

EPOCHS = 3


def train_on_sequences(
    sequences: DataFrame,
    width: int,
    output_dir: str,
    epochs: int = EPOCHS,
    seed: int = 0,
    shards: int = 0,
    local_steps: int = LOCAL_STEPS,
) -> TrainingRun:
    """Train on subjects labelled 0 or 1. Feature IDs must be less than `width`."""
    examples = sequences.filter("label IN (0, 1)").withColumnRenamed(
        "subject_id", "example_id"
    )
    split_counts = examples.agg(*split_sizes()).first()
    require_examples(split_counts)
    n_shards = shards or default_shards(split_counts.n_train)
    return train(
        examples,
        n_shards,
        VISIT,
        width,
        output_dir,
        epochs,
        seed,
        local_steps=local_steps,
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    epochs: int = EPOCHS,
    seed: int = 0,
    shards: int = 0,
    local_steps: int = LOCAL_STEPS,
) -> DataFrame:
    """Train on the `mortality_etl` output in `input_dir`.

    Overwrites `model`, `history` and `predictions.csv` in `output_dir`, and returns the predictions from the epoch
    with the best validation accuracy.
    """
    sequences = read_sequences(spark, input_dir)
    n_features = read_code_map(spark, input_dir).count()
    training_run = train_on_sequences(
        sequences, n_features, output_dir, epochs, seed, shards, local_steps
    )
    predictions = predict_test_split(
        sequences, read_weights(spark, f"{output_dir}/model", VISIT.name), output_dir
    )
    return predictions.withColumn("best_epoch", lit(training_run.best_epoch))
