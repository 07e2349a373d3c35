"""Score the test patients' visit sequences with a saved network and write the predictions file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from wardlab.jobs.mortality_etl import read_sequences
from wardlab.networks.architectures import VISIT
from wardlab.networks.scoring import score_mortality
from wardlab.plans.storage import materialize
from wardlab.sources.delimited import select_and_cast, read_csv, write_csv
from wardlab.sources.weights import Weights, read_weights

HEADER = ("SUBJECT_ID", "MORTALITY")


def write_predictions(predictions: DataFrame, output_dir: str) -> None:
    """Check that each row has a unique subject ID and a valid probability, then overwrite `predictions.csv`."""
    n_rows, n_distinct_ids, n_valid_probabilities = predictions.agg(
        count("*"),
        count_distinct("subject_id"),
        count_if(col("mortality").between(0, 1)),
    ).first()
    if not n_rows == n_distinct_ids == n_valid_probabilities:
        raise ValueError(
            f"{n_rows} predictions hold {n_distinct_ids} distinct ids and {n_valid_probabilities} probabilities"
        )
    write_csv(
        predictions.select("subject_id", "mortality").toDF(*HEADER),
        f"{output_dir}/predictions.csv",
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    raw_df = read_csv(spark, f"{output_dir}/predictions.csv", HEADER)
    return select_and_cast(raw_df, {"subject_id": "bigint", "mortality": "double"})


def predict_test_split(
    sequences: DataFrame, weights: Weights, output_dir: str
) -> DataFrame:
    """Score the test split, write the predictions file, and return each subject's `n_visits` and `mortality`."""
    predictions = materialize(
        score_mortality(
            sequences.filter("split_name = 'test'"), weights, ["subject_id", "n_visits"]
        )
    )
    write_predictions(predictions, output_dir)
    return predictions


def run(
    spark: SparkSession, input_dir: str, model_path: str, output_dir: str
) -> DataFrame:
    """Score the test split of the `mortality_etl` output in `input_dir` and return the saved predictions."""
    predict_test_split(
        read_sequences(spark, input_dir),
        read_weights(spark, model_path, VISIT.name),
        output_dir,
    )
    return read_predictions(spark, output_dir)
