"""Export each clinic patient's phenotype label and features as TSV for tools outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.operators.features import features_and_labels
from wardlab.plans.parallel import run_concurrently
from wardlab.sources.clinic import ClinicExtract
from wardlab.sources.delimited import read_tsv, write_tsv


def read_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported features and labels, joined on `patient_id`."""
    features = read_tsv(
        spark,
        f"{output_dir}/features",
        "patient_id string, domain string, feature string, feature_value double",
    )
    return features.join(
        read_tsv(spark, f"{output_dir}/labels", "patient_id string, label int"),
        "patient_id",
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read the clinic CSV files, overwrite `labels` and `features` in `output_dir`, and return the exported data."""
    features, labels = features_and_labels(
        ClinicExtract.from_csv(spark, input_dir).records()
    )
    run_concurrently(
        spark,
        lambda: write_tsv(labels, f"{output_dir}/labels"),
        lambda: write_tsv(features, f"{output_dir}/features"),
    )
    return read_export(spark, output_dir)
