"""Build and write labelled visit sequences from each split's diagnoses, admissions and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.operators.visits import build_code_map, build_labelled_sequences
from wardlab.plans.parallel import run_concurrently
from wardlab.plans.storage import Measured
from wardlab.sources.stays import StayExtract


def write_code_map(code_map: Measured, folder: str) -> None:
    code_map.rows.write.mode("overwrite").parquet(f"{folder}/code_map")


def read_code_map(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("category string, feature_id int").parquet(
        f"{folder}/code_map"
    )


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the visit sequences for all splits. Filtering on `split_name` enables partition pruning."""
    schema = "subject_id bigint, label int, n_visits int, visits array<array<int>>, split_name string"
    sequences = spark.read.schema(schema).parquet(f"{folder}/sequences")
    return sequences.select("split_name", "subject_id", "label", "n_visits", "visits")


def write_datasets(extract: StayExtract, output_dir: str) -> None:
    """Overwrite `code_map` (built from the training split only) and `sequences` (partitioned by split)."""
    code_map = build_code_map(extract.diagnoses_icd)
    writer = build_labelled_sequences(*extract, code_map).write.partitionBy(
        "split_name"
    )
    run_concurrently(
        extract.admissions.sparkSession,
        lambda: write_code_map(code_map, output_dir),
        lambda: writer.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(f"{output_dir}/sequences"),
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read the three CSV files for each split in `input_dir`, write the datasets, and return the saved sequences."""
    write_datasets(StayExtract.from_csv(spark, input_dir), output_dir)
    return read_sequences(spark, output_dir)
