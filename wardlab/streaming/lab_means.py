"""Incrementally update each patient's mean lab values from a stream of raw results."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from wardlab.sources.clinic import clean_labs
from wardlab.sources.upsert_table import UpsertTable
from wardlab.streaming.runner import FileStreamSource, StreamRunner


def table(spark: SparkSession, output_dir: str) -> UpsertTable:
    schema = "patient_id string, feature string, n_results bigint, feature_value double"
    return UpsertTable(
        spark, f"{output_dir}/lab_means", ["patient_id", "feature"], schema
    )


def start(
    spark: SparkSession, inbox: FileStreamSource, runner: StreamRunner
) -> list[StreamingQuery]:
    """Start streaming `lab_results`. The state holds a running sum and count per patient and test."""
    means_df = (
        clean_labs(inbox.stream(spark, "lab_results"))
        .groupBy("patient_id", col("test_name").alias("feature"))
        .agg(count("*").alias("n_results"), avg("lab_value").alias("feature_value"))
    )
    return [runner.upsert(means_df, table(spark, runner.output_dir), "lab_means")]
