"""Persist intermediate tables and index manifests to shared storage so that they survive executor loss."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardlab.plans.storage import glob_paths, store_columns

WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once into a Parquet table under `spark.checkpoint.dir`, and return them as read from there."""
    with settings(df.sparkSession, WRITE_SETTINGS):
        return store_columns(df, label)


def stage_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Stage `df` and return it with an aggregate metric observed during the same pass."""
    observation = Observation()
    return (
        stage(df.observe(observation, metric.alias("metric")), label),
        observation.get["metric"],
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Read the latest manifest of an index, or return None if no version has been committed."""
    manifest_paths = glob_paths(spark, f"{folder}/manifest-*.json")
    if not manifest_paths:
        return None
    file_system, latest_path = _resolve_hadoop_path(spark, max(manifest_paths))
    stream = file_system.open(latest_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def commit_manifest(
    spark: SparkSession, folder: str, version: int, manifest: Mapping[str, Any]
) -> None:
    """Commit an index version with a single rename, so that an interrupted run leaves the previous version intact."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(manifest).encode())
    finally:
        stream.close()
    _, final_path = _resolve_hadoop_path(
        spark, f"{folder}/manifest-{version:010d}.json"
    )
    if file_system.exists(final_path) or not file_system.rename(temp_path, final_path):
        raise RuntimeError(
            f"version {version} of the index in {folder} was committed by another writer"
        )
