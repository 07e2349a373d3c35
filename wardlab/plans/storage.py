"""Intermediate results that outlive executors. They all go to the folder named by `spark.checkpoint.dir`."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_LOOKUP_BYTES = 64 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wardlab-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, using `purpose` as the name prefix."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Log and return the output directory for an analysis's artifacts: `chosen` if given, otherwise a new path."""
    folder = chosen or new_folder_path(spark, "output")
    logging.getLogger(__name__).info("saving to %s", folder)
    return folder


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, using the Hadoop file system for its scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or []]


def write_version(writer: DataFrameWriter, folder: str, version: int) -> None:
    """Write Parquet to `folder/version`, overwriting any partial output. A `_SUCCESS` file marks it as complete."""
    writer = writer.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(f"{folder}/{version}")


def list_complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Return the versions that `write_version` completed, in ascending order."""
    dir_names = (
        marker.split("/")[-2] for marker in glob_paths(spark, f"{folder}/*/_SUCCESS")
    )
    return sorted(int(name) for name in dir_names if name.isdecimal())


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store_columns(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, so later scans benefit from column pruning."""
    path = new_folder_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return them with the aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


@contextmanager
def cached(stored: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed from its stored source."""
    try:
        yield stored.persist()
    finally:
        stored.unpersist()


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def lookup(self, *columns: str | Column) -> DataFrame:
        """Select `columns` for a join: broadcast if small enough, otherwise shuffled with AQE skew handling."""
        lookup_df = self.rows.select(*columns)
        return broadcast(lookup_df) if self.n_bytes <= MAX_LOOKUP_BYTES else lookup_df


def _byte_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that slightly overestimates a value's in-row size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _byte_size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType | BooleanType
    ):
        return f"24L + 8L * coalesce(array_size({value}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql("element", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, element) -> total + {element_size}), 8L)"
    if isinstance(data_type, StringType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(
        data_type, NumericType | BooleanType | TimestampType | TimestampNTZType
    ):
        return "8L"
    raise TypeError(f"cannot measure values of type {data_type.simpleString()}")


def _size_metrics(rows: DataFrame) -> dict[str, Column]:
    row_size = " + ".join(
        [
            "16L",
            *(
                _byte_size_sql(f"`{field.name}`", field.dataType)
                for field in rows.schema
            ),
        ]
    )
    return {
        "n_rows": expr("count(1)"),
        "n_bytes": expr(f"coalesce(sum({row_size}), 0)"),
    }


def measure_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[Measured, dict[str, Any]]:
    """Materialize `rows`, collecting their size and any additional metrics in the same pass."""
    checkpointed_df, metric_values = materialize_with_metrics(
        rows, **_size_metrics(rows), **metrics
    )
    return (
        Measured(checkpointed_df, metric_values["n_rows"], metric_values["n_bytes"]),
        metric_values,
    )


def measure(rows: DataFrame) -> Measured:
    """Materialize `rows`, measuring their size in the same pass."""
    return measure_with_metrics(rows)[0]


def measure_as_parquet(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[Measured, dict[str, Any]]:
    """Like `measure_with_metrics`, but writes to Parquet. Use this for iterative state that is self-joined.

    A checkpoint inherits its plan's size estimate. Each join multiplies that, until computing it stalls the planner.
    """
    observation, metrics = Observation(), _size_metrics(rows) | metrics
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    parquet_df = store_columns(observed_df, purpose)
    metric_values = observation.get
    return (
        Measured(parquet_df, metric_values["n_rows"], metric_values["n_bytes"]),
        metric_values,
    )
