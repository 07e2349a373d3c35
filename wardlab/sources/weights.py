"""Read and write network weights as a table with one row per tensor, named `<network>.<layer>.<role>`.

A model directory holds numbered versions of that table, so an interrupted write leaves the previous model loadable.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlab.plans.storage import list_complete_versions, write_version
from wardlab.sources.tables import get_schema_ddl

Weights = dict[str, np.ndarray]


def load_weights(tensors: DataFrame, network: str) -> Weights:
    """Collect a network's tensors, keyed by `<layer>.<role>`. Their size depends on the architecture, not the data."""
    prefix = f"{network}."
    table = tensors.filter(col("tensor_name").startswith(prefix)).toArrow()
    if not table.num_rows:
        raise ValueError(f"no saved tensors for the network {network!r}")
    return {
        name.as_py()
        .removeprefix(prefix): np.asarray(values.values)
        .reshape(dims.as_py())
        for name, dims, values in zip(
            table["tensor_name"], table["dims"], table["weights"]
        )
    }


def read_weights(spark: SparkSession, path: str, network: str) -> Weights:
    """Read the latest complete version in a model directory. `path` may also be an unversioned tensor table."""
    if versions := list_complete_versions(spark, path):
        path = f"{path}/{versions[-1]}"
    return load_weights(
        spark.read.schema(get_schema_ddl("network_weights")).parquet(path), network
    )


def write_weights(
    spark: SparkSession, path: str, network: str, weights: Weights
) -> None:
    """Write a network's weights as the next version in a model directory. Versions start at 0."""
    table = pa.table(
        {
            "tensor_name": [f"{network}.{name}" for name in weights],
            "dims": pa.array(
                [tensor.shape for tensor in weights.values()], pa.list_(pa.int32())
            ),
            "weights": pa.array(
                [tensor.astype(np.float32).ravel() for tensor in weights.values()]
            ),
        }
    )
    writer = (
        spark.createDataFrame(table)
        .coalesce(1)
        .write.option("parquet.enable.dictionary", False)
    )
    write_version(
        writer, path, max(list_complete_versions(spark, path), default=-1) + 1
    )
