"""Helpers for parallelizing small inputs and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) as a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently under the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], None]]:
    """Yield a function that submits actions to a background thread, one at a time.

    Each submission blocks until the previous action has succeeded. Exiting the context waits for the last action.
    """
    with ThreadPoolExecutor(1) as pool:
        futures = []

        def submit(action: Callable[[], Any]) -> None:
            if futures:
                futures.pop().result()
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))

        yield submit
        if futures:
            futures.pop().result()


def choose_task_count(spark: SparkSession, n_units: int, fewest: int, most: int) -> int:
    """Return a task count of one per core, adjusted so each task gets between `fewest` and `most` units of work."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, n_units // fewest),
        -(-n_units // most),
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are fewer partitions than cores, for small scans that are costly to process."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if df.rdd.getNumPartitions() < n_cores else df
