"""Cached, pre-partitioned tables for iterative algorithms, so that each iteration shuffles only its vectors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardlab.plans.storage import cached, materialize


@dataclass(frozen=True)
class CachedPartitions:
    """Cached rows partitioned by an integer `part` below `n_parts`. Each partition must fit in a task's memory."""

    rows: DataFrame
    n_parts: int

    def meet(
        self,
        other: DataFrame,
        cogroup_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `other` on `part`, shuffling only `other`.

        Calls `cogroup_fn(cached_rows, other_rows)` for every `part` present on either side.
        """
        other_grouped = (
            other.toDF(*other.columns)
            .repartitionById(self.n_parts, "part")
            .groupBy("part")
        )
        return (
            self.rows.groupBy("part")
            .cogroup(other_grouped)
            .applyInArrow(cogroup_fn, schema)
        )


@contextmanager
def in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows`. Until a cache is populated, Spark does not know its partitioning and reshuffles it."""
    with cached(rows) as cached_df:
        cached_df.write.format("noop").mode("overwrite").save()
        yield cached_df


@contextmanager
def resident(
    stored: DataFrame, n_parts: int, *order: str
) -> Iterator[CachedPartitions]:
    """Partition by `part`, sort each partition by `order`, and cache. Lost partitions are recomputed from `stored`."""
    with in_place(
        stored.repartitionById(n_parts, "part").sortWithinPartitions("part", *order)
    ) as cached_df:
        yield CachedPartitions(cached_df, n_parts)


@contextmanager
def routes(needs: DataFrame, key: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that replicates each row to every `part` that needs its `key`.

    `needs` is a routing table of distinct (`key`, `part`) pairs, which is cached and partitioned by the join key.
    Even a hot key used by every row has only one entry per `part`.
    """
    n_partitions = int(needs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpointed_df = materialize(needs.select(key, "part").toDF(key, "part"))
    with in_place(
        checkpointed_df.repartition(n_partitions, key).sortWithinPartitions(key)
    ) as routing_table:
        yield lambda rows: rows.join(routing_table, key)


def hash_partition_column(key: str, n_parts: int) -> Column:
    return expr(f"int(pmod(xxhash64(`{key}`), {n_parts})) AS part")


def lookup_values(
    keys: pa.Array | pa.ChunkedArray, table: pa.Table, key: str, columns: Sequence[str]
) -> np.ndarray:
    """Look up `keys` in `table` by `key`. Return a `(len(columns), len(keys))` array, with 0 for unmatched keys."""
    indices = np.asarray(
        pc.index_in(keys, table[key].combine_chunks()).fill_null(len(table))
    )
    return np.stack(
        [np.append(table[name].to_numpy(), 0.0)[indices] for name in columns]
    )
