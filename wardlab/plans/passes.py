"""Primitives for one pass of a numerical algorithm: broadcast a model and aggregate the per-partition results."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, first

from wardlab.plans.storage import materialize_with_metrics

MAX_MODEL_BYTES = 256 << 20
FAN_IN = 16

Totals = tuple[np.ndarray, ...]
Batches = Iterator[pa.RecordBatch]

_PARTIAL_SCHEMA = "slot long, totals binary"


@dataclass(frozen=True)
class StoredModel:
    """A model serialized as a single `row` in shared storage. Tasks read it directly, bypassing the driver."""

    row: DataFrame
    n_bytes: int

    def fetch(self) -> Any:
        return pickle.loads(self.row.toArrow()["_model"][0].as_buffer())


def _model_size_bytes(model: Any) -> int:
    if isinstance(model, dict):
        return sum(map(_model_size_bytes, model.values()))
    return (
        sum(map(_model_size_bytes, model))
        if isinstance(model, tuple)
        else np.asarray(model).nbytes
    )


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast arrays, or tuples and dicts of arrays. Model size scales with feature count, not row count."""
    if (size := _model_size_bytes(model)) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {size} bytes is over the limit of {MAX_MODEL_BYTES}; use fewer features"
        )
    return spark.sparkContext.broadcast(model)


def _sum_partials(partials: Iterable[Totals]) -> Totals | None:
    totals = None
    for partial in partials:
        totals = (
            partial
            if totals is None
            else tuple(a + b for a, b in zip(totals, partial, strict=True))
        )
    return totals


def _sum_serialized_partials(partials: pa.Table) -> Totals | None:
    return _sum_partials(
        pickle.loads(payload.as_buffer())
        for payload in partials.sort_by("slot")["totals"]
    )


def serialize_totals(totals: Totals) -> bytes:
    return pickle.dumps(totals, pickle.HIGHEST_PROTOCOL)


def _stored(slot: int, totals: Totals) -> pa.RecordBatch:
    return pa.record_batch({"slot": [slot], "totals": [serialize_totals(totals)]})


def map_with_broadcast(
    rows: DataFrame, broadcast: Broadcast, run: Callable[..., Batches], schema: Any
) -> DataFrame:
    """Like `map_with_model`, but takes a broadcast so a loop can destroy it once the result is no longer needed."""
    return rows.mapInArrow(
        lambda batches: run(
            broadcast.value, (batch for batch in batches if batch.num_rows)
        ),
        schema,
    )


def map_with_model(
    rows: DataFrame, model: Any, run: Callable[[Any, Batches], Batches], schema: Any
) -> DataFrame:
    """Apply `run(model, batches)` to the non-empty Arrow batches of each partition, without a shuffle."""
    return map_with_broadcast(
        rows, broadcast_model(rows.sparkSession, model), run, schema
    )


def apply_model(
    rows: DataFrame,
    model: Any,
    batch_fn: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: Any,
) -> DataFrame:
    """Apply `batch_fn(model, batch)` to each non-empty Arrow batch of `rows`, without a shuffle."""
    return map_with_model(
        rows,
        model,
        lambda local_model, batches: (
            batch_fn(local_model, batch) for batch in batches
        ),
        schema,
    )


def _reduce_to_fan_in(
    partials: DataFrame, n_slots: int, fan_in: int
) -> tuple[DataFrame, int]:
    """Merge partial sums until at most `fan_in` slots remain. Return the merged sums and the slot count."""

    def merge_group(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_stored(key[0].as_py(), _sum_serialized_partials(partials))]
        )

    while n_slots > fan_in:
        n_slots = -(-n_slots // fan_in)
        by_parent = partials.withColumn(
            "parent", expr(f"int(slot div {fan_in})")
        ).repartitionById(n_slots, "parent")
        partials = by_parent.groupBy("parent").applyInArrow(
            merge_group, _PARTIAL_SCHEMA
        )
    return partials, n_slots


def tree_sum(
    partials: DataFrame, n_slots: int, fan_in: int = FAN_IN, to_root: bool = False
) -> Totals | None:
    """Sum serialized `totals` by tree reduction, or return None if there are no rows.

    Each row must have a unique `slot` below `n_slots`. Partial sums are merged in a fixed order, at most `fan_in` at
    a time, which bounds memory per process and makes floating-point results reproducible. With `to_root`, a single
    task performs the final merge and only its result is collected. The input must then be fully cached, or that task
    would compute every partition itself.
    """

    def merge_at_root(batches: Batches) -> Batches:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            yield _stored(0, _sum_serialized_partials(pa.Table.from_batches(non_empty)))

    partials, n_slots = _reduce_to_fan_in(partials, n_slots, fan_in)
    if to_root and n_slots > 1:
        partials = partials.coalesce(1).mapInArrow(merge_at_root, _PARTIAL_SCHEMA)
    return _sum_serialized_partials(partials.toArrow())


def _sum_and_store_model(
    partials: DataFrame, n_slots: int, fan_in: int, update_fn: Callable[[Totals], tuple]
) -> tuple | None:
    def merge_and_update(batches: Batches) -> Batches:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            model, *extras = update_fn(
                _sum_serialized_partials(pa.Table.from_batches(non_empty))
            )
            yield pa.record_batch(
                {
                    "_model": [serialize_totals(model)],
                    "others": [serialize_totals((_model_size_bytes(model), *extras))],
                }
            )

    partials, n_slots = _reduce_to_fan_in(partials, n_slots, fan_in)
    model_df = (partials.repartition(1) if n_slots > 1 else partials).mapInArrow(
        merge_and_update, "_model binary, others binary"
    )
    checkpointed_df, metrics = materialize_with_metrics(
        model_df, others=first("others")
    )
    if metrics["others"] is None:
        return None
    n_bytes, *extras = pickle.loads(metrics["others"])
    return StoredModel(checkpointed_df.select("_model"), n_bytes), *extras


def sum_partitions(
    rows: DataFrame,
    model: Any,
    report: Callable[[Any, Batches], Iterable[Totals]],
    fan_in: int = FAN_IN,
    update_fn: Callable[[Totals], tuple] | None = None,
) -> tuple | None:
    """Run `report(model, batches)` on each partition of materialized `rows` and `tree_sum` the yielded array tuples.

    The fan-in is reduced for large models. If given, `update_fn` runs in a task and maps the sum to a tuple of the
    next model and a few small extra values. Only the extras are collected, and the result is `(StoredModel, *extras)`.
    That `StoredModel` can be the `model` of a later pass over a few large rows, where it is cross-joined to each row.
    """
    is_stored = isinstance(model, StoredModel)
    n_slots = rows.rdd.getNumPartitions()
    broadcast = broadcast_model(rows.sparkSession, () if is_stored else model)
    fan_in = max(
        2,
        min(
            fan_in,
            MAX_MODEL_BYTES
            // max(model.n_bytes if is_stored else _model_size_bytes(model), 1),
        ),
    )
    if is_stored:
        rows = rows.crossJoin(model.row.hint("shuffle_replicate_nl"))

    def compute_partial_sum(batches: Batches) -> Batches:
        local_model = broadcast.value
        non_empty = (batch for batch in batches if batch.num_rows)
        if is_stored:
            if (first_batch := next(non_empty, None)) is None:
                return
            local_model = pickle.loads(first_batch["_model"][0].as_buffer())
            non_empty = chain([first_batch], non_empty)
        totals = _sum_partials(report(local_model, non_empty))
        if totals is not None:
            yield _stored(TaskContext.get().partitionId(), totals)

    try:
        partials = rows.mapInArrow(compute_partial_sum, _PARTIAL_SCHEMA)
        return (
            _sum_and_store_model(partials, n_slots, fan_in, update_fn)
            if update_fn
            else tree_sum(partials, n_slots, fan_in)
        )
    finally:
        broadcast.destroy()
