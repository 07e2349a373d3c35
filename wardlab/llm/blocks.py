"""Utilities for processing a partition in blocks of bounded size."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 19
MAX_SHARED_BYTES = 256 << 20

Batches = Iterator[pa.RecordBatch]


class BroadcastValue:
    """A size-checked broadcast object. Its class is pickled by value, so executors do not need this package."""

    def __init__(self, spark: SparkSession, value: Any):
        if len(pickled := cloudpickle.dumps(value)) > MAX_SHARED_BYTES:
            raise ValueError(
                f"a model of {len(pickled)} bytes is over the limit of {MAX_SHARED_BYTES} for a broadcast"
            )
        self._pickled = spark.sparkContext.broadcast(pickled)

    @cached_property
    def value(self) -> Any:
        return pickle.loads(self._pickled.value)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices, each totaling at most `target_size` plus the size of one item."""
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def text_slices(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> list[slice]:
    return slice_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches so that each holds about `target_bytes` bytes in its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], target_bytes)
    )


def release_memory() -> None:
    """Return freed memory to the OS. The process's allocators would otherwise retain it for reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing(func: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Wrap a partition function to call `release_memory` when it finishes.

    Spark reuses Python workers in rotation and may keep more workers than cores. Without this, each worker would
    retain the peak memory of its largest task, even while idle.
    """

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return run_and_release


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which maps a block of texts to one value per text."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays([func(texts[rows]) for rows in text_slices(texts)])
        release_memory()
        return values

    return arrow_udf(apply_in_blocks, return_type)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key_cols` so that no group spans batches. Yield each batch with its group offsets."""
    remainder = None
    for batch in batches:
        if batch.num_rows:
            rows = batch if remainder is None else pa.concat_batches([remainder, batch])
            offsets = run_offsets(*(np.asarray(rows[name]) for name in key_cols))[:-1]
            remainder = rows[offsets[-1] :]
            if len(offsets) > 1:
                yield rows[: offsets[-1]], offsets
    if remainder is not None:
        yield remainder, np.array([0, remainder.num_rows])


def as_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema, batch_rows: int = 8192
) -> Batches:
    """Convert row tuples to Arrow record batches of at most `batch_rows` rows."""
    while chunk := list(islice(rows, batch_rows)):
        yield pa.record_batch(
            [
                pa.array(column, field.type)
                for column, field in zip(zip(*chunk), schema)
            ],
            schema,
        )
