"""Multiply by the covariance matrix of standardized sparse vectors without materializing it.

One pass over the patients computes the sparse Gram matrix of their features. It is split into a square grid of
partitions cached on the executors. Direction vectors are stored in *blocks*, one per stripe (range) of features. A
multiplication shuffles only the blocks: each is replicated to one grid row, and partial products are summed by column.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlab.functions.batches import SparseRows, list_sizes, split_batch
from wardlab.operators.scaling import FeatureSpace, to_sparse_rows
from wardlab.plans.parallel import repartition_small_scan, choose_task_count
from wardlab.plans.passes import Batches, map_with_model
from wardlab.plans.resident import CachedPartitions, resident
from wardlab.plans.storage import Measured, measure

# Approximate number of pairs of vector entries that a task multiplies at a time.
MAX_CELL_PAIRS = 1 << 22

STRIPE_SIZE = 256

# Per-partition limits: the approximate bytes of Gram matrix stored, and the number of stripe blocks received.
PART_BYTES = 64 << 20
PART_STRIPES = 128

# A block is a matrix with one row per feature. Three metadata columns precede the direction vectors: a flag (1 for a
# feature, 0 for padding in the last stripe), the standardization factor, and the mean-centering shift.
IS_FEATURE, FACTOR, SHIFT, DIRECTIONS = 0, 1, 2, 3

BLOCKS_SCHEMA = "stripe bigint, cells binary"
_STRIPES_SCHEMA = (
    "feature_index int, stripe bigint, offsets array<smallint>, products array<double>"
)


def read_blocks(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for stripe, data in zip(rows["stripe"].to_pylist(), rows["cells"]):
        yield stripe, np.frombuffer(data.as_buffer()).reshape(STRIPE_SIZE, -1)


def _blocks_to_batch(blocks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    rows = [{"stripe": stripe, "cells": block.tobytes()} for stripe, block in blocks]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"stripe": pa.int64(), "cells": pa.binary()})
    )


def map_blocks(
    blocks: DataFrame, model: np.ndarray, transform: Callable[..., np.ndarray]
) -> DataFrame:
    """Replace every block with `transform(model, stripe, block)`."""

    def transform_batches(model: np.ndarray, batches: Batches) -> Batches:
        for batch in batches:
            yield _blocks_to_batch(
                (stripe, transform(model, stripe, block))
                for stripe, block in read_blocks(batch)
            )

    return map_with_model(blocks, model, transform_batches, BLOCKS_SCHEMA)


def feature_blocks(
    space: FeatureSpace, start: Callable[[int, np.ndarray], np.ndarray]
) -> DataFrame:
    """Initialize one block per dictionary stripe by calling `start(stripe, block)` on its metadata columns."""

    def build_block(key: tuple[pa.Scalar, ...], features: pa.Table) -> pa.Table:
        stripe = key[0].as_py()
        block = np.zeros((STRIPE_SIZE, DIRECTIONS))
        metadata = np.column_stack(
            [np.ones(len(features)), features["factor"], features["shift"]]
        )
        block[features["feature_index"].to_numpy() % STRIPE_SIZE] = metadata
        return pa.table(_blocks_to_batch([(stripe, start(stripe, block))]))

    n = space.vectors.n_rows
    feature_metadata = space.dictionary.rows.selectExpr(
        f"feature_index div {STRIPE_SIZE} AS stripe",
        "feature_index",
        "coalesce(try_divide(1D, feature_std), 0D) AS factor",
        f"if(n_patients < {n} AND feature_std > 0, feature_mean / feature_std * sqrt({n} / {n - 1}), 0D) AS shift",
    )
    return feature_metadata.groupBy("stripe").applyInArrow(build_block, BLOCKS_SCHEMA)


def _group_into_stripes(
    row_indices: np.ndarray, col_indices: np.ndarray, products: np.ndarray
) -> pa.RecordBatch:
    """Group Gram matrix entries, already sorted by row and column, into one record per row and column stripe."""
    stripes, offsets = np.divmod(col_indices, STRIPE_SIZE)
    starts = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(stripes, prepend=-1)
    )
    bounds = np.append(starts, len(row_indices)).astype(np.int32)
    lists = {"offsets": offsets.astype(np.int16), "products": products}
    keys = {
        "feature_index": row_indices[starts].astype(np.int32),
        "stripe": stripes[starts],
    }
    return pa.record_batch(
        keys
        | {
            name: pa.ListArray.from_arrays(bounds, values)
            for name, values in lists.items()
        }
    )


def _gram_stripes(space: FeatureSpace) -> Measured:
    """Compute the Gram matrix: per feature and `stripe`, the `offsets` and summed `products` of co-occurring features.

    Features present in every patient are centered first, since their mean may far exceed their standard deviation.
    Their count is bounded by the number of entries in the sparsest vector.
    """
    dense_features = space.dictionary.rows.filter(
        col("n_patients") == space.vectors.n_rows
    )
    means = (
        dense_features.select("feature_index", "feature_mean")
        .toArrow()
        .sort_by("feature_index")
    )
    dense_indices = means["feature_index"].to_numpy()
    shifts = means["feature_mean"].to_numpy()

    def compute_upper_gram(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = to_sparse_rows(batch)
        values = rows.values.copy()
        indices = np.arange(len(rows.columns))
        values[np.isin(rows.columns, dense_indices)] -= np.tile(shifts, len(rows))
        features, columns = np.unique(rows.columns, return_inverse=True)
        n_pairs = np.cumsum(rows.sizes)[rows.rows] - indices
        by_column = np.argsort(columns, stable=True)
        products = []
        for gram_row, left_indices in enumerate(
            np.split(by_column, np.cumsum(np.bincount(columns))[:-1])
        ):
            counts = n_pairs[left_indices]
            right_indices = np.repeat(
                left_indices + counts - np.cumsum(counts), counts
            ) + np.arange(counts.sum())
            sums = np.bincount(
                columns[right_indices],
                np.repeat(values[left_indices], counts) * values[right_indices],
            )
            nonzero_cols = np.flatnonzero(sums)
            products.append(
                (np.full(len(nonzero_cols), gram_row), nonzero_cols, sums[nonzero_cols])
            )
        gram_row, gram_col, product = map(np.concatenate, zip(*products))
        return _group_into_stripes(features[gram_row], features[gram_col], product)

    def compute_partial_grams(batches: Batches) -> Batches:
        for batch in batches:
            chunk_ids = (
                np.cumsum(
                    list_sizes(batch["feature_indices"]).astype(np.int64) ** 2 // 2
                )
                // MAX_CELL_PAIRS
            )
            _, starts, sizes = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            yield from (
                compute_upper_gram(batch.slice(start, size))
                for start, size in zip(starts, sizes)
            )

    def sum_and_symmetrize(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        low, high = (stripe.as_py() * STRIPE_SIZE for stripe in key)
        tile = np.zeros((STRIPE_SIZE, STRIPE_SIZE))
        for batch in batches:
            entries = SparseRows(batch["offsets"], batch["products"])
            np.add.at(
                tile,
                (
                    batch["feature_index"].to_numpy()[entries.rows] - low,
                    entries.columns,
                ),
                entries.values,
            )
        outputs = (
            [(low, low, tile + np.triu(tile, 1).T)]
            if low == high
            else [(low, high, tile), (high, low, tile.T)]
        )
        for row_offset, col_offset, sums in outputs:
            rows, columns = sums.nonzero()
            yield _group_into_stripes(
                row_offset + rows, col_offset + columns, sums[rows, columns]
            )

    vectors = repartition_small_scan(
        space.vectors.rows.select("feature_indices", "feature_values"), "feature_values"
    )
    upper = vectors.mapInArrow(compute_partial_grams, _STRIPES_SCHEMA)
    tiles = upper.withColumn(
        "own_stripe", expr(f"feature_index div {STRIPE_SIZE}")
    ).groupBy("own_stripe", "stripe")
    return measure(tiles.applyInArrow(sum_and_symmetrize, _STRIPES_SCHEMA))


@dataclass(frozen=True)
class Covariance:
    """A Gram matrix in a `side` by `side` grid of partitions, with stripes assigned round-robin to rows and columns."""

    parts: CachedPartitions
    side: int
    n_patients: int

    def with_images(self, blocks: DataFrame) -> DataFrame:
        """Multiply the standardized Gram matrix by the direction vectors and append the result columns to each block.

        The covariance matrix equals the standardized Gram matrix minus the outer product of the shifts.
        """
        side, n_patients = self.side, self.n_patients

        def multiply_partition(products: pa.Table, block_rows: pa.Table) -> pa.Table:
            if not len(block_rows):
                return pa.table(_blocks_to_batch([]))
            inputs = dict(read_blocks(block_rows.sort_by("stripe")))
            scaled = np.vstack(
                [
                    block[:, [FACTOR]] * block[:, DIRECTIONS:]
                    for block in inputs.values()
                ]
            )
            partials = {}
            for stripe, start, size in zip(
                *np.unique(products["stripe"], return_index=True, return_counts=True)
            ):
                partials[stripe] = np.zeros((STRIPE_SIZE, scaled.shape[1]))
                for rows in split_batch(products.slice(start, size), 4 * STRIPE_SIZE):
                    stripes, offsets = np.divmod(
                        rows["feature_index"].to_numpy(), STRIPE_SIZE
                    )
                    tile = SparseRows(rows["offsets"], rows["products"]).dense(
                        STRIPE_SIZE
                    )
                    partials[stripe] += (
                        tile.T @ scaled[stripes // side * STRIPE_SIZE + offsets]
                    )
            # Diagonal partitions also emit the input blocks, which are distinguished from partial products by width.
            is_diagonal = block_rows["part"][0].as_py() % (side + 1) == 0
            return pa.table(
                _blocks_to_batch(
                    [*partials.items(), *(inputs.items() if is_diagonal else ())]
                )
            )

        def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums_by_width = {}
            for batch in batches:
                for stripe, matrix in read_blocks(batch):
                    sums_by_width[matrix.shape[1]] = (
                        sums_by_width.get(matrix.shape[1], 0) + matrix
                    )
            block = sums_by_width[max(sums_by_width)]
            product = sums_by_width.get(
                block.shape[1] - DIRECTIONS, np.zeros_like(block[:, DIRECTIONS:])
            )
            yield _blocks_to_batch(
                [
                    (
                        stripe,
                        np.hstack(
                            [block, product * block[:, [FACTOR]] / (n_patients - 1)]
                        ),
                    )
                ]
            )

        part = f"explode(sequence(int(stripe % {side} * {side}), int(stripe % {side} * {side} + {side - 1}))) AS part"
        partial_products = self.parts.meet(
            blocks.selectExpr("*", part), multiply_partition, BLOCKS_SCHEMA
        )
        return partial_products.groupBy("stripe").applyInArrow(
            sum_partials, BLOCKS_SCHEMA
        )


@contextmanager
def resident_covariance(space: FeatureSpace) -> Iterator[Covariance]:
    """Compute the Gram matrix and cache it on the executors until the context exits. Requires at least two patients."""
    stripes = _gram_stripes(space)
    n_partitions = choose_task_count(
        stripes.rows.sparkSession, stripes.n_bytes, PART_BYTES // 8, PART_BYTES
    )
    side = max(
        ceil(sqrt(n_partitions)),
        ceil(space.dictionary.n_rows / (STRIPE_SIZE * PART_STRIPES)),
    )
    part = f"int((feature_index div {STRIPE_SIZE}) % {side} * {side} + stripe % {side}) AS part"
    with resident(
        stripes.rows.selectExpr("*", part), side * side, "stripe"
    ) as partitions:
        yield Covariance(partitions, side, space.vectors.n_rows)
