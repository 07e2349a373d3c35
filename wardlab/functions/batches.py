"""NumPy helpers for array columns in Arrow record batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def list_sizes(lists: ListColumn) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists))


def flatten_lists(lists: ListColumn) -> np.ndarray:
    """Concatenate all lists into a flat NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def to_matrix(lists: ListColumn) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


class SparseRows:
    """Sparse matrix built from per-row lists of column indices and optional values, which default to 1."""

    def __init__(self, indices: ListColumn, values: ListColumn | None = None):
        self.sizes = list_sizes(indices)
        self.rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.columns = flatten_lists(indices).astype(np.intp)
        self.values = 1.0 if values is None else flatten_lists(values)

    def __len__(self) -> int:
        return len(self.sizes)

    def dense(self, n_cols: int) -> np.ndarray:
        matrix = np.zeros((len(self), n_cols))
        matrix[self.rows, self.columns] = self.values
        return matrix

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute `self @ matrix`, summing entries with duplicate indices."""
        return self._carry(matrix, self.columns, self.rows, len(self))

    def transposed_times(self, matrix: np.ndarray, n_cols: int) -> np.ndarray:
        """Compute `self.T @ matrix`, where `self` has `n_cols` columns."""
        return self._carry(matrix, self.rows, self.columns, n_cols)

    def _carry(
        self,
        matrix: np.ndarray,
        src_indices: np.ndarray,
        dst_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        sums = [
            np.bincount(dst_indices, column[src_indices] * self.values, size)
            for column in matrix.T
        ]
        return np.stack(sums, axis=1).astype(matrix.dtype, copy=False)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute row-wise log-probabilities that stay finite even when the probabilities would underflow."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def split_batch(batch: pa.RecordBatch, batch_size: int) -> list[pa.RecordBatch]:
    """Split a batch into consecutive slices of at most `batch_size` rows."""
    return [
        batch.slice(start, batch_size) for start in range(0, batch.num_rows, batch_size)
    ]


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of exactly `batch_size` rows; the last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + batch.num_rows) > batch_size:
            *full_batches, remainder = split_batch(
                pa.concat_batches(buffer), batch_size
            )
            yield from full_batches
            buffer = [remainder]
            n_buffered = remainder.num_rows
    if n_buffered:
        yield pa.concat_batches(buffer)


def pack_sets(lists: pa.ListArray) -> pa.BinaryArray:
    """Compress lists of 64-bit integers by sorting each list and encoding its deltas as base-128 varints."""
    values = flatten_lists(lists).astype(np.uint64)
    sizes = list_sizes(lists)
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    list_offsets = np.append(0, sizes.cumsum())
    if ((values[1:] < values[:-1]) & (row_ids[1:] == row_ids[:-1])).any():
        values = values[np.lexsort((values, row_ids))]
    deltas = np.diff(values, prepend=np.uint64(0))
    first_indices = list_offsets[:-1][sizes > 0]
    deltas[first_indices] = values[first_indices]
    lengths = (
        np.searchsorted(
            np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64), deltas, "right"
        )
        + 1
    )
    byte_offsets = np.append(0, lengths.cumsum())
    shifted = np.repeat(deltas, lengths) >> (
        7 * (np.arange(byte_offsets[-1]) - np.repeat(byte_offsets[:-1], lengths))
    ).view(np.uint64)
    data = (shifted & 127).astype(np.uint8) | (shifted > 127).view(np.uint8) << 7
    buffers = [
        None,
        pa.py_buffer(byte_offsets[list_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack_sets(packed: ListColumn) -> pa.ListArray:
    """Decode the output of `pack_sets` into lists sorted in ascending unsigned order."""
    data = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8)
    varint_ends = np.flatnonzero(data < 128)
    list_offsets = np.searchsorted(
        varint_ends, np.append(0, np.asarray(pc.binary_length(packed)).cumsum())
    )
    deltas = data[varint_ends].astype(np.uint64)
    lengths = np.diff(varint_ends, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        deltas[pending] = (
            deltas[pending] << 7 | data[varint_ends[pending] - offset_from_end] & 127
        )
    prefix_sums = np.append(np.uint64(0), deltas.cumsum())
    values = prefix_sums[1:] - np.repeat(
        prefix_sums[list_offsets[:-1]], np.diff(list_offsets)
    )
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), values.view(np.int64)
    )
