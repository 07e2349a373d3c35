"""Multiply vectors by the exact Jaccard similarity matrix of two panels, within a single task.

Power iteration needs these products in every iteration, so the similarity matrix is never materialized. A pair of
panels is dictionary-encoded once for all its tiles. Sets are packed in *pairs* of equal size. The right block stores
membership flags for each common concept, one byte per pair, and a left set's overlap counts are the sum of its
concepts' flags. Both similarities of a pair are then fetched in one lookup. This is done one chunk of rows at a time,
so that each chunk is multiplied while it is still in the CPU cache.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlab.functions.batches import ListColumn, list_sizes, flatten_lists

# Maximum number of membership flags that can be summed in a 4-bit counter.
MAX_MARKS = 15

# Concepts shared by more than this fraction of left-right combinations are counted with flags, not posting lists.
COMMON_SHARE = 1 / 1024**2

# Maximum packed pairs per block, so that its membership flags fit in the CPU cache.
PAIRS_PER_BLOCK = 384

# Approximate number of similarities per chunk.
STRIP_CELLS = 1 << 15

# A tile uses a lookup table if all its possible similarities fit in this many rows (16-bit indices).
MAX_LOOKUP_SIZE = 1 << 16


class _Block:
    """A slice of `rows` in a `panel`, with their set `sizes`. `columns` maps common codes to columns, rare ones to 0."""

    def __init__(
        self,
        panel: int,
        rows: slice,
        sizes: np.ndarray,
        codes: np.ndarray,
        columns: np.ndarray,
    ):
        self.panel = panel
        self.rows = rows
        self.sizes = sizes
        self.n_codes = len(columns)
        self.n_columns = columns.max() + 1
        row_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        column_indices = columns[codes]
        is_common = column_indices > 0
        self.owners = row_indices[is_common]
        self.columns = column_indices[is_common]
        self.rare_owners = row_indices[~is_common]
        self.rare_codes = codes[~is_common]

    @cached_property
    def places(self) -> list[tuple[int, np.ndarray]]:
        """For each position, the first row with a common concept there and the columns from that row on (0 if none)."""
        counts = np.bincount(self.owners, minlength=len(self.sizes))
        offsets = counts.cumsum() - counts
        first_rows = np.searchsorted(
            np.maximum.accumulate(counts), np.arange(counts.max()), "right"
        )
        return [
            (
                first_row,
                self.columns.take(offsets[first_row:] + pos, mode="clip")
                * (counts[first_row:] > pos),
            )
            for pos, first_row in enumerate(first_rows.tolist())
        ]


class _ConceptIndex:
    """Inverted index of a right block: membership flags for common concepts and posting lists for rare ones."""

    def __init__(self, block: _Block):
        self.marks = np.zeros((block.n_columns, len(block.sizes) // 2), np.uint8)
        flat_indices = block.columns * self.marks.shape[1] + (block.owners >> 1)
        np.add.at(
            self.marks.ravel(),
            flat_indices,
            np.array([1, 16], np.uint8)[block.owners & 1],
        )
        self.lists = block.rare_owners[np.argsort(block.rare_codes)]
        self.lengths = np.bincount(block.rare_codes, minlength=block.n_codes)
        self.ends = self.lengths.cumsum()

    def overlaps(self, left: _Block) -> np.ndarray:
        """Return two overlap count matrices: the left sets against the first and the second set of each packed pair."""
        overlap_counts = np.zeros(
            (2, len(left.sizes), self.marks.shape[1]),
            np.min_scalar_type(left.sizes[-1]),
        )
        for start in range(0, len(left.places), MAX_MARKS):
            (base_row, columns), *remaining = left.places[start : start + MAX_MARKS]
            packed_counts = self.marks.take(columns, 0)
            for first_row, columns in remaining:
                packed_counts[first_row - base_row :] += self.marks.take(columns, 0)
            overlap_counts[0, base_row:] += packed_counts & 15
            overlap_counts[1, base_row:] += packed_counts >> 4
        n_matches = self.lengths[left.rare_codes]
        offsets = np.repeat(self.ends[left.rare_codes] - n_matches.cumsum(), n_matches)
        right_rows = self.lists[np.arange(len(offsets)) + offsets]
        left_rows = np.repeat(left.rare_owners, n_matches)
        flat_indices = np.ravel_multi_index(
            (right_rows & 1, left_rows, right_rows >> 1), overlap_counts.shape
        )
        np.add.at(overlap_counts.ravel(), flat_indices, overlap_counts.dtype.type(1))
        return overlap_counts


def _pair_rows_by_size(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by set size, with unpaired rows repeated as padding, and a mask excluding padding."""
    order = np.argsort(sizes, stable=True)
    counts = np.unique(sizes, return_counts=True)[1]
    pad_idx = counts.cumsum()[counts % 2 == 1]
    return np.insert(order, pad_idx, order[pad_idx - 1]), np.insert(
        np.ones(len(order), bool), pad_idx, False
    )


def _blocks(sets: list[ListColumn], block_size: int) -> Iterator[_Block]:
    """Split the sets of one or two panels into blocks that share the same concept encoding."""
    concepts = [flatten_lists(panel_sets) for panel_sets in sets]
    encoded = pc.dictionary_encode(np.concatenate(concepts))
    codes = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(panel_concepts) for panel_concepts in concepts])[:-1],
    )
    frequencies = [
        np.bincount(panel_codes, minlength=len(encoded.dictionary))
        for panel_codes in codes
    ]
    is_common = frequencies[0] * frequencies[-1] > COMMON_SHARE * len(sets[0]) * len(
        sets[-1]
    )
    columns = np.cumsum(is_common) * is_common
    for panel, (sizes, panel_codes) in enumerate(zip(map(list_sizes, sets), codes)):
        boundaries = np.arange(block_size, len(sizes), block_size)
        rows = (
            slice(start, start + block_size)
            for start in range(0, len(sizes), block_size)
        )
        block_args = zip(
            rows,
            np.split(sizes, boundaries),
            np.split(panel_codes, np.cumsum(sizes)[boundaries - 1]),
        )
        yield from (_Block(panel, *args, columns) for args in block_args)


def _build_similarity_lookup(totals: range, n_overlaps: int) -> np.ndarray:
    """Precompute a packed pair's two similarities to a set, indexed by (size total, second overlap, first overlap)."""
    overlaps = np.arange(n_overlaps)
    similarities = overlaps / np.maximum(np.array(totals)[:, None] - overlaps, 1)
    lookup = np.empty((len(totals), n_overlaps, n_overlaps, 2))
    lookup[..., 0], lookup[..., 1] = similarities[:, None, :], similarities[:, :, None]
    return lookup.reshape(-1, 2)


def _iter_similarity_chunks(
    overlaps: np.ndarray, sizes: np.ndarray, pair_sizes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of left rows with their similarities to all right rows. Set sizes must be sorted ascending."""
    chunk_size = max(STRIP_CELLS // (2 * len(pair_sizes)), 1)
    n_overlaps = int(overlaps.max()) + 1
    chunks = [
        slice(start, start + chunk_size) for start in range(0, len(sizes), chunk_size)
    ]
    totals = range(sizes[0] + pair_sizes[0], sizes[-1] + pair_sizes[-1] + 1)
    if len(totals) * n_overlaps**2 <= MAX_LOOKUP_SIZE:
        lookup = _build_similarity_lookup(totals, n_overlaps)
        indices = overlaps[1] * np.uint16(n_overlaps)
        indices += overlaps[0]
        for size_offsets in (sizes[:, None] - sizes[0], pair_sizes - pair_sizes[0]):
            if size_offsets.any():
                indices += (size_offsets * n_overlaps**2).astype(np.uint16)
        for rows in chunks:
            yield rows, lookup.take(indices[rows], 0, mode="wrap").reshape(
                -1, 2 * len(pair_sizes)
            )
    else:
        right_sizes = np.repeat(pair_sizes, 2).astype(float)
        for rows in chunks:
            similarities = np.stack(overlaps[:, rows], axis=2, dtype=float).reshape(
                -1, len(right_sizes)
            )
            similarities /= sizes[rows, None].astype(float) + right_sizes - similarities
            yield rows, similarities


def compute_weighted_sums(
    panels: list[pa.Table], values: list[np.ndarray], block_size: int
) -> list[np.ndarray]:
    """For each of two panels of non-empty sets, compute the similarity-weighted sums of the other panel's `values`.

    A single panel is compared with itself, excluding self-similarity. In each pair of blocks, the one with the smaller
    sets goes on the left, since it has fewer membership flags to sum.
    """
    orders, masks = zip(
        *(_pair_rows_by_size(list_sizes(panel["concepts"])) for panel in panels)
    )
    sets = [panel["concepts"].take(order) for panel, order in zip(panels, orders)]
    blocks = sorted(
        _blocks(sets, 2 * min(-(-block_size // 2), PAIRS_PER_BLOCK)),
        key=lambda block: block.sizes[-1],
    )
    inputs = [
        panel_values[order] * mask[:, None]
        for panel_values, order, mask in zip(values, orders, masks)
    ]
    sums = [np.zeros(panel_values.shape) for panel_values in inputs]
    for i, right in enumerate(blocks):
        index = _ConceptIndex(right)
        right_values = inputs[right.panel][right.rows]
        right_sums = np.zeros(right_values.T.shape)
        for left in (
            block
            for block in blocks[: i + 1]
            if block.panel != right.panel or len(panels) == 1
        ):
            left_values = inputs[left.panel][left.rows]
            left_sums = sums[left.panel][left.rows]
            for rows, similarities in _iter_similarity_chunks(
                index.overlaps(left), left.sizes, right.sizes[::2]
            ):
                if left is right:
                    np.fill_diagonal(similarities[:, rows], 0)
                else:
                    right_sums += left_values[rows].T @ similarities
                left_sums[rows] += similarities @ right_values
        sums[right.panel][right.rows] += right_sums.T
    return [
        panel_sums[mask][np.argsort(order[mask])]
        for panel_sums, order, mask in zip(sums, orders, masks)
    ]
