"""Executor-side steps of suffix-array deduplication.

A *window* is a string of `min_length` bytes. Its *seed* is its minimizer, the `seed_length`-byte substring with the
smallest hash, so equal windows have the same seed. A sparse suffix array indexes only the suffixes that start with a
seed (Grabowski and Raniszewski, 2015); each entry represents the run of consecutive windows that share that seed.
A *piece* is the text covered by a run.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.pandas.types import from_arrow_schema

from wardlab.llm.blocks import (
    Batches,
    rows_to_batches,
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_text_size,
    rebatch_by_group,
)
from wardlab.llm.documents import COMPACT_KEY
from wardlab.llm.text import (
    PADDING,
    Texts,
    split_bytes,
    gram_hashes,
    mix64,
    window_minima,
)

DOCUMENT_KEY = ["batch", *COMPACT_KEY]

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_DOCUMENT_FIELDS = {"batch": pa.int32(), "id": pa.int64(), "variant": pa.int64()}
_RUN_FIELDS = _DOCUMENT_FIELDS | {"start": pa.int32(), "n_windows": pa.int32()}
_PIECE_ARROW_SCHEMA = pa.schema(
    _RUN_FIELDS | {"group": pa.int64(), "piece": pa.binary()}
)
_ROW_COUNT_FIELDS = {"doc_id": pa.int64(), "n_rows": pa.int64()}
_RESULT_ARROW_SCHEMA = pa.schema(
    _ROW_COUNT_FIELDS
    | {
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct(_SPAN_FIELDS)),
        "kept": pa.binary(),
    }
)

SUFFIX_SCHEMA = from_arrow_schema(
    pa.schema(_RUN_FIELDS | {"repeated": pa.bool_(), "prefix": pa.binary()})
)
TEXT_SCHEMA = from_arrow_schema(
    pa.schema(_DOCUMENT_FIELDS | _ROW_COUNT_FIELDS | {"text": pa.binary()})
)
PIECE_SCHEMA = from_arrow_schema(_PIECE_ARROW_SCHEMA)
REPEAT_SCHEMA = from_arrow_schema(pa.schema(_DOCUMENT_FIELDS | _SPAN_FIELDS))
RESULT_SCHEMA = from_arrow_schema(_RESULT_ARROW_SCHEMA)

STRIDE_BYTES = 1 << 19
CACHED_BYTES = 1 << 14
SEED_SLOTS = 1 << 23
WINDOWS_PER_SORT = 1 << 15
REMEMBERED = 1 << 17


def _get_document_keys(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY)))


def _with_document_keys(
    batch: pa.RecordBatch, indices: np.ndarray, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(indices) for name in DOCUMENT_KEY} | columns
    )


class _SeedFilter:
    """Approximate filter for duplicate seeds. False positives and false negatives affect only performance."""

    def __init__(self):
        self.taken = np.zeros(SEED_SLOTS, bool)
        self.n_seeds = 0

    def may_recur(self, seeds: np.ndarray) -> np.ndarray:
        """Record seeds, one per row, and flag those that share a hash slot with each other or with a recent seed."""
        if (n_seeds := self.n_seeds + len(seeds)) > SEED_SLOTS // 8:
            self.taken[:], n_seeds = False, len(seeds)
        slots = mix64(seeds.sum(axis=1)) % SEED_SLOTS
        sorted_slots = np.sort(slots)
        self.taken[sorted_slots[1:][sorted_slots[1:] == sorted_slots[:-1]]] = True
        is_candidate = self.taken[slots]
        self.taken[slots], self.n_seeds = True, n_seeds
        return is_candidate


class _PieceCache:
    """Per-task cache that maps recently seen pieces to their earliest location."""

    def __init__(self):
        self.earliest: dict[bytes, tuple] = {}

    def repeats(self, piece: bytes, location: tuple) -> bool:
        """Return whether the piece is cached at an earlier location, and record this location if it is not."""
        if len(self.earliest) > REMEMBERED:
            self.earliest.clear()
        if self.earliest.get(piece, location) < location:
            return True
        self.earliest[piece] = location
        return False


@dataclass(frozen=True)
class SuffixSampling:
    """Suffix sampling and matching for the given window and seed lengths, in bytes."""

    min_length: int
    seed_length: int

    def __post_init__(self):
        if self.seed_length % 8 or not 0 < self.seed_length <= self.min_length:
            raise ValueError(
                "seed_length must be a positive multiple of 8, and at most min_length"
            )

    def _seeds(self, packed_bytes: np.ndarray) -> np.ndarray:
        """Return the seed position of every window, computed in chunks that fit the CPU cache."""
        width = self.min_length - self.seed_length + 1
        positions = [np.zeros(0, np.int64)]
        for base in range(0, len(packed_bytes), CACHED_BYTES):
            chunk = packed_bytes[
                base : base + CACHED_BYTES + self.min_length - 8
            ].copy()
            positions.append(
                base
                + window_minima(
                    gram_hashes(chunk, self.seed_length // 8, step=8), width
                )
            )
        return np.concatenate(positions)

    def _runs(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, window counts and seed positions of the runs in each stride."""
        n_windows = np.maximum(texts.sizes - self.min_length + 1, 0)
        segment_sizes = np.stack(
            [n_windows, texts.sizes + len(PADDING) - n_windows], axis=1
        ).ravel()
        is_window_start = np.repeat(
            np.tile([True, False], len(n_windows)), segment_sizes
        )
        for base in range(0, len(is_window_start), STRIDE_BYTES):
            starts = np.flatnonzero(is_window_start[base : base + STRIDE_BYTES])
            seed_positions = self._seeds(
                texts.octets()[base : base + STRIDE_BYTES + self.min_length]
            )[starts]
            bounds = run_offsets(seed_positions)
            yield base + starts[bounds[:-1]], np.diff(bounds), base + seed_positions[
                bounds[:-1]
            ]

    def sample(self, batches: Batches) -> Batches:
        """Generate unsorted sparse suffix array entries from documents.

        An entry's `prefix` is its seed. Two equal seeds are enough to detect a tie, so further occurrences in a task
        are salted with a sequence number, which spreads a hot seed across all shards. Runs whose piece the task has
        seen at an earlier location need no search. They are merged if adjacent, salted too, and marked as `repeated`.
        """
        seed_filter = _SeedFilter()
        cache = _PieceCache()
        seed_counts = {}
        salt_counter = count()

        def assign_salt(seed: bytes, repeated: bool) -> bytes:
            if len(seed_counts) > REMEMBERED:
                seed_counts.clear()
            seed_counts[seed] = n_occurrences = seed_counts.get(seed, 0) + (
                not repeated
            )
            return (
                next(salt_counter).to_bytes(5) if repeated or n_occurrences > 2 else b""
            )

        for block in rebatch_by_text_size(batches):
            texts, doc_keys = Texts.of(block["text"]), _get_document_keys(block)
            data = texts.data.tobytes()
            for starts, n_windows, seed_positions in self._runs(texts):
                packed = texts.octets()[
                    seed_positions[:, None] + np.arange(0, self.seed_length, 8)
                ]
                seeds = split_bytes(
                    packed.ravel(), np.arange(len(starts) + 1) * self.seed_length
                ).cast(pa.binary())
                is_candidate = seed_filter.may_recur(packed)
                doc_indices, ends = (
                    texts.owners(starts),
                    starts + n_windows + self.min_length - 1,
                )
                offsets, repeated = starts - texts.starts[doc_indices], np.zeros(
                    len(starts), bool
                )
                runs = zip(
                    *(
                        column[is_candidate].tolist()
                        for column in (doc_indices, offsets, starts, ends)
                    )
                )
                hits = [
                    cache.repeats(data[start:end], (doc_keys[i], offset))
                    for i, offset, start, end in runs
                ]
                repeated[is_candidate] = hits
                salts = pa.array(
                    [
                        b"",
                        *map(assign_salt, np.asarray(seeds.filter(is_candidate)), hits),
                    ],
                    pa.binary(),
                )
                prefixes = pc.binary_join_element_wise(
                    seeds, salts.take(np.cumsum(is_candidate) * is_candidate), b""
                )
                bounds = run_offsets(doc_indices, np.where(repeated, -1, starts))
                yield _with_document_keys(
                    block,
                    doc_indices[bounds[:-1]],
                    start=offsets[bounds[:-1]].astype(np.int32),
                    n_windows=np.diff(sizes_to_offsets(n_windows)[bounds]).astype(
                        np.int32
                    ),
                    repeated=repeated[bounds[:-1]],
                    prefix=prefixes.take(bounds[:-1]),
                )

    def cut_pieces(self, batches: Batches, newest_batch: int) -> Batches:
        """Extract the pieces for each document's `ties` and assign a `group` key that co-locates equal windows.

        Pieces are grouped by seed, except that those of a hot seed are split into windows and grouped by window hash.
        A piece the task has already seen at an earlier location is a known duplicate and is shuffled without its text.
        """
        cache = _PieceCache()

        def extract(
            key: tuple,
            text: bytes,
            start: int,
            n_windows: int,
            group: int,
            is_hot: bool,
        ) -> Iterator[tuple]:
            piece = text[start : start + n_windows + self.min_length - 1]
            location = (*key, start)
            if cache.repeats(piece, location):
                if key[0] == newest_batch:
                    yield *location, n_windows, hash(location), None
                return
            if is_hot:
                for offset in range(start, start + n_windows):
                    yield from extract(
                        key,
                        text,
                        offset,
                        1,
                        crc32(text[offset : offset + self.min_length]),
                        False,
                    )
            else:
                yield *location, n_windows, group, piece

        def iter_pieces() -> Iterator[tuple]:
            for block in rebatch_by_text_size(batches):
                doc_keys = _get_document_keys(block)
                texts = block["text"].to_pylist()
                tie_columns = [
                    pc.list_parent_indices(block["ties"]),
                    *block["ties"].flatten().flatten(),
                ]
                for doc_index, *tie in zip(
                    *(np.asarray(column).tolist() for column in tie_columns)
                ):
                    yield from extract(doc_keys[doc_index], texts[doc_index], *tie)

        return rows_to_batches(iter_pieces(), _PIECE_ARROW_SCHEMA)

    def _later_equals(self, pieces: pa.Array, n_windows: np.ndarray) -> np.ndarray:
        """Flag windows that duplicate an earlier one by stable-sorting on all their bytes and comparing neighbours."""
        repeated = np.zeros(n_windows.sum(), bool)
        if len(repeated):
            texts = Texts.of(pieces)
            data = sliding_window_view(texts.data, self.min_length)[
                concat_ranges(texts.starts, n_windows)
            ]
            windows = pa.Array.from_buffers(
                pa.binary(self.min_length), len(data), [None, pa.py_buffer(data)]
            )
            order = pc.sort_indices(windows)
            sorted_windows = windows.take(order)
            repeated[
                np.asarray(
                    order[1:].filter(pc.equal(sorted_windows[1:], sorted_windows[:-1]))
                )
            ] = True
        return repeated

    def _repeated_windows(self, pieces: pa.RecordBatch) -> np.ndarray:
        """Flag duplicate windows in complete groups. Only groups with multiple distinct pieces need sorting."""
        n_windows = np.asarray(pieces["n_windows"])
        bounds = run_offsets(np.asarray(pieces["group"]))
        piece_ids = np.asarray(
            pc.dictionary_encode(pieces["piece"]).indices.fill_null(-1)
        )
        is_first = np.diff(np.maximum.accumulate(piece_ids), prepend=-1) > 0
        has_multiple_distinct = np.repeat(
            np.add.reduceat(is_first, bounds[:-1], dtype=int) > 1, np.diff(bounds)
        )
        to_sort = is_first & has_multiple_distinct
        repeated = np.repeat(~is_first, n_windows)
        repeated[to_sort.repeat(n_windows)] = self._later_equals(
            pieces["piece"].filter(to_sort), n_windows[to_sort]
        )
        return repeated

    def find_repeats(self, batches: Batches) -> Batches:
        """Yield the byte ranges covered by duplicate windows. Input pieces must be sorted by group and location."""
        for block, offsets in rebatch_by_group(batches, "group"):
            windows_per_group = np.add.reduceat(
                np.asarray(block["n_windows"]), offsets[:-1]
            )
            for group_slice in slice_by_size(windows_per_group, WINDOWS_PER_SORT):
                pieces = block[offsets[group_slice.start] : offsets[group_slice.stop]]
                n_windows, repeated = np.asarray(
                    pieces["n_windows"]
                ), self._repeated_windows(pieces)
                indices = np.repeat(np.arange(len(n_windows)), n_windows)
                starts, bounds = concat_ranges(
                    np.asarray(pieces["start"]), n_windows
                ), run_offsets(indices, repeated)
                first, last = (
                    endpoints[repeated[bounds[:-1]]]
                    for endpoints in (bounds[:-1], bounds[1:] - 1)
                )
                ends = starts[last] + self.min_length
                yield _with_document_keys(
                    pieces,
                    indices[first],
                    start=starts[first].astype("i4"),
                    end=ends.astype("i4"),
                )


def remove_repeats(batches: Batches) -> Batches:
    """Remove the byte ranges in `repeats` from each document. Ranges must be sorted and may overlap."""

    def iter_results() -> Iterator[tuple]:
        for block in rebatch_by_text_size(batches):
            columns = (block[name].to_pylist() for name in ("doc_id", "n_rows", "text"))
            for repeats, doc_id, n_rows, text in zip(block["repeats"], *columns):
                removed = []
                if repeats.is_valid:
                    starts, ends = map(np.asarray, repeats.values.flatten())
                    gaps = starts[1:] > ends[:-1]
                    removed = list(
                        zip(
                            starts[np.append(True, gaps)].tolist(),
                            ends[np.append(gaps, True)].tolist(),
                        )
                    )
                bounds = [
                    0,
                    *(offset for span in removed for offset in span),
                    len(text),
                ]
                cleaned_text = b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
                yield doc_id, n_rows, len(text), removed, cleaned_text

    return rows_to_batches(iter_results(), _RESULT_ARROW_SCHEMA, batch_rows=128)
