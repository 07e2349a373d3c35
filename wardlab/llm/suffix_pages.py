"""Paged storage for suffix arrays, and the streaming merge used to scan and compact them.

A page is one row holding consecutive entries of a shard, with each field packed into bytes, which amortizes Spark's
per-row overhead over a thousand entries. Its key is its first `prefix`, which determines its shard and sort position.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_schema

from wardlab.llm.blocks import Batches, as_lists, sizes_to_offsets, run_offsets
from wardlab.llm.text import split_bytes

PAGE_ENTRIES = 1000
MERGED_PAGES = 32

_NUMERIC_DTYPES = {
    "batch": "<i4",
    "id": "<i8",
    "variant": "<i8",
    "start": "<i4",
    "n_windows": "<i4",
    "repeated": "?",
}
_PACKED_DTYPES = _NUMERIC_DTYPES | {"prefix_size": "<i4"}

PAGE_SCHEMA = from_arrow_schema(
    pa.schema(dict.fromkeys(["prefix", "prefixes", *_PACKED_DTYPES], pa.binary()))
)


def _pack(entries: pa.RecordBatch) -> pa.RecordBatch:
    bounds = np.append(np.arange(0, entries.num_rows, PAGE_ENTRIES), entries.num_rows)
    prefixes = entries["prefix"]
    entries = entries.append_column("prefix_size", pc.binary_length(prefixes))
    pages = {
        "prefix": prefixes.take(bounds[:-1]),
        "prefixes": pc.binary_join(as_lists(prefixes, np.diff(bounds)), b""),
    }
    for name, dtype in _PACKED_DTYPES.items():
        values = np.asarray(entries[name], dtype)
        pages[name] = split_bytes(values, bounds * values.itemsize).cast(pa.binary())
    return pa.record_batch(pages)


def _unpack(pages: pa.RecordBatch) -> pa.RecordBatch:
    def decode_column(name: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(pages[name].to_pylist()), _PACKED_DTYPES.get(name, np.uint8)
        )

    prefixes = split_bytes(
        decode_column("prefixes"), sizes_to_offsets(decode_column("prefix_size"))
    ).cast(pa.binary())
    return pa.record_batch(
        {name: decode_column(name) for name in _NUMERIC_DTYPES} | {"prefix": prefixes}
    )


def as_pages(entries: Batches) -> Batches:
    """Pack sorted entries into pages."""
    return (_pack(batch) for batch in entries if batch.num_rows)


def merge_pages(pages: Batches) -> Batches:
    """Merge key-ordered pages from multiple suffix arrays into sorted entries, keeping equal prefixes in one batch.

    No later page contains a prefix below the last key seen, so only about one page per array stays buffered.
    """
    pending = []
    for batch in pages:
        for start in range(0, batch.num_rows, MERGED_PAGES):
            chunk = batch[start : start + MERGED_PAGES]
            entries = pa.concat_batches([*pending, _unpack(chunk)]).sort_by("prefix")
            n_ready = pc.less(entries["prefix"], chunk["prefix"][-1]).true_count
            pending = [entries[n_ready:]]
            if n_ready:
                yield entries[:n_ready]
    yield from pending


def merge_arrays(pages: Batches) -> Batches:
    """Merge multiple paged suffix arrays into one, dropping entries known to duplicate an earlier entry."""
    return as_pages(
        entries.filter(pc.invert(entries["repeated"])) for entries in merge_pages(pages)
    )


def scan_arrays(pages: Batches, newest_batch: int, seed_length: int) -> Batches:
    """Yield the entries whose seed occurs in the newest batch and at least once more.

    Salted entries are not co-located with their seed, so they are passed through as well. Those marked `repeated` are
    emitted only if they belong to the newest batch.
    """
    for entries in merge_pages(pages):
        prefixes = entries["prefix"]
        is_new = np.asarray(entries["batch"]) == newest_batch
        bounds = run_offsets(
            sizes_to_offsets(np.asarray(pc.not_equal(prefixes[1:], prefixes[:-1])))
        )
        is_tied = np.repeat(
            (np.diff(bounds) > 1) & np.logical_or.reduceat(is_new, bounds[:-1]),
            np.diff(bounds),
        )
        is_salted = np.asarray(pc.binary_length(prefixes)) > seed_length
        yield entries.filter(
            np.where(np.asarray(entries["repeated"]), is_new, is_tied | is_salted)
        )
