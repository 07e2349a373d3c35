"""Tests for the streaming merge of paged suffix arrays, compared with a full sort of their entries."""

from collections import Counter
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema

from tests.llm.test_blocks import deterministic_settings
from wardlab.llm import suffix_pages
from wardlab.llm.suffix_arrays import SUFFIX_SCHEMA

# (prefix, repeated) pairs for a seed length of one byte. Longer prefixes have a number appended to the seed.
ENTRY_KINDS = [
    *((bytes([byte]), False) for byte in b"\0abc\xff"),
    (b"a1", False),
    (b"b2", True),
    (b"z3", False),
]
ARRAYS = st.lists(
    st.lists(st.sampled_from(ENTRY_KINDS), max_size=12).map(sorted),
    min_size=1,
    max_size=4,
)

patch_small_pages = patch.multiple(suffix_pages, PAGE_ENTRIES=3, MERGED_PAGES=2)


def make_entries_and_pages(arrays):
    schema = to_arrow_schema(SUFFIX_SCHEMA)
    entries = []
    pages = []
    for batch, array in enumerate(arrays):
        rows = (
            (batch, 2**62 + i, -i, i, 1, repeated, prefix)
            for i, (prefix, repeated) in enumerate(array)
        )
        batch_entries = [dict(zip(schema.names, row)) for row in rows]
        entries += batch_entries
        pages += suffix_pages.as_pages(
            [pa.RecordBatch.from_pylist(batch_entries, schema)]
        )
    table = pa.Table.from_batches(pages, to_arrow_schema(suffix_pages.PAGE_SCHEMA))
    return entries, table.sort_by("prefix").to_batches(5)


def flatten_batches(batches):
    return [entry for batch in batches for entry in batch.to_pylist()]


def sort_by_position(entries):
    return sorted(entries, key=lambda entry: (entry["batch"], entry["start"]))


@patch_small_pages
@deterministic_settings
@given(ARRAYS)
def test_merge_is_sorted_and_drops_only_repeated_entries(arrays):
    entries, pages = make_entries_and_pages(arrays)
    merged = flatten_batches(suffix_pages.merge_pages(suffix_pages.merge_arrays(pages)))
    assert merged == sorted(merged, key=lambda entry: entry["prefix"])
    assert sort_by_position(merged) == [
        entry for entry in entries if not entry["repeated"]
    ]


@patch_small_pages
@deterministic_settings
@given(ARRAYS)
def test_scan_finds_matching_prefixes_across_pages_and_arrays(arrays):
    (entries, pages), latest_batch = make_entries_and_pages(arrays), len(arrays) - 1
    counts = Counter(entry["prefix"] for entry in entries)
    new_prefixes = dict(arrays[-1])

    def is_expected(entry):
        if entry["repeated"]:
            return entry["batch"] == latest_batch
        return len(entry["prefix"]) > 1 or (
            entry["prefix"] in new_prefixes and counts[entry["prefix"]] > 1
        )

    assert sort_by_position(
        flatten_batches(suffix_pages.scan_arrays(pages, latest_batch, seed_length=1))
    ) == [*filter(is_expected, entries)]
