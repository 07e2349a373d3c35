"""Property-based tests comparing executor-side helpers with pure Python reference implementations."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_into_words
from wardlab.llm.blocks import BroadcastValue, slice_by_size, rebatch_by_group
from wardlab.llm.text import Words, window_minima

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.none() | st.text() | st.text("aA é.", max_size=40), max_size=8))
def test_words_match_reference_and_hash_consistently(texts):
    words = Words.of(pa.array([None, *texts], pa.string())[1:])
    expected = [split_into_words(text) for text in texts]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert (
        words.counts.tolist() == [*map(len, expected)]
        and words.values().to_pylist() == flat_words
    )
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@deterministic_settings
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12))
def test_window_minima_returns_first_index_on_ties(values, width):
    expected = [
        start + np.argmin(values[start : start + width])
        for start in range(len(values) - width + 1)
    ]
    assert window_minima(np.array(values, np.uint64) << 32, width).tolist() == expected


@deterministic_settings
@given(st.lists(st.integers(0, 30), max_size=30))
def test_slice_by_size_covers_all_rows_in_bounded_chunks(sizes):
    chunks = [sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, int), 20)]
    assert sum(chunks, []) == sizes and all(sum(chunk[:-1]) <= 20 for chunk in chunks)


@deterministic_settings
@given(st.lists(st.integers(0, 6), max_size=40).map(sorted), st.integers(1, 9))
def test_rebatch_by_group_never_splits_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, "key")
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [list(group) for _, group in groupby(keys)]


def test_broadcast_rejects_oversized_value(monkeypatch):
    monkeypatch.setattr("wardlab.llm.blocks.MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="over the limit"):
        BroadcastValue(None, bytes(100))
