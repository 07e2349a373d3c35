import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    generate_text,
)
from wardlab.llm.exact_dedup import (
    ContentIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from wardlab.llm.hash_directory import HashDirectory

DUPLICATE_ROWS = [
    (doc_id, generate_text(doc_id % 40, 8).replace(" ", " " * (1 + doc_id % 3)))
    for doc_id in range(100)
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    ]


def test_find_exact_duplicates_matches_reference(spark, as_if_large):
    rows = [
        *DUPLICATE_ROWS,
        *EDGE_CASE_ROWS,
        (200, "a b"),
        (201, "a b"),
        (202, "A b"),
        *((300 + n, "hot") for n in range(60)),
    ]
    assert_rows_equal_unordered(
        find_exact_duplicates(make_documents_df(spark, rows)),
        reference_exact_dedup(rows),
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    index = ContentIndex(spark, str(tmp_path), bucket_bytes=100, key_bits=2)
    assert_rows_equal_unordered(
        index.insert(make_documents_df(spark, DUPLICATE_ROWS)).drop("row"),
        reference_exact_dedup(DUPLICATE_ROWS),
    )
    assert sorted(index.buckets) == [4, 5, 6, 7]


def test_reopened_index_grows_and_rewrites_only_affected_buckets(spark, tmp_path):
    def open_index():
        return ContentIndex(spark, str(tmp_path), bucket_bytes=1000)

    open_index().insert(make_documents_df(spark, DUPLICATE_ROWS[:5]))
    assert list(open_index().buckets) == [1]

    incremental_df = (
        open_index().insert(make_documents_df(spark, DUPLICATE_ROWS[5:])).drop("row")
    )
    assert_rows_equal_unordered(
        incremental_df,
        [row for row in reference_exact_dedup(DUPLICATE_ROWS) if row[0] >= 5],
    )
    buckets_before = open_index().buckets
    assert len(buckets_before) > 4 and all(
        state["n_bytes"] <= 1000 for state in buckets_before.values()
    )

    stale_index = open_index()
    open_index().insert(make_documents_df(spark, [(500, DUPLICATE_ROWS[0][1])]))
    assert (
        sum(
            state != buckets_before[bucket]
            for bucket, state in open_index().buckets.items()
        )
        == 1
    )
    assert open_index().entries(buckets_before).count() == 40
    with pytest.raises(RuntimeError, match="another writer"):
        stale_index.insert(make_documents_df(spark, DUPLICATE_ROWS[:1]))


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = HashDirectory([1])
    assert directory.split_overfull([1], np.array([5, 5, 1, 1]), 6) == {
        4: 5,
        5: 5,
        3: 2,
    }
    assert directory.slots.tolist() == [4, 5, 3, 3]
    directory.split(3)
    assert directory.slots.tolist() == [4, 5, 6, 7]


def test_keeps_one_copy_of_duplicates_and_preserves_columns(spark):
    deduplicated_df = drop_exact_duplicates(
        make_documents_df(spark, [(1, "ab"), (2, "a b"), (2, "a b"), (None, None)])
    )
    assert_rows_equal_unordered(
        deduplicated_df,
        [(2, "a b", *CLASHING_COLUMNS), (None, None, *CLASHING_COLUMNS)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
