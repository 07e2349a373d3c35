import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TIED_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    sort_in_corpus_order,
    positions_to_spans,
    read_table_rows,
)
from wardlab.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(rows, window_size=3):
    seen, results = set(), {}
    for doc_id, text in sort_in_corpus_order(rows):
        lines = text.split("\n") if text else []
        nonblank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed_indices = set()
        for start in range(len(nonblank_lines) - window_size + 1):
            line_indices, window = zip(*nonblank_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(line_indices)
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(removed_indices),
            positions_to_spans(removed_indices),
        )
    return [results[row] for row in rows]


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (2, "x\na\n\n b\r\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz"),
        (4, "q\nq\nq\nq"),
    ]
    assert_rows_equal_unordered(
        remove_repeated_lines(make_documents_df(spark, rows)),
        [
            (1, "a\nb\nc\nd", 4, 0, []),
            (2, "x\n\ny", 7, 4, [(1, 2), (3, 6)]),
            (3, "a\nb\nz", 3, 0, []),
            (4, "q", 4, 3, [(1, 4)]),
        ],
    )


@pytest.mark.parametrize("size", [1, 3])
def test_against_brute_force(spark, small_dir, as_if_large, size):
    rng = random.Random(size)
    lines = ["a", "b ", "c", "d", "é", "f", "g", ""]
    random_rows = [
        (1000 + i, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for i in range(80)
    ]
    rows = [
        *read_table_rows(small_dir)[:100],
        *random_rows,
        (2000, "\n".join(rng.choices(lines, k=50_000))),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal_unordered(
        remove_repeated_lines(make_documents_df(spark, rows), size),
        reference_line_dedup(rows, size),
    )


def test_doc_id_ties_are_broken_by_text_hash(spark):
    expected = reference_line_dedup(TIED_ROWS)
    assert sum(not row[3] for row in expected) == len(TIED_ROWS) / 3
    assert_rows_equal_unordered(
        remove_repeated_lines(make_documents_df(spark, TIED_ROWS)), expected
    )


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
