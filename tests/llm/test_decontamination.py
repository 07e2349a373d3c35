import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    generate_text,
    positions_to_spans,
    read_table_rows,
    split_into_words,
)
from wardlab.llm.decontamination import drop_contaminated, find_contamination

ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items, width=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_into_words(text):
            for start in range(max(len(words) - width + 1, 1)):
                item_ids_by_ngram[tuple(words[start : start + width])].add(
                    "" if item_id is None else str(item_id)
                )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_into_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), positions_to_spans(
            matched_positions
        ), sorted(matched_ids), bool(matched_positions)


def test_matches_reference_on_stored_and_edge_case_rows(spark, small_dir):
    edge_case_items = [
        (900, None),
        (901, "..."),
        (None, generate_text("one", 12)),
        (902, "😀 İΣ X"),
        (902, generate_text("twice", 10)),
    ]
    rows = [*read_table_rows(small_dir), *EDGE_CASE_ROWS]
    items = [
        *read_table_rows(small_dir, "benchmark", ("item_id", "text")),
        *edge_case_items,
        *edge_case_items,
    ]
    expected = list(reference_contamination(rows, items))
    assert 5 < sum(row[-1] for row in expected) < len(rows) / 2
    assert_rows_equal_unordered(
        find_contamination(
            make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize(("width", "gram"), [(10, 6), (10, 1), (7, 9)])
def test_matches_reference_with_frequent_ngram_ties(spark, as_if_large, width, gram):
    rng = random.Random(width + gram)
    rows = [
        (doc_id, " ".join(rng.choices("aB", k=rng.randint(0, 60))))
        for doc_id in range(120)
    ]
    items = [
        (size, ", ".join(rng.choices("Ab", k=size)))
        for size in (5, 6, 8, 9, 10, 11, 25)
    ] + [(1, "a " * 30)]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, ITEM_SCHEMA),
        width,
        gram,
    )
    assert_rows_equal_unordered(result_df, reference_contamination(rows, items, width))


def test_nine_word_overlap_is_below_contamination_threshold(spark):
    rows = [
        (1, generate_text("item", 9) + " end"),
        (1, generate_text("item", 10).upper().replace("É", "é").replace("Ö", "ö")),
    ]
    benchmark_df = make_documents_df(
        spark, [(7, generate_text("item", 30))], ITEM_SCHEMA
    )
    clean_df = drop_contaminated(
        make_documents_df(spark, [*rows, (None, None)]), benchmark_df
    )
    assert_rows_equal_unordered(
        clean_df, [(*rows[0], *CLASHING_COLUMNS), (None, None, *CLASHING_COLUMNS)]
    )


def test_handles_empty_tables(spark):
    items, rows = [(1, "a b")], [(2, "a b")]
    assert (
        find_contamination(
            make_documents_df(spark, []), make_documents_df(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal_unordered(
        find_contamination(
            make_documents_df(spark, rows), make_documents_df(spark, [], ITEM_SCHEMA)
        ),
        reference_contamination(rows, []),
    )


def test_handles_long_repetitive_documents_and_items(spark):
    rows = [
        (1, "0 " * 10**6 + "end"),
        (2, "start " + "0, 1, " * 10**5),
        (3, "0 " * 9 + "x " + "0 " * 10 + "x 0"),
    ]
    items = [(7, "0 " * 2000), (8, "1 0 " * 1000)]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal_unordered(result_df, reference_contamination(rows, items))


def test_handles_skew_from_boilerplate_shared_by_items_and_documents(
    spark, as_if_large
):
    items = [
        (item_id, f"q{item_id} {generate_text('instruction', 11)} a{item_id}")
        for item_id in range(2000)
    ]
    rows = [
        (doc_id, f"d{doc_id} {generate_text('instruction', 9 + doc_id % 3)} e{doc_id}")
        for doc_id in range(2000)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
    )
    expected = [
        (*row[:4], ",".join(row[4])) for row in reference_contamination(rows, items)
    ]
    assert_rows_equal_unordered(
        result_df.selectExpr(*result_df.columns[:4], "array_join(item_ids, ',')"),
        expected,
    )
