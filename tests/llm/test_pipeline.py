"""Test the pipeline on a synthetic corpus with a test case injected for each stage."""

import corpus_pipeline
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    write_corpus,
)
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_language_id import LABELLED_SCHEMA, generate_language_text
from wardlab.llm.storage import stage
from wardlab.llm.tokenizer import TokenizerFile

CLEAN_ROWS = [
    (doc_id, generate_language_text("xy"[doc_id % 2], doc_id, 200), "xy"[doc_id % 2])
    for doc_id in range(30)
]
BENCHMARK_ITEM = generate_language_text("x", "item", 25)
BAD_ROWS_BY_STAGE = {
    "language_id": [(50, None, "x"), (51, "123 456", None)],
    "exact_dedup": [
        (52, CLEAN_ROWS[0][1].replace(" ", "\n"), None),
        CLEAN_ROWS[1],
        (None, CLEAN_ROWS[2][1], "x"),
    ],
    "near_dedup": [(53, f"{CLEAN_ROWS[3][1]} and more", "y")],
    "decontamination": [
        (54, f"{generate_language_text('x', 'leak')} {BENCHMARK_ITEM[20:120]}", "x")
    ],
}
ROWS = [*CLEAN_ROWS, *(row for rows in BAD_ROWS_BY_STAGE.values() for row in rows)]


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [], [(1, BENCHMARK_ITEM)])
    docs_df = make_documents_df(spark, ROWS, LABELLED_SCHEMA)
    expected = list(ROWS)
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        for row in BAD_ROWS_BY_STAGE[stage_name]:
            expected.remove(row)
        docs_df = stage(transform(spark, docs_df, corpus_dir), stage_name)
        assert docs_df.columns == ["doc_id", "text", "lang", *CLASHING_COLUMNS]
        assert_rows_equal_unordered(
            docs_df, [(*row, *CLASHING_COLUMNS) for row in expected]
        )


def test_run_encodes_clean_documents_and_handles_edge_cases(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        [*ROWS, *((*row, "z") for row in EDGE_CASE_ROWS)],
        [(1, BENCHMARK_ITEM)],
    )
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    expected = reference_round_trip(
        TokenizerFile.read("word_bpe_49k.json"), [row[:2] for row in CLEAN_ROWS]
    )
    assert_rows_equal_unordered(encoded_df.filter("doc_id BETWEEN 0 AND 100"), expected)
    assert_rows_equal_unordered(
        encoded_df.filter("doc_id IN (101, 106, 108, 109)").select("doc_id"),
        [[106], [108], [109], [109]],
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
