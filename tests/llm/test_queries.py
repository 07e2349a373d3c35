"""Test the report queries on generated and handcrafted tables. All credentials in this file are fake."""

import hashlib
import zlib

import duckdb
import pytest

from tests.llm import test_bpe, test_suffix_dedup, test_token_counts
from tests.llm.corpora import assert_rows_equal_unordered, read_table_rows, write_corpus
from wardlab.llm import queries, queries_sql
from wardlab.llm.__main__ import main
from wardlab.llm.tokenizer import TokenizerFile

REFERENCE_SQL = {
    queries.exact_dedup: queries_sql.EXACT_COPIES,
    queries.line_dedup: queries_sql.REPEATED_LINES,
    queries.decontamination: queries_sql.BENCHMARK_OVERLAP,
    queries.jaccard_join: queries_sql.NEAR_COPY_CLASSES,
    queries.centroid_clustering: queries_sql.NEAREST_CENTROIDS,
}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{medium_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    actual, expected = (
        table.sort_by(table.column_names[0])
        for table in (query(spark, medium_dir).toArrow(), expected)
    )
    assert (
        actual.schema.types == expected.schema.types
        and actual.to_pylist() == expected.to_pylist()
    )


def test_suffix_dedup_matches_reference(spark, small_dir):
    deduped_rows = test_suffix_dedup.reference_suffix_dedup(read_table_rows(small_dir))
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes),
        )
        for doc_id, n_bytes, spans, deduped_bytes in deduped_rows
    ]
    assert_rows_equal_unordered(queries.suffix_dedup(spark, small_dir), expected)


def test_language_id_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = read_table_rows(medium_dir, columns=("doc_id", "text", "lang"))
    held_out_labels = {
        doc_id: language
        for doc_id, _, language in rows
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    predictions = queries.language_id(spark, medium_dir).collect()
    assert {row.doc_id for row in predictions if row.held_out} == held_out_labels.keys()
    assert sum(
        row.lang_pred == held_out_labels.get(row.doc_id) for row in predictions
    ) >= 0.99 * len(held_out_labels)
    relabelled_rows = [
        (doc_id, text, "xx" if doc_id in held_out_labels else language)
        for doc_id, text, language in rows
    ]
    assert_rows_equal_unordered(
        queries.language_id(spark, write_corpus(tmp_path, relabelled_rows)), predictions
    )


def test_tokenizer_queries_match_reference(spark, small_dir):
    rows = read_table_rows(small_dir)
    expected_encodings = test_bpe.reference_round_trip(
        TokenizerFile.read("word_bpe_49k.json"), rows
    )
    assert_rows_equal_unordered(
        queries.bpe_round_trip(spark, small_dir),
        [row[:-1] for row in expected_encodings],
    )
    expected_counts = test_token_counts.reference_token_counts(
        TokenizerFile.read("byte_bpe_50k.json"), rows
    )
    assert_rows_equal_unordered(
        queries.token_counts(spark, small_dir),
        [(*row, row[-1] > 1024) for row in expected_counts],
    )


def test_secret_scan(spark, tmp_path):
    text = 'é token = "0123456789abcdef" and ghp_a8Kd03LmZq7Rt5Vb2Xn9Ws4Yc6'
    regex_spans = "assign:2:27,hex:11:27"
    actual_df = queries.secret_scan(
        spark, write_corpus(tmp_path, [(1, text, "en"), (2, None, None)])
    )
    assert_rows_equal_unordered(
        actual_df,
        [
            (1, 1, 0, 1, sha256(regex_spans.encode()), f"{regex_spans},tagged:33:63"),
            (2, 0, 0, 0, sha256(b""), ""),
        ],
    )


def test_license_scan_cli(spark, tmp_path):
    text = (
        "Under the MIT License or CC BY-NC, under the mit license. All rights reserved."
    )
    main(
        [
            "license_scan",
            write_corpus(tmp_path, [(1, text, "en"), (2, None, None)]),
            str(tmp_path),
        ]
    )
    assert_rows_equal_unordered(
        spark.read.parquet(f"{tmp_path}/license_scan"),
        [
            (1, 15, 3, 0, 8, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
            (2, 0, 0, None, None, "", "", 0.0),
        ],
    )
