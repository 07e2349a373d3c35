"""Verify results are correct when one task in each staged step fails after producing its output and is retried."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm import test_centroids, test_importance
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    write_corpus,
)
from tests.llm.test_bpe import reference_round_trip
from tests.llm.test_pipeline import CLEAN_ROWS, BENCHMARK_ITEM, ROWS
from tests.llm.test_simhash import reference_groups
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from wardlab.llm.simhash import find_simhash_copies
from wardlab.llm.suffix_dedup import remove_repeated_passages
from wardlab.llm.tokenizer import TokenizerFile
from wardlab.plans.storage import store_columns


@pytest.fixture(autouse=True)
def losing_tasks(spark, monkeypatch):
    n_retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == task_context.attemptNumber() == 0:
            raise OSError("made-up loss of a machine")
        n_retries.add(task_context.attemptNumber())

    def store_with_task_failure(df, purpose):
        return store_columns(df.mapInArrow(fail_first_attempt, df.schema), purpose)

    monkeypatch.setattr("wardlab.llm.storage.store_columns", store_with_task_failure)
    yield
    assert n_retries.value


def test_pipeline_recovers_from_task_failure(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, ROWS, [(1, BENCHMARK_ITEM)])
    )
    assert_rows_equal_unordered(
        encoded_df,
        reference_round_trip(
            TokenizerFile.read("word_bpe_49k.json"), [row[:2] for row in CLEAN_ROWS]
        ),
    )


def test_suffix_dedup_recovers_from_task_failure(spark):
    assert_rows_equal_unordered(
        remove_repeated_passages(make_documents_df(spark, EDGE_CASE_ROWS), n_batches=2),
        reference_suffix_dedup(EDGE_CASE_ROWS),
    )


def test_simhash_dedup_recovers_from_task_failure(spark):
    assert_rows_equal_unordered(
        find_simhash_copies(make_documents_df(spark, EDGE_CASE_ROWS)),
        reference_groups(EDGE_CASE_ROWS),
    )


def test_importance_ranking_recovers_from_task_failure(spark, medium_dir):
    test_importance.test_the_report_on_stored_documents(spark, medium_dir)


def test_centroid_clustering_recovers_from_task_failure(spark, medium_dir):
    test_centroids.test_the_report_on_stored_embeddings(spark, medium_dir)
