"""Test every analysis on empty tables and check its physical plans for operators that do not scale."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from wardlab.analyze import ANALYSES
from wardlab.queries import clustering, mortality, phenotyping, signals

QUERIES_REQUIRING_EXAMPLES = [
    mortality.mortality_prediction_job,
    mortality.mortality_learning_curves,
    mortality.mortality_count_classifier,
]
QUERIES = [
    query for query in ANALYSES.values() if query not in QUERIES_REQUIRING_EXAMPLES
]
FIXED_ROW_COUNTS = {
    phenotyping.phenotype_funnel: 10,
    phenotyping.cohort_overlap: 15,
    clustering.streaming_kmeans_step: 3,
    clustering.cluster_phenotype_table: 27,
    mortality.mortality_split_validation: 3,
    signals.best_network_confusion_matrix: 25,
    signals.seizure_learning_curves: 100,
}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables(spark, empty_dir, query, monkeypatch):
    materialized_dfs = []
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrameWriter.parquet

    def spy_checkpoint(df):
        materialized_dfs.append(df)
        return original_checkpoint(df)

    def spy_write(writer, path):
        materialized_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    result_df = query(spark, empty_dir)
    plan = "".join(
        df._jdf.queryExecution().sparkPlan().toString()
        for df in [*materialized_dfs, result_df]
    )
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(query, 0)


@pytest.mark.parametrize("query", QUERIES_REQUIRING_EXAMPLES)
def test_training_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(ValueError, match="need labelled examples"):
        query(spark, empty_dir)
