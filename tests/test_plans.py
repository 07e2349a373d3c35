"""Tests for the distributed execution helpers, using inputs that span many partitions."""

from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, repeat, spark_partition_id

from tests.comparison import assert_rows_equal, collect_sorted_rows, shuffled_columns
from wardlab.plans import ordering, passes, storage
from wardlab.plans.joins import salted_join, salted_join_with_duplicates
from wardlab.plans.parallel import create_literal_df, run_concurrently
from wardlab.plans.resident import (
    hash_partition_column,
    resident,
    routes,
    lookup_values,
)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoints_and_new_folders_use_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert storage.new_folder_path(session, "model").startswith("hdfs:///shared/model-")
    assert checkpoint_dirs == ["hdfs:///shared/"]


def test_lookup_is_broadcast_only_below_size_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    measured = storage.measure(
        spark.range(10).withColumn("text", repeat(lit("é"), 500))
    )
    assert measured.n_rows == 10 and measured.n_bytes >= 10_000

    def get_join_plan():
        return (
            spark.range(100)
            .join(measured.lookup("*"), "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(storage, "MAX_LOOKUP_BYTES", 10_000)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    rows = [
        ("big" if value % 10 else None if value % 20 else "small", value * 37 % 1000)
        for value in range(1000)
    ]
    df = create_literal_df(spark, "group string, value int", rows)
    numbered = ordering.with_row_number(df, ["value"], "number")
    assert numbered.rows.rdd.getNumPartitions() > 1
    assert_rows_equal(numbered.rows, [(group, value, value) for group, value in rows])
    expected = [
        (group, value, sum(g == group and v < value for g, v in rows))
        for group, value in rows
    ]
    assert_rows_equal(
        ordering.with_row_number(df, ["value"], "number", within=["group"]).rows,
        expected,
    )


def test_running_sums_accumulate_across_chunks(spark):
    df = spark.range(100).selectExpr(
        "id % 2 AS group", "id div 2 AS position", "id AS value"
    )
    sums_df = ordering.with_running_sums(
        df, "group", "position", ["value"], stretch_size=7
    )
    expected = [
        (group, total) for group in (0, 1) for total in accumulate(range(group, 100, 2))
    ]
    assert_rows_equal(sums_df.select("group", "running_value"), expected)


@pytest.mark.parametrize("slice_rows", [7, 1000])
def test_salted_join_matches_regular_join(spark, slice_rows):
    left = spark.range(90).selectExpr("if(id < 40, 0, id % 9) AS key", "id div 2 AS a")
    right = spark.range(60).selectExpr("if(id < 30, 0, id % 12) AS key", "id AS b")
    assert_rows_equal(
        salted_join(left, right, "key", 4, slice_rows),
        collect_sorted_rows(left.join(right, "key")),
    )


@pytest.mark.parametrize("slice_rows", [5, 16, 1000])
def test_salted_join_with_duplicates_matches_regular_join(
    spark, as_if_large, slice_rows
):
    left = spark.range(120).selectExpr(
        "if(id < 70, 0, nullif(id % 9, 3)) AS key", "if(id < 50, NULL, id div 3) AS a"
    )
    right = spark.range(90).selectExpr(
        "if(id < 60, id % 2, nullif(id % 12, 3)) AS key", "if(id < 45, 7, id) AS b"
    )
    assert_rows_equal(
        salted_join_with_duplicates(left, right, "key", 4, slice_rows),
        collect_sorted_rows(left.join(right, "key")),
    )


def test_salted_join_balances_row_duplicated_on_both_sides_across_partitions(spark):
    left, right = (
        spark.range(n).selectExpr("'E1' AS key", f"'same' AS side{n}")
        for n in (3001, 2003)
    )
    joined_df = salted_join_with_duplicates(
        left, right, "key", n_tasks=8, slice_rows=64
    )
    row_counts = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(row_counts) == 3001 * 2003
        and len(row_counts) == 8
        and max(row_counts) < 1.5 * min(row_counts)
    )


def test_resident_rows_are_not_shuffled_and_remain_usable_after_unpersist(
    spark, as_if_large
):
    def add_lookup_values(partition, lookup):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a machine")
        return pa.table(
            {
                "id": partition["id"],
                "total": lookup_values(partition["key"], lookup, "key", ["value"])[0]
                + partition["heavy"],
            }
        )

    stored_df = storage.materialize(
        spark.range(100).selectExpr("id", "id % 7 AS key", "double(id) AS heavy")
    )
    values_df = spark.range(5).selectExpr("id AS key", "1000D * id AS value")
    expected = [(i, i + 1000.0 * (i % 7) * (i % 7 < 5)) for i in range(100)]
    with resident(
        stored_df.select("*", hash_partition_column("id", 3)), 3
    ) as partitions:
        with routes(partitions.rows.select("key", "part").distinct(), "key") as route:
            result_df = partitions.meet(
                route(values_df), add_lookup_values, "id long, total double"
            )
            assert shuffled_columns(result_df) == {"key", "value", "part"}
            assert_rows_equal(result_df, expected)
    assert_rows_equal(result_df.select("*"), expected)


def test_sum_partitions_tree_aggregates_partial_sums(spark):
    def compute_partial_sums(factor, batches):
        for batch in batches:
            yield np.array([batch.num_rows]), factor * batch["id"].to_numpy().sum()

    df = storage.materialize(spark.range(0, 1000, 1, 11).filter("id >= 200"))
    count, total = passes.sum_partitions(
        df, np.array([1, 2]), compute_partial_sums, fan_in=3
    )
    assert count.tolist() == [800] and total.tolist() == [479_600, 959_200]
    assert (
        passes.sum_partitions(df.filter("id < 0"), np.array([1]), compute_partial_sums)
        is None
    )


@pytest.mark.parametrize("n_slots", [1, 3, 11])
def test_tree_sum_to_root_collects_one_row_with_identical_result(
    spark, monkeypatch, n_slots
):
    terms = np.random.default_rng(0).lognormal(sigma=10, size=(n_slots, 50))
    rows = [
        (slot, passes.serialize_totals((slot_terms,)))
        for slot, slot_terms in enumerate(terms)
    ]
    partials_df = spark.createDataFrame(rows, "slot long, totals binary")
    (expected,), collected, to_arrow = (
        passes.tree_sum(partials_df, n_slots, fan_in=3),
        [],
        type(partials_df).toArrow,
    )

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(partials_df), "toArrow", spy_to_arrow)
    (actual,) = passes.tree_sum(partials_df, n_slots, fan_in=3, to_root=True)
    assert actual.tolist() == expected.tolist() == pytest.approx(terms.sum(axis=0))
    assert [table.num_rows for table in collected] == [1]


def test_apply_model_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(passes, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="over the limit"):
        passes.apply_model(
            spark.range(1),
            {"weights": np.zeros(100)},
            lambda _, batch: batch,
            "id long",
        )


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_retried_task_is_not_double_counted(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a machine")

    def count_rows(_, batches):
        return ((np.array(batch.num_rows),) for batch in fail_first_attempt(batches))

    measured = storage.measure(
        spark.range(0, 1000, 1, 4).mapInArrow(fail_first_attempt, "id long")
    )
    assert measured.n_rows == measured.rows.count() == 1000
    assert passes.sum_partitions(measured.rows, (), count_rows) == (1000,)


def test_store_columns_supports_column_pruning(spark):
    stored_df = storage.store_columns(
        spark.range(5).selectExpr("id", "repeat('x', int(id)) AS wide"), "columns"
    )
    assert_rows_equal(stored_df, [(i, "x" * i) for i in range(5)])
    assert (
        "ReadSchema: struct<id:bigint>"
        in stored_df.select("id")._jdf.queryExecution().executedPlan().toString()
    )
