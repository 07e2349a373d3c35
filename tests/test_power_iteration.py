"""Tests that each power iteration step applies the correct affinity matrix without reshuffling its static inputs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_sorted_rows, shuffled_columns
from tests.populations import make_patient_sets_df
from tests.test_nearest_patients import jaccard, make_random_sets
from wardlab.functions.batches import from_matrix
from wardlab.operators import power_iteration
from wardlab.operators.power_iteration import VALUES
from wardlab.operators.similarity_search import with_signatures

POPULATION = make_random_sets(90) | {
    1000: {1, 2, 3, 77},
    1001: {1, 2, 3, 77},
    1002: {1, 2, 3, 77},
    1003: {99},
}


@pytest.fixture
def first_round(monkeypatch, as_if_large):
    """Provide a function that runs one iteration and returns its shuffled columns and per-patient inputs and sums."""

    def run(cluster_fn, pull_name, sets, **kwargs):
        original_pull = getattr(power_iteration, pull_name)
        captured = []

        def spy_pull(*args):
            result_df = original_pull(*args)
            values = collect_sorted_rows(
                args[-1].rows.selectExpr("patient_id", "1D", *VALUES)
            )
            sums = collect_sorted_rows(
                result_df.groupBy("patient_id").sum("affinity", *VALUES)
            )
            captured.extend(
                [
                    shuffled_columns(result_df),
                    *({row[0]: row[1:] for row in rows} for rows in (values, sums)),
                ]
            )
            return result_df

        monkeypatch.setattr(power_iteration, pull_name, spy_pull)
        cluster_fn(sets, max_iterations=1, **kwargs)
        return captured

    return run


def assert_sums(sums, values, affinity):
    expected = {
        a: sum(affinity(a, b) * np.array(values[b]) for b in values) for a in values
    }
    assert sums.keys() == {
        patient for patient, patient_sums in expected.items() if patient_sums[0]
    }
    np.testing.assert_allclose(
        list(sums.values()), [expected[patient] for patient in sums], atol=1e-12
    )


def test_exact_iteration_does_not_shuffle_sets(spark, first_round):
    sets = make_patient_sets_df(spark, POPULATION)
    shuffled, values, sums = first_round(
        power_iteration.cluster_sets, "pull_over_tiles", sets, block_size=20
    )
    set_counts = {
        patient: list(POPULATION.values()).count(POPULATION[patient])
        for patient in values
    }
    assert shuffled == {"patient_id", *VALUES, "part"} and sum(
        set_counts.values()
    ) == len(POPULATION)
    assert_sums(
        sums,
        values,
        lambda a, b: jaccard(POPULATION[a], POPULATION[b]) * (set_counts[b] - (a == b)),
    )


def test_set_replication_factor_depends_on_size_in_bytes(
    spark, monkeypatch, with_cores
):
    original_pull = power_iteration.pull_over_tiles
    replication_factors = []

    def spy_pull(panels, grid, values):
        replication_factors.append(panels.rows.count() / values.n_rows)
        return original_pull(panels, grid, values)

    with_cores(1)
    monkeypatch.setattr(power_iteration, "pull_over_tiles", spy_pull)
    sets = make_patient_sets_df(
        spark, {patient: {-1, patient} for patient in range(160)}
    )
    power_iteration.cluster_sets(sets, max_iterations=1, block_size=2)
    assert replication_factors == [4]
    monkeypatch.setattr(power_iteration, "PANEL_BYTES", sets.n_bytes // 6)
    power_iteration.cluster_sets(sets, max_iterations=1, block_size=20)
    assert 6 <= replication_factors[1] <= 7


def test_approximate_iteration_does_not_shuffle_signatures(
    spark, first_round, monkeypatch
):
    monkeypatch.setattr(power_iteration, "PART_HASHES", 8000)
    sets = make_patient_sets_df(spark, POPULATION)
    shuffled, values, sums = first_round(
        power_iteration.cluster_sets_approx, "pull_over_buckets", sets, n_hashes=16
    )
    signatures = {
        row[0]: np.array(row[2])
        for row in collect_sorted_rows(with_signatures(sets.rows, 16, 0))
    }
    assert shuffled == {"patient_id", "bucket", "affinity", *VALUES, "sum", "part"}
    assert_sums(
        sums, values, lambda a, b: (a != b) * (signatures[a] == signatures[b]).mean()
    )


def test_bucket_aggregation_does_not_copy_signature_matrix():
    signatures = np.random.default_rng(0).integers(
        20, size=(8000, 256)
    ) + 20 * np.arange(256)
    members = pa.table(
        {"patient_id": np.arange(8000), "signature": from_matrix(signatures)}
    )
    values = pa.table(
        {"patient_id": np.arange(8000)}
        | dict.fromkeys(["affinity", *VALUES], np.ones(8000))
    )
    tracemalloc.start()
    try:
        messages = pa.concat_tables(
            [values, power_iteration._sum_by_bucket(members, values)],
            promote_options="default",
        )
        sums = power_iteration._sum_over_bucket_neighbors(members, messages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        sums["affinity"], (np.bincount(signatures.ravel())[signatures] - 1).mean(axis=1)
    )
    assert peak_bytes < signatures.nbytes / 4


def test_cluster_pairs_does_not_shuffle_pairs_or_broadcast_values(spark, monkeypatch):
    original_stored = power_iteration._stored
    plans = []
    shuffled = set()

    def spy_stored(values):
        shuffled.update(shuffled_columns(values))
        plans.append(values._jdf.queryExecution().executedPlan().toString())
        return original_stored(values)

    monkeypatch.setattr(power_iteration, "_stored", spy_stored)
    pairs_df = spark.range(40).selectExpr(
        "id AS id1", "id * 7 % 40 AS id2", "0.5D AS similarity"
    )
    power_iteration.cluster_pairs(pairs_df, max_iterations=1)
    assert (
        "Join" in plans[-1]
        and "Broadcast" not in plans[-1]
        and "affinity" not in shuffled
    )
