"""Tests for the internals of both nearest-patient searches: cutoffs, local joins, NN-Descent and the recall audit."""

from itertools import permutations

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_rows_equal, collect_sorted_rows, sql_rows
from tests.populations import scale_up_population, make_patient_sets_df
from wardlab.jobs import nearest_patients
from wardlab.operators import neighbor_circles, neighbor_lists, similarity_search
from wardlab.operators.neighbor_descent import (
    CONVERGENCE_THRESHOLD,
    run_nn_descent,
    candidates_from_windows,
)
from wardlab.operators.neighbor_lists import (
    PreviousNeighborLists,
    NeighborCandidates,
    top_k_neighbors,
    select_top_candidates,
    explode_neighbors,
)
from wardlab.operators.neighbor_recall import RecallAudit
from wardlab.operators.top_k_join import join_top_k
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.storage import list_complete_versions, measure
from wardlab.queries import graph_sql, similarity_sql
from wardlab.sources.graph import GraphExtract

LISTS_SCHEMA = (
    f"{neighbor_lists.CANDIDATES_SCHEMA}, is_new array<boolean>, concepts array<bigint>"
)


def make_random_sets(n_patients, n_concepts=40, size_limit=12):
    rng = np.random.default_rng(0)
    sets = (
        set(rng.integers(n_concepts, size=rng.integers(1, size_limit)).tolist())
        for _ in range(n_patients)
    )
    return {7 * index - 50: concepts for index, concepts in enumerate(sets)}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def compute_recall(neighbors_df, true_pairs):
    sample_df = neighbors_df.filter(
        neighbors_df["patient_id"].isin(*{patient for patient, _ in true_pairs})
    )
    return len(
        true_pairs
        & set(collect_sorted_rows(sample_df.select("patient_id", "neighbor_id")))
    ) / len(true_pairs)


def test_pruning_candidate_stream_preserves_top_k(monkeypatch):
    monkeypatch.setattr(neighbor_lists, "WAITING_OFFERS", 50)
    patients, neighbors = np.random.default_rng(0).integers(20, size=(2, 30, 25))
    selected = select_top_candidates(
        map(NeighborCandidates, patients, neighbors, (patients + neighbors) % 4 / 4),
        length=3,
    )
    ranked = sorted(
        {
            (a, -((a + b) % 4) / 4, b)
            for a, b in zip(patients.ravel(), neighbors.ravel())
        }
    )
    expected = [
        row
        for patient in range(20)
        for row in [(a, b, -value) for a, value, b in ranked if a == patient][:3]
    ]
    assert list(zip(*selected)) == expected


def test_descent_round_selects_best_neighbors_of_neighbors(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbor_circles, "BUNDLE_SEATS", 300)
    monkeypatch.setattr(neighbor_circles, "STACK_CONCEPTS", 400)
    sets = make_random_sets(80)
    rng = np.random.default_rng(1)
    length = 4
    lists = {}
    ids = list(sets)
    for index, patient in enumerate(ids):
        neighbors = (ids[(index + offset) % len(ids)] for offset in (1, 5, 17, -1))
        entries = sorted(
            (
                -jaccard(sets[patient], sets[neighbor]),
                neighbor,
                bool(rng.random() < 0.4),
            )
            for neighbor in neighbors
        )
        lists[patient] = [entry for entry in entries if entry[0]]

    expected = {
        patient: {entry[:2] for entry in entries} for patient, entries in lists.items()
    }
    for center in ids:
        members = [(center, False), *(entry[1:] for entry in lists[center])]
        members += [
            (patient, entry[2])
            for patient in ids
            for entry in lists[patient]
            if entry[1] == center
        ]
        for (left, left_is_new), (right, right_is_new) in permutations(members, 2):
            if (
                left != right
                and (left_is_new or right_is_new)
                and sets[left] & sets[right]
            ):
                expected[left].add((-jaccard(sets[left], sets[right]), right))

    def make_row(patient, entries):
        negated_similarities, neighbors, is_new = (
            zip(*entries) if entries else ((), (), ())
        )
        return (
            patient,
            list(neighbors),
            [-value for value in negated_similarities],
            list(is_new),
            sorted(sets[patient]),
        )

    def make_expected_row(patient):
        existing_ids = {entry[1] for entry in lists[patient]}
        return make_row(
            patient,
            [
                (*entry, entry[1] not in existing_ids)
                for entry in sorted(expected[patient])[:length]
            ],
        )

    stored_lists = measure(
        create_literal_df(
            spark, LISTS_SCHEMA, [make_row(*pair) for pair in lists.items()]
        )
    )
    candidates_df = neighbor_circles.candidates_from_circles(
        stored_lists, length, seed=0
    )
    assert_rows_equal(
        neighbor_lists.merge_candidates(stored_lists, candidates_df, length),
        map(make_expected_row, ids),
    )


def test_hub_is_split_into_bounded_groups_without_dropping_members(spark):
    rows = [(patient, [0], [0.5], [True], [1]) for patient in range(1, 1000)] + [
        (0, [1], [0.5], [True], [1])
    ]
    members_df, _ = neighbor_circles._assign_circle_members(
        create_literal_df(spark, LISTS_SCHEMA, rows), length=10, seed=0
    )
    groups = [
        set(row[1])
        for row in members_df.groupBy("circle")
        .agg({"patient_id": "collect_list"})
        .collect()
    ]
    hub_groups = [group for group in groups if len(group) > 2]
    assert (
        set().union(*hub_groups) == set(range(1000)) and max(map(len, hub_groups)) <= 40
    )
    assert all({0, 1} <= group for group in hub_groups)


def test_descent_reaches_high_recall_from_low_recall_window_candidates(
    spark, medium_dir
):
    population = scale_up_population(sql_rows(graph_sql.LATEST_EVENTS, medium_dir), 20)
    window_options = {"n_orderings": 4, "seed": 0}
    sets = make_patient_sets_df(spark, population)
    true_pairs = brute_force.nearest_neighbor_pairs(
        population, list(population)[::13], 10
    )
    initial_df = explode_neighbors(
        candidates_from_windows(sets, 10, window_size=48, **window_options), 10
    )
    assert compute_recall(initial_df, true_pairs) < 0.5
    descent = run_nn_descent(sets, window_size=48, **window_options)
    assert compute_recall(explode_neighbors(descent.lists.rows, 10), true_pairs) >= 0.9
    assert (
        descent.rounds[0].changed > 0.3
        and descent.rounds[-1].changed <= CONVERGENCE_THRESHOLD
    )


def test_converged_lists_grow_until_min_recall_is_reached(spark):
    population = make_random_sets(150, n_concepts=300)
    descent = run_nn_descent(
        make_patient_sets_df(spark, population),
        k=1,
        n_orderings=1,
        window_size=45,
        min_recall=1,
    )
    assert descent.rounds[-1].length > descent.rounds[0].length
    neighbors_df = top_k_neighbors(explode_neighbors(descent.lists.rows, 1), 1)
    assert_rows_equal(neighbors_df, brute_force.nearest_patients(population, 1))


def test_previous_neighbors_are_retained_rescored_or_dropped(spark, as_if_large):
    sets = make_patient_sets_df(
        spark, {1: {1, 2}, 2: {1, 2, 3, 4}, 3: {1, 2}, 4: {9}, 6: {1}, 7: {1, 2, 5, 6}}
    )
    rows = [
        (1, [5, 2, 7, 3, 4], [1.0, 0.5, 0.5, 0.25, 0.2]),
        (3, [2], [0.1]),
        (4, [1], [0.2]),
        (5, [1], [1.0]),
    ]
    previous_df = create_literal_df(
        spark, neighbor_lists.CANDIDATES_SCHEMA, [*rows, (2, [], []), (7, [1], [0.5])]
    )
    lists, candidates_df = PreviousNeighborLists(
        previous_df, create_literal_df(spark, "patient_id long", [[3], [4]])
    ).carried_over(sets)
    retained = [(1, [2, 7], [0.5, 0.5], [False, False]), (7, [1], [0.5], [False])]
    assert_rows_equal(
        lists.rows.drop("concepts"),
        [*retained, *((patient, [], [], []) for patient in (2, 3, 4, 6))],
    )
    assert_rows_equal(explode_neighbors(candidates_df, 5), [(1, 3, 1.0), (3, 2, 0.5)])


def test_warm_start_needs_few_updates_and_covers_new_patients(spark, medium_dir):
    current = scale_up_population(sql_rows(graph_sql.LATEST_EVENTS, medium_dir), 10)
    window_options = {"n_orderings": 4, "window_size": 48}
    inserted, updated, deleted = (list(current)[start::100] for start in range(3))
    previous = {
        patient: concepts
        for patient, concepts in current.items()
        if patient not in inserted
    }
    previous |= {patient: set(sorted(current[patient])[::2]) for patient in updated}
    current = {
        patient: concepts
        for patient, concepts in current.items()
        if patient not in deleted
    }
    cold_run = run_nn_descent(make_patient_sets_df(spark, previous), **window_options)
    previous_lists = PreviousNeighborLists(
        cold_run.lists.rows, create_literal_df(spark, "patient_id long", zip(updated))
    )
    warm_run = run_nn_descent(
        make_patient_sets_df(spark, current), earlier=previous_lists, **window_options
    )

    neighbors_df = explode_neighbors(warm_run.lists.rows, 10)
    assert all(
        similarity == jaccard(current[patient], current[neighbor])
        for patient, neighbor, similarity in collect_sorted_rows(neighbors_df)
    )
    assert neighbors_df.drop("similarity").distinct().count() == neighbors_df.count()
    for patients in (inserted, updated, list(current)[::7]):
        assert (
            compute_recall(
                neighbors_df, brute_force.nearest_neighbor_pairs(current, patients, 10)
            )
            >= 0.9
        )
    assert sum(stats.n_changed for stats in warm_run.rounds) < 0.1 * sum(
        stats.n_changed for stats in cold_run.rounds
    )


def test_refresh_store_applies_changes_and_recovers_from_interrupted_write(
    spark, medium_dir, tmp_path
):
    extract = GraphExtract.from_parquet(spark, medium_dir)
    store_dir = str(tmp_path)
    patients_df = extract.patients()
    events_df = extract.events()
    assert nearest_patients.refresh_store(
        patients_df.filter("false"), events_df, store_dir
    ).isEmpty()
    nearest_patients.refresh_store(
        patients_df.filter("patient_id % 5 > 0"),
        events_df.filter("kind <> 'med'"),
        store_dir,
    )

    # Simulate the partial output of a run interrupted while writing its neighbor lists.
    (tmp_path / "lists/2").mkdir()
    (tmp_path / "lists/2/part-0.parquet").write_bytes(b"PAR1")
    refreshed_df = nearest_patients.refresh_store(patients_df, events_df, store_dir)
    assert_rows_equal(
        refreshed_df, sql_rows(similarity_sql.NEAREST_PATIENTS, medium_dir)
    )
    assert list_complete_versions(spark, f"{store_dir}/lists") == [0, 1, 2]
    assert collect_sorted_rows(spark.read.parquet(f"{store_dir}/rounds"))[-1][-1] == 1


def test_audit_bounds_recall_using_exact_neighbors_of_sample(spark):
    population = make_random_sets(200) | {1: set()}
    audit = RecallAudit.of(make_patient_sets_df(spark, population).rows, 4, 50)
    exact = brute_force.nearest_patients(population, 4)
    sample_ids = set(audit.exact["patient_id"].to_pylist())
    assert len(sample_ids) == 50
    assert sorted(zip(*audit.exact.to_pydict().values())) == [
        row for row in exact if row[0] in sample_ids
    ]
    neighbors_df = create_literal_df(
        spark, "patient_id long, place int, neighbor_id long, similarity double", exact
    )
    assert (
        audit.lower_bound(neighbors_df) == 1
        and audit.lower_bound(neighbors_df.filter("place > 1")) == 0.75
    )
    sample_recall = sum(patient % 2 == 0 for patient in sample_ids) / 50
    assert (
        sample_recall - 0.15
        < audit.lower_bound(neighbors_df.filter("patient_id % 2 = 0"))
        < sample_recall - 0.1
    )


def test_cutoffs_limit_pair_count_for_near_duplicates(spark):
    rows = [
        (patient, [patient, *range(1000, 1030)], 30 / 32, 10) for patient in range(300)
    ]
    rows[200] = (*rows[200][:3], 150)
    sets = measure(
        create_literal_df(
            spark,
            "patient_id long, concepts array<long>, bar double, bar_id long",
            rows,
        )
    )
    pairs = {
        row[:2]
        for row in collect_sorted_rows(
            similarity_search.find_pairs_above_cutoffs(sets, 0.5)
        )
    }
    required_pairs = {(a, b) for a in range(10) for b in range(a + 1, 300)} | {
        (a, 200) for a in range(150)
    }
    assert (
        required_pairs <= pairs and len(pairs - required_pairs) < 0.02 * 300 * 299 / 2
    )


@pytest.mark.parametrize("sizes_differ", [True, False], ids=["by size", "by concepts"])
def test_cutoffs_prune_tiles_on_clustered_data_without_losing_neighbors(
    spark, sizes_differ
):
    rng, population = np.random.default_rng(0), {}
    for cluster in range(30):
        shared = (
            range(int(6 * 1.15**cluster))
            if sizes_differ
            else [*range(20 * cluster, 20 * cluster + 12), 9999]
        )
        population |= {
            30 * member + cluster: {*shared, 10_000 + int(rng.integers(9))}
            for member in range(8)
        }
    population |= {-1: {20_000}, -2: {0, 20_001}}
    result = join_top_k(make_patient_sets_df(spark, population), k=3, block_size=16)
    assert_rows_equal(result.neighbors, brute_force.nearest_patients(population, 3))
    assert (
        result.n_compared_tiles < 0.6 * result.n_tiles
        and result.n_compared_pairs < 0.3 * result.n_pairs
    )


def test_merge_buffers_one_batch_of_patients_at_a_time(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    original_best_places = NeighborCandidates.best_places

    def best_places_with_size_limit(candidates, length):
        if len(candidates.patient_ids) > 12:
            raise MemoryError("more offers than a batch and one patient have")
        return original_best_places(candidates, length)

    monkeypatch.setattr(NeighborCandidates, "best_places", best_places_with_size_limit)
    lists = measure(
        create_literal_df(
            spark,
            LISTS_SCHEMA,
            [(patient, [-1], [0.25], [True], [patient]) for patient in range(60)],
        )
    )
    candidates = [
        (patient, [100 + step], [step / 10])
        for step in (1, 2, 3, 3)
        for patient in range(60)
    ]
    merged_df = neighbor_lists.merge_candidates(
        lists,
        create_literal_df(spark, neighbor_lists.CANDIDATES_SCHEMA, candidates),
        length=2,
    )
    assert_rows_equal(
        merged_df,
        [
            (patient, [103, -1], [0.3, 0.25], [True, False], [patient])
            for patient in range(60)
        ],
    )
