"""Tests for random walks with restart, against a brute-force reference that iterates over every edge."""

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_rows_equal, collect_sorted_rows, sql_rows
from tests.populations import make_patient_graph, make_mixed_population
from wardlab.operators import sharded_walks, walks
from wardlab.queries import graph, graph_sql

SMALL_POPULATION = {
    1: {"a"},
    2: {"a", "b", "c", "d"},
    3: {"b"},
    4: {"b"},
    5: set(),
    6: {"apart"},
    7: {"c", "d"},
}


def assert_scores(scores_df, sets, sources, **kwargs):
    actual = {
        (source, vertex): score
        for source, vertex, _, score in collect_sorted_rows(scores_df)
    }
    reference = {
        source: brute_force.random_walk_with_restart(sets, source, **kwargs)[0]
        for source in sources
    }
    expected = {
        (source, vertex): score
        for source, scores in reference.items()
        for vertex, score in scores.items()
    }
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


@pytest.mark.parametrize(
    "group_cells", [walks.MAX_GROUP_CELLS, 12], ids=["one group", "three groups"]
)
@pytest.mark.parametrize("iterations", [0, 1, 4, 5])
def test_connected_isolated_and_missing_sources(spark, iterations, group_cells):
    sources = [1, 5, 7, 8, -1]
    scores_df = walks.compute_walk_scores(
        make_patient_graph(spark, SMALL_POPULATION, unlisted={7}),
        sources,
        0.3,
        iterations,
        group_cells=group_cells,
    )
    assert_scores(
        scores_df, SMALL_POPULATION, sources, restart=0.3, iterations=iterations
    )


def test_skipping_passes_preserves_accuracy(spark, as_if_large):
    sets = make_mixed_population()
    sources = list(sets)[::60]
    assert_scores(
        walks.compute_walk_scores(make_patient_graph(spark, sets), sources),
        sets,
        sources,
    )


@pytest.fixture
def sharded(monkeypatch):
    """Treat every vocabulary as too large to broadcast, and fail any pass that would collect a vector to the driver."""
    monkeypatch.setattr(walks, "MAX_BROADCAST_CONCEPTS", 0)
    monkeypatch.delattr(walks, "sum_partitions")


@pytest.mark.parametrize("iterations", [0, 5])
def test_sharded_walk_scores_match_reference(
    spark, sharded, as_if_large, monkeypatch, iterations
):
    monkeypatch.setattr(sharded_walks, "PART_BYTES", 4096)
    monkeypatch.setattr(sharded_walks, "GROUP_WALKS", 3)
    sources = [1, 5, 8, 7, -1]
    scores_df = walks.compute_walk_scores(
        make_patient_graph(spark, SMALL_POPULATION, unlisted={7}),
        sources,
        0.3,
        iterations,
    )
    assert_scores(
        scores_df, SMALL_POPULATION, sources, restart=0.3, iterations=iterations
    )


def test_sharded_walk_stops_early_without_losing_accuracy(spark, sharded, monkeypatch):
    sets = make_mixed_population()
    passes = []
    two_steps = sharded_walks._WalkGroup.two_steps
    monkeypatch.setattr(
        sharded_walks._WalkGroup,
        "two_steps",
        lambda *args: passes.append(1) or two_steps(*args),
    )
    sources = list(sets)[::100]
    assert_scores(
        walks.compute_walk_scores(
            make_patient_graph(spark, sets), sources, restart=0.5
        ),
        sets,
        sources,
        restart=0.5,
    )
    assert len(passes) < 20


def test_extrapolation_halves_sharded_passes_at_default_restart_probability(
    spark, sharded, as_if_large, monkeypatch
):
    sets = make_mixed_population()
    passes = []
    two_steps = sharded_walks._WalkGroup.two_steps
    monkeypatch.setattr(
        sharded_walks._WalkGroup,
        "two_steps",
        lambda *args: passes.append(1) or two_steps(*args),
    )
    sources = list(sets)[::100]
    assert_scores(
        walks.compute_walk_scores(make_patient_graph(spark, sets), sources),
        sets,
        sources,
    )
    assert len(passes) <= 24


def test_sharded_walk_does_not_extrapolate_while_reaching_new_concepts(spark, sharded):
    chain = {i: {f"{i:02}", f"{i + 1:02}"} for i in range(20)}
    assert_scores(
        walks.compute_walk_scores(make_patient_graph(spark, chain), [0], iterations=24),
        chain,
        [0],
        iterations=24,
    )


def test_scores_match_reference_for_20_sources_and_100k_concepts(spark):
    rng = np.random.default_rng(0)
    n_subjects = 5_000
    n_concepts = 100_000
    sources = list(range(20))
    concepts = np.concatenate(
        [np.arange(n_concepts), (3_000 * rng.random(50_000) ** 3).astype(int)]
    )
    subjects, concepts = np.unique(
        [rng.integers(n_subjects, size=len(concepts)), concepts], axis=1
    )
    sets = {subject: set() for subject in range(n_subjects)}
    for subject, concept in zip(subjects.tolist(), concepts.tolist()):
        sets[subject].add(f"{concept:06}")
    edge_src = np.r_[subjects, concepts + n_subjects]
    edge_dst = np.r_[concepts + n_subjects, subjects]
    degrees = np.bincount(edge_src)
    expected = np.eye(len(sources), n_subjects + n_concepts)
    for source in sources:
        for _ in range(100):
            expected[source] = 0.85 * np.bincount(
                edge_dst, (expected[source] / degrees)[edge_src]
            )
            expected[source, source] += 0.15

    patient_graph = make_patient_graph(spark, sets)
    for tolerance, max_error in [(0, 1e-9 * expected), (1e-6, 1e-6 * degrees)]:
        actual = (
            walks.compute_walk_scores(patient_graph, sources, tolerance=tolerance)
            .drop("kind")
            .toArrow()
        )
        scores = actual.sort_by(
            [("source_id", "ascending"), ("vertex_id", "ascending")]
        )["score"].to_numpy()
        assert (np.abs(scores.reshape(expected.shape) - expected) <= max_error).all()


def test_tiny_scores_on_long_chain_retain_precision(spark):
    chain = {i: {f"{i:02}", f"{i + 1:02}"} for i in range(60)}
    assert_scores(
        walks.compute_walk_scores(make_patient_graph(spark, chain), [0]), chain, [0]
    )


def test_source_in_edgeless_graph_retains_restart_probability(spark):
    sets = {1: set(), 2: set()}
    assert_scores(
        walks.compute_walk_scores(make_patient_graph(spark, sets), [1]), sets, [1]
    )


@pytest.mark.parametrize("k, expected", [(None, [2, 3, 4, 5, 6]), (2, [2, 3])])
def test_ranking_excludes_source_and_unlisted_subjects(spark, k, expected):
    ranked_df = walks.rank_patients_by_walk_score(
        walks.compute_walk_scores(
            make_patient_graph(spark, SMALL_POPULATION, unlisted={7}), [1], restart=0.01
        ),
        k,
    )
    assert_rows_equal(ranked_df.select("place", "patient_id"), enumerate(expected, 1))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_scores_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        vertex: score
        for vertex, _, score in collect_sorted_rows(
            graph.personalized_pagerank_approx(spark, data_dir)
        )
    }
    degrees = {
        row[0]: max(row[3], 1) for row in sql_rows(graph_sql.VERTEX_DEGREES, data_dir)
    }
    for vertex, _, score in sql_rows(graph_sql.WALK_SCORES, data_dir):
        assert abs(estimates.get(vertex, 0) - score) <= 1e-6 * degrees[vertex]
        assert score > 0 or vertex not in estimates
