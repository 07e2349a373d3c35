import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    TIED_ROWS,
    assert_rows_equal_unordered,
    corpus_order,
    make_documents_df,
    generate_text,
    read_table_rows,
    split_into_words,
)
from wardlab.llm import jaccard_join
from wardlab.llm.components import connected_components
from wardlab.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from wardlab.llm.minhash import (
    BayesianMinHash,
    posterior_above_threshold,
    shingle_sets,
    count_band_mismatches,
)
from wardlab.plans.parallel import create_literal_df


def reference_near_dedup(rows, threshold=0.8, shingle_size=5):
    rows = sorted(rows, key=corpus_order)
    doc_words = [split_into_words(text) for _, text in rows]
    shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in doc_words
    ]
    roots, degrees = list(range(len(rows))), [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingles[i] & shingles[j])
        if (
            n_shared
            and n_shared / (len(shingles[i]) + len(shingles[j]) - n_shared) >= threshold
        ):
            degrees[i] += 1
            degrees[j] += 1
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (row[0], rows[root][0], degree, rows[root] == row)
        for row, root, degree in zip(rows, roots, degrees)
    ]


def apply_random_edits(seed, text, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice("xyz")
    return " ".join(words)


def test_matches_reference_on_corpus_and_edge_cases(spark, small_dir):
    threshold_rows = [
        (1000, generate_text("edge", 24)),
        (1001, generate_text("edge", 20)),
        (1002, generate_text("edge", 16)),
    ]
    rows = [
        *((doc_id + 2000, text) for doc_id, text in read_table_rows(small_dir)),
        *EDGE_CASE_ROWS,
        *threshold_rows,
    ]
    expected = reference_near_dedup(rows)
    assert {(1001, 1000, 1, False), (1002, 1002, 0, True)} <= set(expected)
    assert_rows_equal_unordered(
        find_near_duplicates(make_documents_df(spark, rows)), expected
    )


def test_large_cluster_and_chain_spanning_many_blocks(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr("wardlab.llm.jaccard_join.BLOCK_SETS", 16)
    monkeypatch.setattr("wardlab.llm.jaccard_join.BLOCK_SHINGLES", 2000)
    monkeypatch.setattr("wardlab.llm.minhash.COMPARED_SHINGLES", 64)
    cluster = [
        (doc_id, apply_random_edits(doc_id, generate_text("group", 100), doc_id % 4))
        for doc_id in range(200)
    ]
    chain = [
        (
            500 - step,
            " ".join(generate_text("chain", 400).split()[8 * step : 8 * step + 100]),
        )
        for step in range(30)
    ]
    assert_rows_equal_unordered(
        find_near_duplicates(make_documents_df(spark, cluster + chain)),
        reference_near_dedup(cluster + chain),
    )


@pytest.fixture
def fetched(monkeypatch):
    """Reduce the block size and count the texts fetched for LSH buckets (`buckets`) and dense clusters (`crowds`)."""
    counts = {}
    original_with_texts = jaccard_join._with_texts

    def count_fetched_texts(members, texts):
        counts["buckets" if "bucket" in members.columns else "crowds"] = members.count()
        return original_with_texts(members, texts)

    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    monkeypatch.setattr(jaccard_join, "_with_texts", count_fetched_texts)
    return counts


def test_dense_cluster_texts_are_fetched_once(spark, fetched):
    rows = [
        (doc_id, f"{generate_text(doc_id % 2, 200)} ending{doc_id}")
        for doc_id in range(300)
    ]
    assert_rows_equal_unordered(
        find_near_duplicates(make_documents_df(spark, rows)),
        [(n, n % 2, 149, n < 2) for n in range(300)],
    )
    assert fetched == {"buckets": 0, "crowds": 300}


def test_edges_leaving_dense_cluster_are_counted_once(spark, fetched, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 24)
    words = generate_text("drift", 400).split()
    cluster = [
        (doc_id, apply_random_edits(doc_id, " ".join(words[:100]), doc_id % 3))
        for doc_id in range(150)
    ]
    chain = [
        (500 + step, " ".join(words[8 * step : 8 * step + 100])) for step in range(30)
    ]
    assert_rows_equal_unordered(
        find_near_duplicates(make_documents_df(spark, cluster + chain)),
        reference_near_dedup(cluster + chain),
    )
    assert fetched["buckets"] and fetched["crowds"]


def test_pairs_at_threshold_within_dense_cluster(spark, fetched):
    rows = [(-n_words, generate_text("growing", n_words)) for n_words in range(80, 130)]
    assert_rows_equal_unordered(
        find_near_duplicates(make_documents_df(spark, rows)), reference_near_dedup(rows)
    )
    assert fetched["crowds"] == len(rows)


def test_long_chain_of_large_buckets_is_not_a_dense_cluster(
    spark, fetched, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 2)
    words = generate_text("long chain", 1700).split()
    rows = [(step, " ".join(words[4 * step : 4 * step + 100])) for step in range(400)]
    assert_rows_equal_unordered(
        find_near_duplicates(make_documents_df(spark, rows)), reference_near_dedup(rows)
    )
    assert "crowds" not in fetched


def test_count_band_mismatches():
    values = (
        np.random.default_rng(0)
        .choice([0, 0, 1, 2047, 2048, 4095], (1000, 5))
        .astype(np.uint64)
    )
    packed = (values << np.arange(0, 60, 12, dtype=np.uint64)).sum(axis=1)
    assert (
        count_band_mismatches(packed).tolist()
        == np.count_nonzero(values, axis=1).tolist()
    )


def test_retained_rows_are_not_shuffled(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(
            spark,
            [
                (1, generate_text(1, 50)),
                (2, generate_text(1, 50)),
                (3, generate_text(3, 50)),
            ],
        )
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
    assert (
        "hashpartitioning(doc_key"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text("text", 200)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(0, text, 1)),
        (2, "unrelated"),
        (None, text),
        (3, None),
        (4, None),
    ]
    expected = [(1, text), (2, "unrelated"), (3, None), (4, None)]
    assert_rows_equal_unordered(
        drop_near_duplicates(make_documents_df(spark, rows)),
        [(*row, *CLASHING_COLUMNS) for row in expected],
    )


def test_doc_id_ties_are_broken_by_text_hash(spark):
    expected = reference_near_dedup(TIED_ROWS)
    assert sum(row[3] for row in expected) == len(TIED_ROWS) / 3
    assert_rows_equal_unordered(
        find_near_duplicates(make_documents_df(spark, TIED_ROWS)), expected
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**17 * (1 - grid) ** 8
    assert posterior_above_threshold(0.8, 25)[17] == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(
    ("shared_words", "least", "most"), [(84, 1000, 1000), (44, 0, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, least, most
):
    minhash = BayesianMinHash.design(0.8, 1e-6)
    pair_indices = np.arange(1000)
    texts = pa.array(
        [
            generate_text(seed, n_words)
            for n_words in (104, shared_words)
            for seed in range(1000)
        ]
    )
    left, _ = minhash.prune(
        minhash.signatures(shingle_sets(texts, 5)),
        np.zeros(2000),
        pair_indices,
        pair_indices + 1000,
    )
    assert least <= len(left) <= most


def test_connected_components_of_long_paths_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("wardlab.llm.components.TASK_EDGES", 100)
    nodes = random.Random(0).sample(range(400), 400)
    paths = [nodes[:300], nodes[300:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    components_df = connected_components(
        create_literal_df(spark, "node long, root long", edges), len(edges)
    )
    assert_rows_equal_unordered(
        components_df,
        [(node, min(path)) for path in paths for node in path if node != min(path)],
    )
