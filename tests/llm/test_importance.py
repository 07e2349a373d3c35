"""Test importance resampling and its n-gram hash table against a pure-Python reference implementation."""

from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    generate_text,
    read_table_rows,
    split_into_words,
)
from wardlab.llm import queries
from wardlab.llm.gram_table import NGramHashTable
from wardlab.llm.importance import (
    HashedNGramFeaturizer,
    sample_by_importance,
    fit_importance,
    rank_by_importance,
)

TARGET_SYLLABLES = ["qua", "dri", "vo", "xe"]
TARGET = [(i, generate_text(i, 80, TARGET_SYLLABLES)) for i in range(20)] + [
    (None, None),
    (20, ""),
]


def reference_ranks(
    rows, target, max_ngram_size=2, n_buckets=10_000, percent=25, min_words=20, seed=7
):
    def hash_ngrams(text):
        words = split_into_words(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, max_ngram_size + 1)
            for start in range(len(words) - n + 1)
        )
        return [crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(b for _, text in corpus for b in hash_ngrams(text))
        for corpus in (rows, target)
    )
    n_source = source_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    log_ratios = {
        b: floor(
            1000
            * log(
                (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        doc_log_ratios = [log_ratios[b] for b in hash_ngrams(text)]
        id_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        weight = sum(doc_log_ratios) // max(len(doc_log_ratios), 1)
        noise = floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))
        scored.append(
            (
                doc_id,
                len(split_into_words(text)),
                len(doc_log_ratios),
                weight,
                weight + noise,
            )
        )
    scored.sort(
        key=lambda row: (row[1] < min_words, -row[4], row[0] is None, row[0] or 0)
    )
    sample_size = percent * sum(row[1] >= min_words for row in scored) // 100
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    ]


@pytest.mark.parametrize(
    "key_of",
    [xxh64_intdigest, len, lambda _: 2**64 - 1],
    ids=["xxh64", "length", "constant"],
)
def test_distinct_ngrams_get_distinct_slots_despite_hash_collisions(key_of):
    ngrams = [*generate_text("table", 600).encode().split(), b"a", b"a\x00", b""]
    table = NGramHashTable.intern(ngrams, 97, key_of)
    slots = table.slots.tolist()
    assert (
        len(set(zip(ngrams, slots)))
        == len(set(ngrams))
        == len(set(slots))
        == np.count_nonzero(table.counts)
    )
    assert dict(zip(ngrams, table.counts[slots].tolist())) == Counter(ngrams)
    assert table.keys[slots].tolist() == list(map(key_of, ngrams))
    assert table.gather(np.arange(97)).tolist() == [
        crc32(ngram) % 97 for ngram in ngrams
    ]


@pytest.mark.parametrize(
    "longest, n_buckets, percent, min_words",
    [(2, 10_000, 25, 20), (3, 50, 100, 0), (1, 7, 0, 3)],
)
def test_ranks_match_reference_on_edge_cases(
    spark, as_if_large, longest, n_buckets, percent, min_words
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 19)),
        (2, generate_text(2, 20)),
        (3, "One, TWO;two É"),
        (4, generate_text("longer", 90_000)),
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_importance(
        docs_df,
        make_documents_df(spark, TARGET),
        HashedNGramFeaturizer(longest, n_buckets),
    )
    expected = reference_ranks(
        rows, TARGET, longest, n_buckets, percent, min_words, seed=1
    )
    assert_rows_equal_unordered(
        rank_by_importance(docs_df, model, percent, min_words, seed=1), expected
    )


def test_breaks_score_ties_by_smallest_id(spark, as_if_large):
    rows = [(doc_id, generate_text("same", 25)) for doc_id in range(2000)]
    docs_df = make_documents_df(spark, rows)
    expected = reference_ranks(rows, TARGET)
    assert len({row[4] for row in expected[:500]}) < 490
    assert_rows_equal_unordered(
        rank_by_importance(
            docs_df, fit_importance(docs_df, make_documents_df(spark, TARGET))
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rows, target",
    [([], TARGET), (TARGET, []), ([], [])],
    ids=["source", "target", "both"],
)
def test_handles_empty_tables(spark, rows, target):
    docs_df = make_documents_df(spark, rows)
    assert_rows_equal_unordered(
        rank_by_importance(
            docs_df, fit_importance(docs_df, make_documents_df(spark, target))
        ),
        reference_ranks(rows, target),
    )


def test_sample_preserves_columns_and_oversamples_target_like_documents(spark):
    rows = [(i, generate_text(f"alike {i}", 40, TARGET_SYLLABLES)) for i in range(100)]
    rows += [(i, generate_text(i, 40)) for i in range(100, 500)]
    docs_df = make_documents_df(spark, rows)
    sampled_ids = {
        row[0] for row in reference_ranks(rows, TARGET, percent=20) if row[5]
    }
    assert sum(doc_id < 100 for doc_id in sampled_ids) >= 0.4 * len(sampled_ids)
    sample_df = sample_by_importance(
        docs_df, fit_importance(docs_df, make_documents_df(spark, TARGET)), percent=20
    )
    assert sample_df.columns == docs_df.columns
    assert_rows_equal_unordered(
        sample_df, [(*row, *CLASHING_COLUMNS) for row in rows if row[0] in sampled_ids]
    )


def test_rejects_too_many_buckets():
    with pytest.raises(ValueError, match="buckets"):
        HashedNGramFeaturizer(n_buckets=2**32)


def test_the_report_on_stored_documents(spark, medium_dir):
    ranks = reference_ranks(
        read_table_rows(medium_dir),
        read_table_rows(medium_dir, "benchmark", ("item_id", "text")),
    )
    report_df = queries.importance_resampling(spark, medium_dir)
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint"}
    assert_rows_equal_unordered(
        report_df, [(doc_id, *rest, n_words) for doc_id, n_words, *rest in ranks]
    )
