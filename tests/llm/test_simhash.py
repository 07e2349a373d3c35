"""Test SimHash fingerprints, the grid join and duplicate groups against a pure-Python all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from wardlab.llm import queries
from wardlab.llm.hamming_join import hamming_pairs, manhattan_pairs
from wardlab.llm.simhash import drop_simhash_copies, find_simhash_copies
from wardlab.llm.word_grams import iter_word_chunks
from wardlab.plans.parallel import create_literal_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance=2, shingle_size=3):
    fingerprints = [reference_fingerprint(text, shingle_size) for _, text in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(list(groups), 2):
        if hamming_distance(left, right) <= max_distance:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in groups[fp]
        ]
        min_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        yield doc_id, to_signed_int64(fp), min_id, len(member_ids), doc_id == min_id


def make_clustered_fingerprints():
    """Generate clusters around edge-case and random fingerprints, biasing bit flips towards the outermost segments."""
    rng, fingerprints = random.Random(0), set()
    for centre in (
        0,
        2**64 - 1,
        2**63,
        0x5555555555555555,
        *(rng.getrandbits(64) for _ in range(4)),
    ):
        for _ in range(40):
            positions = rng.choice([range(64), [0, 1, 2, 3, 60, 61, 62, 63]])
            fingerprints.add(
                to_signed_int64(
                    centre
                    ^ sum(1 << bit for bit in rng.sample(positions, rng.randint(0, 3)))
                )
            )
    return sorted(fingerprints)


def make_fingerprints_df(spark, fingerprints):
    return create_literal_df(spark, "fingerprint long", zip(fingerprints))


@pytest.mark.parametrize("limit", [1, 7, 1000])
def test_word_chunks_yield_each_ngram_once(limit):
    text = b"  one two\tthree \n\n    four-and-a-half x y   z "
    words = text.split()
    for size in (1, 2, 3):
        ngrams = [
            ngram
            for chunk in iter_word_chunks(text, 3, limit)
            for ngram in chunk.grams(size)
        ]
        assert ngrams == [
            b" ".join(words[start : start + size])
            for start in range(len(words) - size + 1)
        ]


@pytest.mark.parametrize("max_distance, segment_bits", [(2, 2), (1, 4), (3, 16)])
def test_grid_join_returns_exactly_the_pairs_within_manhattan_distance(
    spark, max_distance, segment_bits
):
    fingerprints = make_clustered_fingerprints()
    points = {
        fp: [
            (fp >> shift & 2**segment_bits - 1).bit_count()
            for shift in range(0, 64, segment_bits)
        ]
        for fp in fingerprints
    }
    distances = {
        pair: sum(abs(a - b) for a, b in zip(*map(points.get, pair)))
        for pair in combinations(fingerprints, 2)
    }
    expected = [
        pair for pair, distance in distances.items() if distance <= max_distance
    ]
    assert_rows_equal_unordered(
        manhattan_pairs(
            make_fingerprints_df(spark, fingerprints), max_distance, segment_bits
        ).distinct(),
        expected,
    )


@pytest.mark.parametrize(
    "max_distance, segment_bits, slice_rows",
    [(2, 2, 4096), (2, 32, 8), (4, 8, 30), (0, 4, 8)],
)
def test_finds_all_pairs_across_segment_and_slice_sizes(
    spark, as_if_large, max_distance, segment_bits, slice_rows
):
    fingerprints = make_clustered_fingerprints()
    pair_distances = (
        (*pair, hamming_distance(*pair)) for pair in combinations(fingerprints, 2)
    )
    pairs_df = hamming_pairs(
        make_fingerprints_df(spark, fingerprints),
        max_distance,
        segment_bits,
        slice_rows,
    )
    assert_rows_equal_unordered(
        pairs_df, [pair for pair in pair_distances if pair[2] <= max_distance]
    )


def test_handles_edge_cases_short_texts_and_tied_bits(spark):
    short_rows = [
        (1, "One"),
        (2, "one  TWO"),
        (3, "one\ntwo"),
        (4, "a b c"),
        (5, "a b c d"),
        (6, "É\xa0é"),
        (7, "é é"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *short_rows,
        (8, "far" + " " * 600_000 + "apart"),
        (9, "far apart"),
    ]
    assert_rows_equal_unordered(
        find_simhash_copies(make_documents_df(spark, rows)), reference_groups(rows)
    )


@pytest.mark.parametrize("max_distance, size, segment_bits", [(2, 3, 2), (3, 5, 8)])
def test_groups_transitive_near_duplicates_and_exact_duplicates(
    spark, as_if_large, max_distance, size, segment_bits
):
    words = generate_text("chain", 1300).split()
    rows = [
        (1000 - offset, " ".join(words[offset : offset + 1000]))
        for offset in range(0, 300, 2)
    ]
    rows += [(2000 + i, generate_text("crowd", 30)) for i in range(100)]
    expected = list(reference_groups(rows, max_distance, size))
    fingerprints_per_component = Counter(
        component for _, component in {row[1:3] for row in expected}
    )
    assert max(fingerprints_per_component.values()) >= 5
    assert_rows_equal_unordered(
        find_simhash_copies(
            make_documents_df(spark, rows), max_distance, size, segment_bits
        ),
        expected,
    )


def test_deduplication_preserves_all_columns(spark):
    expected = [
        (*row, *CLASHING_COLUMNS)
        for row, group in zip(EDGE_CASE_ROWS, reference_groups(EDGE_CASE_ROWS))
        if group[-1]
    ]
    assert 0 < len(expected) < len(EDGE_CASE_ROWS)
    assert_rows_equal_unordered(
        drop_simhash_copies(make_documents_df(spark, EDGE_CASE_ROWS)), expected
    )


def test_handles_empty_input(spark):
    assert_rows_equal_unordered(find_simhash_copies(make_documents_df(spark, [])), [])


def test_segment_bits_must_divide_fingerprint_width(spark):
    with pytest.raises(ValueError, match="segment"):
        hamming_pairs(make_fingerprints_df(spark, [1]), segment_bits=5)


def test_the_report_on_stored_documents(spark, medium_dir):
    expected = [
        (row[0], f"{row[1] % 2**64:016x}", *row[2:])
        for row in reference_groups(read_table_rows(medium_dir))
    ]
    assert_rows_equal_unordered(queries.simhash_dedup(spark, medium_dir), expected)
