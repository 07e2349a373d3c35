"""Similarity searches that avoid all-pairs comparison: prefix filtering (exact) and MinHash LSH (approximate).

Both take the output of `patient_sets`. The similarity values they return are always exact.
"""

from collections.abc import Callable
from dataclasses import replace
from itertools import chain
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform, xxhash64

from wardlab.functions.batches import (
    from_matrix,
    list_sizes,
    flatten_lists,
    split_batch,
)
from wardlab.functions.vectors import jaccard
from wardlab.plans.joins import SLICE_ROWS, salted_join
from wardlab.plans.parallel import choose_task_count
from wardlab.plans.passes import Batches, apply_model
from wardlab.plans.storage import Measured, materialize, measure

# Filters lower the threshold by this much, so that floating-point error never drops a pair exactly at the threshold.
EPSILON = 1e-9

# Identical sets are deduplicated before searching if more than this many patients share them.
CROWD_SIZE = 16

# The exact search pairs concepts within hash classes, using about one class per this many required shared concepts.
CLASS_SIZE = 32

# Sets per batch during key generation, limited because a set has many more keys than concepts.
KEY_BATCH_SIZE = 1024

BAND_LENGTH = 4


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def with_signatures(sets: DataFrame, n_hashes: int, seed: int) -> DataFrame:
    """Return the non-empty sets with their MinHash `signature`.

    The probability that two signatures match at a given position equals the Jaccard similarity of their sets.
    """

    def add_signatures(salts: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        concepts, codes = np.unique(
            flatten_lists(batch["concepts"]), return_inverse=True
        )
        sizes = list_sizes(batch["concepts"])
        hashes = _splitmix64(concepts.view(np.uint64))
        offsets = np.cumsum(sizes) - sizes
        min_hashes = [
            np.minimum.reduceat(_splitmix64(hashes ^ salt)[codes], offsets)
            for salt in salts
        ]
        return batch.append_column(
            "signature", from_matrix(np.stack(min_hashes, axis=1).view(np.int64))
        )

    salts = np.random.default_rng(seed).integers(
        1 << 64, size=n_hashes, dtype=np.uint64
    )
    non_empty = sets.filter("size(concepts) > 0").select("patient_id", "concepts")
    return apply_model(
        non_empty,
        salts,
        add_signatures,
        "patient_id bigint, concepts array<bigint>, signature array<bigint>",
    )


def split_signature(n_bands: int, length: int) -> Column:
    return expr(
        f"transform(sequence(0, {n_bands - 1}), part -> slice(signature, part * {length} + 1, {length}))"
    )


def _sketch_columns() -> list[Column]:
    """Return the columns of a set's sketch: its id, size and 128 parity bits.

    The Hamming distance between two sets' bits is a lower bound on the size of their symmetric difference.
    """
    parity_template = "aggregate(concepts, 0L, (bits, c) -> if(hash(c) {} 0, bits ^ shiftleft(1L, hash(c) & 63), bits))"
    return [
        expr("patient_id AS id"),
        expr("size(concepts) AS size"),
        expr(f"{parity_template.format('<')} AS low_bits"),
        expr(f"{parity_template.format('>=')} AS high_bits"),
    ]


def _join_task_count(sets: Measured) -> int:
    return choose_task_count(
        sets.rows.sparkSession, sets.n_rows, fewest=500, most=50_000
    )


def _find_pairs_by_shared_key(
    sets: Measured,
    sketches: DataFrame,
    smaller_keys: str,
    larger_keys: str,
    threshold: float,
    slice_rows: int,
) -> DataFrame:
    """Return the pairs that share a join key and have a similarity of at least `threshold`.

    `smaller_keys` and `larger_keys` are SQL expressions for an array of (key, concepts skipped before it), for a pair's
    smaller and larger set. Candidates are pruned inside the join using their sketches and skip counts, so few false
    positives are shuffled and verified against the full sets. If the sketches have a cutoff column (`bar`), pairs that
    cannot beat either side's cutoff are also pruned.
    """
    cutoff_columns = [name for name in ("bar", "bar_id") if name in sketches.columns]

    def build_side(suffix: str, keys: str) -> DataFrame:
        columns = (
            f"{name} AS {name}_{suffix}"
            for name in ("id", "size", "low_bits", "high_bits", *cutoff_columns)
        )
        return sketches.selectExpr(
            *columns, f"inline({keys}) AS (key, skipped_{suffix})"
        )

    min_overlap = f"{(threshold - EPSILON) / (1 + threshold)}D * (size_a + size_b)"
    hamming_distance = (
        "bit_count(low_bits_a ^ low_bits_b) + bit_count(high_bits_a ^ high_bits_b)"
    )
    max_overlap = f"least(size_a, (size_a + size_b - ({hamming_distance})) div 2)"
    max_similarity = f"{max_overlap} / (size_a + size_b - {max_overlap})"
    beats_cutoff = "{0} > bar_{1} OR ({0} = bar_{1} AND id_{2} < bar_id_{1})"
    candidates = (
        salted_join(
            build_side("b", larger_keys),
            build_side("a", smaller_keys),
            "key",
            _join_task_count(sets),
            slice_rows,
        )
        .filter("size_a < size_b OR (size_a = size_b AND id_a < id_b)")
        .filter(f"least(size_a - skipped_a, size_b - skipped_b) >= {min_overlap}")
        .filter(f"{hamming_distance} <= size_a + size_b - 2 * {min_overlap}")
        .filter(
            " OR ".join(
                beats_cutoff.format(max_similarity, *sides) for sides in ("ab", "ba")
            )
            if cutoff_columns
            else "true"
        )
        .selectExpr("least(id_a, id_b) AS id1", "greatest(id_a, id_b) AS id2")
        .distinct()
    )
    for side in (1, 2):
        set_lookup = sets.lookup(
            expr(f"patient_id AS id{side}"), expr(f"concepts AS concepts{side}")
        )
        candidates = candidates.join(set_lookup, f"id{side}")
    scored = candidates.select(
        "id1", "id2", jaccard("concepts1", "concepts2").alias("similarity")
    )
    return scored.filter(col("similarity") >= threshold)


def _search_deduplicated_sets(
    sets: Measured, search: Callable[[Measured], DataFrame], slice_rows: int
) -> DataFrame:
    """Run a pair search with one representative per large group of identical sets, then expand to all group members.

    Otherwise every pair within a group would be generated once for each key of that set.
    """
    by_set = sets.rows.filter("size(concepts) > 0").groupBy("concepts")
    duplicate_groups = measure(
        by_set.agg(expr("min(patient_id) AS leader"), expr("count(1) AS n")).filter(
            f"n > {CROWD_SIZE}"
        )
    )
    if not duplicate_groups.n_rows:
        return search(sets)

    members = materialize(
        sets.rows.join(
            duplicate_groups.lookup("concepts", "leader"), "concepts", "left"
        ).selectExpr("patient_id", "concepts", "coalesce(leader, patient_id) AS leader")
    )
    representative_pairs = search(
        replace(sets, rows=members.filter("patient_id = leader").drop("leader"))
    )
    pairs = representative_pairs.union(
        duplicate_groups.rows.selectExpr("leader", "leader", "1D")
    )
    for side in (1, 2):
        member_lookup = members.selectExpr(
            f"leader AS id{side}", f"patient_id AS member{side}"
        )
        pairs = salted_join(
            materialize(pairs),
            member_lookup,
            f"id{side}",
            _join_task_count(sets),
            slice_rows,
        )
    return pairs.filter("id1 <> id2 OR member1 < member2").selectExpr(
        "least(member1, member2) AS id1",
        "greatest(member1, member2) AS id2",
        "similarity",
    )


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")


def _class_count(n_shared: int) -> int:
    """Return the number of hash classes: a power of two below the required overlap, or 0 if that overlap is 1."""
    return 1 << (n_shared // CLASS_SIZE).bit_length() if n_shared > 1 else 0


def _compute_prefix_keys(
    hashes: np.ndarray, n_shared: int, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's join keys and, for each, how many concepts cannot be shared if it is the first matching key.

    By the pigeonhole principle, two of the first `n_classes + 1` concepts that two sets share fall in the same class.
    These same-class pairs of concept hashes form the keys.
    """
    prefix = hashes[: len(hashes) - n_shared + n_classes + 1]
    if not n_classes:
        return prefix, np.arange(len(prefix))
    classes = prefix % n_classes
    order = np.argsort(classes, stable=True)
    class_starts = np.searchsorted(classes[order], classes[order])
    class_ranks = np.arange(len(prefix)) - class_starts
    second = np.repeat(order, class_ranks)
    first = order[
        np.repeat(class_starts + class_ranks - np.cumsum(class_ranks), class_ranks)
        + np.arange(len(second))
    ]
    return prefix[first] + prefix[second] + np.uint64(n_classes), second - n_classes


def _with_prefix_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the non-empty sets with their join keys as the `smaller` and as the `larger` set of a pair.

    The smaller set determines the number of hash classes.
    """

    def min_overlap_as_smaller(size: int) -> int:
        return ceil((2 * threshold / (1 + threshold) - EPSILON) * size)

    def build_smaller_keys(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        n_shared = min_overlap_as_smaller(len(hashes))
        return [_compute_prefix_keys(hashes, n_shared, _class_count(n_shared))]

    def build_larger_keys(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        n_shared = ceil((threshold - EPSILON) * len(hashes))
        min_overlaps = range(
            min_overlap_as_smaller(n_shared), min_overlap_as_smaller(len(hashes)) + 1
        )
        return [
            _compute_prefix_keys(hashes, n_shared, n_classes)
            for n_classes in set(map(_class_count, min_overlaps))
        ]

    def add_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = _splitmix64(flatten_lists(batch["concepts"]).view(np.uint64))
        hashed_sets = np.split(hashes, np.cumsum(list_sizes(batch["concepts"]))[:-1])
        for name, build_keys in (
            ("smaller", build_smaller_keys),
            ("larger", build_larger_keys),
        ):
            keys_by_set = [build_keys(set_hashes) for set_hashes in hashed_sets]
            keys, skipped = map(np.concatenate, zip(*chain.from_iterable(keys_by_set)))
            offsets = np.cumsum(
                [
                    0,
                    *(sum(len(group) for group, _ in groups) for groups in keys_by_set),
                ],
                dtype=np.int32,
            )
            key_structs = pa.StructArray.from_arrays(
                [keys.view(np.int64), skipped], ["key", "skipped"]
            )
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(offsets, key_structs)
            )
        return batch

    def add_keys_to_batches(batches: Batches) -> Batches:
        return (
            add_keys(chunk)
            for batch in batches
            for chunk in split_batch(batch, KEY_BATCH_SIZE)
        )

    keys_type = "array<struct<key bigint, skipped bigint>>"
    schema = (
        f"{sets.schema.toNullable().toDDL()}, smaller {keys_type}, larger {keys_type}"
    )
    return sets.filter("size(concepts) > 0").mapInArrow(add_keys_to_batches, schema)


def find_similar_pairs(
    sets: Measured, threshold: float = 0.5, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return exactly the pairs `id1` < `id2` whose `similarity` is at least `threshold`.

    Two such sets must share two of their rarest concepts (Wang et al., "Local similarity search for unstructured
    text"), so the join keys are pairs of those concepts, which stay selective even when every individual concept is
    frequent. The similarity itself is computed on the full sets.
    """
    _validate_threshold(threshold)

    def search(sets: Measured) -> DataFrame:
        sketches = materialize(
            _with_prefix_keys(sets.rows, threshold).select(
                *_sketch_columns(), "smaller", "larger"
            )
        )
        return _find_pairs_by_shared_key(
            sets, sketches, "smaller", "larger", threshold, slice_rows
        )

    return _search_deduplicated_sets(sets, search, slice_rows)


def find_pairs_above_cutoffs(sets: Measured, threshold: float) -> DataFrame:
    """Return the `find_similar_pairs` results above either patient's cutoff (`bar`), or tied with an id below `bar_id`.

    The result may include a few extra pairs. However, near-duplicates whose nearest neighbours are already known are
    pruned inside the join using their sketches, so most of their pairs are never materialized. Large groups of
    identical sets should be reduced beforehand.
    """
    _validate_threshold(threshold)
    keyed = _with_prefix_keys(sets.rows, threshold)
    sketches = materialize(
        keyed.select(*_sketch_columns(), "bar", "bar_id", "smaller", "larger")
    )
    return _find_pairs_by_shared_key(
        sets, sketches, "smaller", "larger", threshold, SLICE_ROWS
    )


def find_similar_pairs_approx(
    sets: Measured,
    threshold: float = 0.5,
    miss_rate: float = 0.03,
    band_length: int = BAND_LENGTH,
    seed: int = 0,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Find nearly all pairs with a similarity of at least `threshold`, using MinHash LSH banding.

    A pair exactly at the threshold is missed with probability `miss_rate`. More similar pairs are missed less often,
    and identical sets are always found. Each increment of `band_length` scales the candidate rate of dissimilar pairs
    by their similarity, and requires `1 / threshold` times as many bands; increase it by one for every tenfold growth
    beyond a million patients.
    """
    _validate_threshold(threshold)
    n_bands = (
        1 if threshold == 1 else ceil(log(miss_rate) / log(1 - threshold**band_length))
    )

    def search(sets: Measured) -> DataFrame:
        bands = transform(
            split_signature(n_bands, band_length), lambda band: xxhash64(band)
        ).alias("bands")
        sketches = materialize(
            with_signatures(sets.rows, n_bands * band_length, seed).select(
                *_sketch_columns(), bands
            )
        )
        keys = "transform(bands, band -> (band, 0))"
        return _find_pairs_by_shared_key(
            sets, sketches, keys, keys, threshold, slice_rows
        )

    return _search_deduplicated_sets(sets, search, slice_rows)
