"""Similarity self-join of documents on the Jaccard similarity of their word n-grams (shingles).

1. Deduplicate documents that have identical shingle sets.
2. Generate candidates from sets that share a MinHash band. Large buckets are split into blocks, and each pair of
   blocks forms a tile.
3. Within each tile, apply Bayesian pruning to drop the pairs that are unlikely to reach the threshold.
4. Join the text only to sets that still have a candidate pair, and verify those pairs exactly.

A large group of near-duplicates produces a large bucket in every band. Such a *dense group* (the `crowd` column) is
tiled once instead of once per band. Its texts are not replicated to the tiles: each set is encoded as its symmetric
difference from the group's first set. These differences are small, and the symmetric difference of any two of them
equals that of the original sets.

Pairs are never shuffled: each tile emits one link count and one spanning edge per set.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from wardlab.functions.batches import from_matrix, list_sizes, flatten_lists, to_matrix
from wardlab.llm.blocks import (
    Batches,
    as_lists,
    to_struct_array,
    slice_by_size,
    make_text_udf,
    concat_ranges,
    releasing,
    rebatch_by_group,
)
from wardlab.llm.components import connected_components, find_component_roots
from wardlab.llm.documents import pack_keyed_rows, select_keyed_texts
from wardlab.llm.minhash import BayesianMinHash, intersection_sizes, shingle_sets
from wardlab.llm.storage import get_shuffle_partitions, stage, stage_with_metric
from wardlab.plans.storage import measure, measure_with_metrics

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TOLERANCE = 1e-6

# Approximate size of a bucket's blocks, in sets or shingles, whichever limit is reached first.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 18
PRUNED_PAIRS = 1 << 16

# Dense group blocks store only symmetric differences, so they fit this many times as many sets.
DENSE_GROUP_BLOCKS = 4

_BUCKET_KEY = ["band", "bucket"]
_BLOCK_PAIR_KEY = ["low_block", "high_block"]
_TILE_KEY = [*_BUCKET_KEY, *_BLOCK_PAIR_KEY]
_MEMBER_COLUMNS = ["set_id", "crowd", "copies", "n_shingles", "signature"]
_DIFFERENCE_SCHEMA = "set_id long, crowd long, copies long, n_shingles long, signature array<long>, apart array<long>"
_LINKS_SCHEMA = "node long, root long, n_links long"


def _summarize_links(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each linked set's number of linked documents and the smallest set id in its connected component."""
    set_ids = np.asarray(members["set_id"])
    copies = np.asarray(members["copies"])
    nodes, roots = find_component_roots(set_ids[left], set_ids[right])
    n_links = np.zeros(len(nodes), np.int64)
    for src, dst in ((left, right), (right, left)):
        np.add.at(n_links, np.searchsorted(nodes, set_ids)[src], copies[dst])
    return pa.record_batch({"node": nodes, "root": roots, "n_links": n_links})


@dataclass(frozen=True)
class _SetComparator:
    """Executor-side sketching, pruning and verification for the similarity join."""

    threshold: float
    shingle_words: int
    minhash: BayesianMinHash

    def sketch(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        return to_struct_array(
            digest=pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ]
            ),
            n_shingles=pa.array(map(len, sets), pa.int64()),
            signature=from_matrix(self.minhash.signatures(sets)),
        )

    def _candidates(
        self, members: pa.RecordBatch, offsets: np.ndarray, across: str = "crowd"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tile's row pairs that differ in the `across` column and survive pruning, sorted by left row."""
        block, low, high, band, size, group = (
            np.asarray(members[name])
            for name in ("block", *_BLOCK_PAIR_KEY, "band", "n_shingles", across)
        )
        signatures = to_matrix(members["signature"])
        rows = np.arange(members.num_rows)
        n_rows = np.diff(offsets)
        high_starts = np.repeat(
            offsets[:-1] + np.add.reduceat(block != high, offsets[:-1], dtype=np.int64),
            n_rows,
        )
        right_starts = np.maximum(rows + 1, high_starts)
        n_pairs = np.where(
            block == low, np.repeat(offsets[1:], n_rows) - right_starts, 0
        )
        pairs = []
        for chunk in slice_by_size(n_pairs, PRUNED_PAIRS):
            left = np.repeat(rows[chunk], n_pairs[chunk])
            right = concat_ranges(right_starts[chunk], n_pairs[chunk])
            eligible = (
                np.minimum(size[left], size[right])
                / np.maximum(size[left], size[right])
                >= self.threshold
            )
            eligible &= group[left] != group[right]
            pairs.append(
                self.minhash.prune(signatures, band, left[eligible], right[eligible])
            )
        return tuple(np.concatenate(pairs, axis=1))

    def keep_candidates(self, batches: Batches) -> Batches:
        """Yield the tile members that are still in a candidate pair after pruning."""
        for members, offsets in rebatch_by_group(batches, *_TILE_KEY):
            yield members.take(
                np.flatnonzero(
                    np.bincount(np.concatenate(self._candidates(members, offsets)))
                )
            )

    def _links(
        self, members: pa.RecordBatch, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left, right = self._candidates(members, offsets)
        sizes = np.asarray(members["n_shingles"])
        pair_offsets = np.searchsorted(left, offsets)
        n_shared = np.zeros(len(left), np.int64)
        for tiles in slice_by_size(
            np.add.reduceat(sizes, offsets[:-1]), BLOCK_SHINGLES
        ):
            base = offsets[tiles.start]
            sets = shingle_sets(
                members["text"][base : offsets[tiles.stop]], self.shingle_words
            )
            for tile in range(tiles.start, tiles.stop):
                start = offsets[tile]
                pairs = slice(pair_offsets[tile], pair_offsets[tile + 1])
                tile_sets = sets[start - base : offsets[tile + 1] - base]
                n_shared[pairs] = intersection_sizes(
                    tile_sets, left[pairs] - start, right[pairs] - start
                )
        is_similar = (
            n_shared / (sizes[left] + sizes[right] - n_shared) >= self.threshold
        )
        return left[is_similar], right[is_similar]

    def verify(self, batches: Batches) -> Batches:
        """Verify the candidate pairs in bucket tiles against their texts and yield link summaries."""
        for members, offsets in rebatch_by_group(batches, *_TILE_KEY):
            yield _summarize_links(members, *self._links(members, offsets))

    def subtract(self, batches: Batches) -> Batches:
        """Compute `apart`, each member's symmetric difference from the first set of its dense group.

        Every chunk (`lot`) must start with that first set.
        """
        for members, offsets in rebatch_by_group(batches, "crowd", "lot"):
            for start, end in pairwise(offsets):
                chunk = members[start:end]
                sets = shingle_sets(chunk["text"], self.shingle_words)
                diffs = [
                    np.setxor1d(shingles, sets[0], assume_unique=True)
                    for shingles in sets
                ]
                diff_lists = as_lists(
                    np.concatenate(diffs).view(np.int64), [*map(len, diffs)]
                )
                yield chunk.select(_MEMBER_COLUMNS).append_column("apart", diff_lists)[
                    min(chunk["lot"][0].as_py(), 1) :
                ]

    def verify_crowds(self, batches: Batches) -> Batches:
        """Verify the candidate pairs in dense group tiles from their symmetric differences and yield link summaries."""
        for members, offsets in rebatch_by_group(batches, "crowd", *_BLOCK_PAIR_KEY):
            for start, end in pairwise(offsets):
                tile = members[start:end]
                left, right = self._candidates(
                    tile, np.array([0, end - start]), across="set_id"
                )
                sizes = np.asarray(tile["n_shingles"])
                diff_sizes = list_sizes(tile["apart"])
                diffs = np.split(
                    flatten_lists(tile["apart"]), np.cumsum(diff_sizes)[:-1]
                )
                n_unshared = (
                    diff_sizes[left]
                    + diff_sizes[right]
                    - 2 * intersection_sizes(diffs, left, right)
                )
                n_shared = (sizes[left] + sizes[right] - n_unshared) // 2
                is_similar = n_shared / (n_shared + n_unshared) >= self.threshold
                yield _summarize_links(tile, left[is_similar], right[is_similar])


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty shingle set with its first document. `set_id` increases in document order."""
    first_doc = F.min(struct("doc_key", "doc_id", "n_shingles", "signature")).alias(
        "first"
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc, count("*").alias("copies"))
    )
    sorted_sets = distinct_sets.select("digest", "copies", "first.*").orderBy("doc_key")
    return stage(
        sorted_sets.withColumn("set_id", monotonically_increasing_id()), "shingle-sets"
    )


def _explode_bands(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.select(*columns, posexplode("signature").alias(*_BUCKET_KEY))


def _n_blocks(n_shingles: Column, sets_per_block: int) -> Column:
    """Return an aggregate expression for the number of blocks that a group of sets needs."""
    blocks_needed = greatest(
        count("*") / sets_per_block, F.sum(n_shingles) / BLOCK_SHINGLES
    )
    return ceil(blocks_needed).cast("int").alias("n_blocks")


def _assigned_block() -> Column:
    return pmod(F.hash("set_id"), "n_blocks")


def _all_blocks() -> Column:
    return sequence(lit(0), col("n_blocks") - 1)


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one of `n_blocks` blocks and replicate it to every tile that includes that block."""
    return (
        members.withColumn("block", _assigned_block())
        .withColumn("other", explode(_all_blocks()))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .drop("other", "n_blocks")
    )


def _repartition_and_sort(
    rows: DataFrame, key: list[str], sort_column: str
) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *key
    ).sortWithinPartitions(*key, sort_column)


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    # If the member keys are few enough to broadcast, Spark filters the texts before shuffling them.
    member_keys = measure(members.select("doc_key").distinct()).lookup("doc_key")
    member_texts = (
        texts.groupBy("doc_key")
        .agg(first("text").alias("text"))
        .join(member_keys, "doc_key", "semi")
    )
    return members.join(member_texts, "doc_key").drop("doc_key")


def _find_candidate_buckets(sets: DataFrame) -> tuple[DataFrame, int]:
    """Return the buckets that hold more than one set, and the total size of the multi-block buckets.

    Each bucket has its size `n`, its `n_blocks` and its smallest set id, `first`.
    """
    buckets = (
        _explode_bands(sets, "set_id", "n_shingles")
        .groupBy(*_BUCKET_KEY)
        .agg(
            count("*").alias("n"),
            _n_blocks(col("n_shingles"), BLOCK_SETS),
            F.min("set_id").alias("first"),
        )
    )
    return stage_with_metric(
        buckets.filter("n > 1"),
        "shared-buckets",
        expr("coalesce(sum(if(n_blocks > 1, n, 0)), 0)"),
    )


def _find_dense_group_members(
    sets: DataFrame, buckets: DataFrame, n_large_bucket_rows: int
) -> tuple[DataFrame, int]:
    """Return the sets that belong to a dense group, and their count.

    `crowd` is the id of the group's first set, and `n_blocks` is the number of blocks that the group's texts need.

    Sets connected through large buckets form a dense group if they yield no more pairs than those buckets combined.
    A sparse component, such as a long chain, is cheaper to process bucket by bucket.
    """
    large_buckets = measure(buckets.filter("n_blocks > 1"))
    edges = (
        _explode_bands(sets, "set_id")
        .join(large_buckets.lookup(*_BUCKET_KEY, "first"), _BUCKET_KEY)
        .select("set_id", "first")
    )
    roots = connected_components(
        edges.distinct().toDF("node", "root"), n_large_bucket_rows
    ).toDF("set_id", "crowd")
    components = measure(
        roots.union(roots.selectExpr("crowd AS set_id", "crowd").distinct())
    )
    members = sets.join(components.lookup("*"), "set_id").select(
        *_MEMBER_COLUMNS, "doc_key"
    )
    component_buckets = large_buckets.rows.withColumnRenamed("first", "set_id").join(
        components.lookup("*"), "set_id"
    )
    dense_groups = (
        members.groupBy("crowd")
        .agg(count("*").alias("n_sets"), _n_blocks(col("n_shingles"), BLOCK_SETS))
        .join(
            component_buckets.groupBy("crowd").agg(
                F.sum(F.pow("n", 2)).alias("n_pairs")
            ),
            "crowd",
        )
        .filter("pow(n_sets, 2) <= n_pairs")
    )
    return stage_with_metric(
        members.join(measure(dense_groups).lookup("crowd", "n_blocks"), "crowd"),
        "crowds",
        count("*"),
    )


def _find_dense_group_links(
    members: DataFrame, texts: DataFrame, comparator: _SetComparator
) -> DataFrame:
    """Find the links within each dense group.

    A group's texts are hash-partitioned into chunks (`lot`), and only its first text is replicated to every chunk.
    """
    chunk_ids = when(col("set_id") == col("crowd"), _all_blocks()).otherwise(
        array(_assigned_block())
    )
    partitioned = _repartition_and_sort(
        _with_texts(members, texts).withColumn("lot", explode(chunk_ids)),
        ["crowd", "lot"],
        "set_id",
    )
    diffs = stage(
        partitioned.mapInArrow(releasing(comparator.subtract), _DIFFERENCE_SCHEMA),
        "differences",
    )
    block_counts = measure(
        diffs.groupBy("crowd").agg(
            _n_blocks(F.size("apart"), DENSE_GROUP_BLOCKS * BLOCK_SETS)
        )
    )
    # These pairs are compared only here, so prune them as if they had collided in the first band.
    tiled = _replicate_to_tiles(
        diffs.join(block_counts.lookup("*"), "crowd")
    ).withColumn("band", lit(0))
    return _repartition_and_sort(
        tiled, ["crowd", *_BLOCK_PAIR_KEY], "block"
    ).mapInArrow(releasing(comparator.verify_crowds), _LINKS_SCHEMA)


def _find_bucket_links(
    sets: DataFrame, buckets: DataFrame, texts: DataFrame, comparator: _SetComparator
) -> DataFrame:
    """Find the links within the staged buckets between sets with different `crowd` values."""
    # Once staged, both sides reach the join through a plain shuffle, so AQE can split skewed partitions.
    bucketed = _explode_bands(sets, "set_id").join(
        buckets.select(*_BUCKET_KEY, "n_blocks"), _BUCKET_KEY
    )
    members = _replicate_to_tiles(
        bucketed.join(sets.select(*_MEMBER_COLUMNS, "doc_key"), "set_id")
    )
    candidates = _repartition_and_sort(members, _TILE_KEY, "block").mapInArrow(
        releasing(comparator.keep_candidates), members.schema
    )
    with_texts = _with_texts(stage(candidates, "candidates"), texts)
    return _repartition_and_sort(with_texts, _TILE_KEY, "block").mapInArrow(
        releasing(comparator.verify), _LINKS_SCHEMA
    )


def _find_all_links(
    sets: DataFrame, texts: DataFrame, comparator: _SetComparator
) -> DataFrame:
    """Return the link summaries of all tiles. Each pair of sets is counted at most once."""
    buckets, n_large_bucket_rows = _find_candidate_buckets(sets)
    members, n_members = (
        _find_dense_group_members(sets, buckets, n_large_bucket_rows)
        if n_large_bucket_rows
        else (None, 0)
    )
    if not n_members:
        return _find_bucket_links(
            sets.withColumn("crowd", col("set_id")), buckets, texts, comparator
        )

    group_counts = (
        _explode_bands(members, "crowd")
        .groupBy(*_BUCKET_KEY, "crowd")
        .agg(count("*").alias("n"))
    )
    mixed_buckets = stage(
        buckets.join(group_counts, [*_BUCKET_KEY, "n"], "left_anti"), "mixed-buckets"
    )
    with_groups = sets.join(
        measure(members.select("set_id", "crowd")).lookup("*"), "set_id", "left"
    )
    cross_group_links = _find_bucket_links(
        with_groups.withColumn("crowd", coalesce("crowd", "set_id")),
        mixed_buckets,
        texts,
        comparator,
    )
    return cross_group_links.union(_find_dense_group_links(members, texts, comparator))


def _assign_duplicate_classes(
    docs: DataFrame, threshold: float, shingle_words: int, tolerance: float
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    comparator = _SetComparator(
        threshold, shingle_words, BayesianMinHash.design(threshold, tolerance)
    )
    texts = select_keyed_texts(docs)
    sketch = make_text_udf(
        comparator.sketch, "digest binary, n_shingles long, signature array<long>"
    )(col("text"))
    sketches = stage(
        texts.withColumn("sketch", sketch).select("doc_id", "doc_key", "sketch.*"),
        "sketches",
    )
    sets = _deduplicate_sets(sketches)
    links, n_edges = stage_with_metric(
        _find_all_links(sets, texts, comparator), "links", count("*")
    )

    roots = connected_components(links, n_edges).withColumnRenamed("node", "set_id")
    class_ids = roots.join(
        sets.select(col("set_id").alias("root"), col("doc_id").alias("root_id")), "root"
    )
    link_counts = links.groupBy(col("node").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    classes = sets.join(link_counts, "set_id", "left").join(class_ids, "set_id", "left")
    classes = classes.select(
        "digest",
        when(isnull("root"), col("doc_id")).otherwise(col("root_id")).alias("class_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        when(isnull("root"), col("doc_key")).alias("first_key"),
    )
    has_no_shingles = col("n_shingles") == 0
    return sketches.join(classes, "digest", "left").select(
        "doc_key",
        "doc_id",
        when(has_no_shingles, col("doc_id"))
        .otherwise(col("class_id"))
        .alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        (has_no_shingles | col("doc_key").eqNullSafe(col("first_key"))).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Link the rows whose sets of word n-grams have a Jaccard similarity of at least `threshold`.

    Every link is verified, so there are no false positives. The false negative probability is on the order of
    `tolerance` for a pair right at the threshold, and far lower above it.

    Returns one row per input row: `doc_id`, `class_id` (the smallest id in its connected component), `n_links` (the
    number of other rows linked to it, including exact duplicates) and `kept`, which marks the first document of each
    class.

    A text with fewer than `shingle_words` words is a single shingle; a text that is null or has no words has no links.
    Null ids sort last, and texts with the same id are ordered by hash. Duplicate rows are linked to each other and get
    the same result. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_classes(docs, threshold, shingle_words, tolerance).drop(
        "doc_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all columns. Duplicate rows are returned once."""
    key_counts = (
        _assign_duplicate_classes(docs, threshold, shingle_words, tolerance)
        .groupBy("doc_key", "kept")
        .count()
    )
    duplicate_keys, metrics = measure_with_metrics(
        key_counts.filter("NOT kept OR count > 1"), n_repeated=count_if("kept")
    )
    rows = pack_keyed_rows(docs)
    deduplicated = rows.join(duplicate_keys.lookup("doc_key"), "doc_key", "left_anti")
    if metrics["n_repeated"]:
        duplicate_rows = rows.join(
            duplicate_keys.lookup("*").filter("kept"), "doc_key", "left_semi"
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["doc_key"]))
    return deduplicated.select("row.*")
