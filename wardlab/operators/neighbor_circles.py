"""The local join step of NN-descent (Dong et al., 2011): two neighbors of a patient are likely to be neighbors too.

A patient's *circle* is their local neighborhood: the patient, their neighbors and their reverse neighbors. Members
are compared pairwise, unless both were in the circle in the previous round. High-degree patients are split across
multiple circles to keep each one small without dropping members. Circles are partitioned into bundles of bounded
size, and each member's concept set and neighbor list are sent only once per bundle.
"""

from collections.abc import Iterator
from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    col,
    expr,
    inline,
    size,
    when,
)

from wardlab.functions.batches import list_sizes, flatten_lists, pack_sets, unpack_sets
from wardlab.operators.bundles import (
    unpack_encoded_sets,
    search_bundles,
    unpack_column,
    unpack_pages,
)
from wardlab.operators.neighbor_lists import (
    CANDIDATES_SCHEMA,
    NeighborCandidates,
    bars,
    beats_cutoff,
    select_top_candidates,
)
from wardlab.plans.parallel import choose_task_count
from wardlab.plans.storage import Measured, measure_with_metrics

# Target number of (circle, patient) assignments per bundle. The target is reduced if that many neighbor list rows
# would exceed `BUNDLE_BYTES` before packing.
BUNDLE_SEATS = 2_000_000
BUNDLE_BYTES = 2 << 30

# Maximum circles per vectorized batch. Batches are smaller if their total concept count would exceed `STACK_CONCEPTS`.
CIRCLES_PER_STACK = 48
STACK_CONCEPTS = 1 << 19

# A member's neighbor list is only used to filter out existing neighbors, which the merge would deduplicate anyway.
# These duplicates come from new assignments, so the list is sent only while more than this fraction of it is new.
UNCONVERGED_THRESHOLD = 0.1


def _pad_lists(
    values: np.ndarray, sizes: np.ndarray, fill_value: np.ndarray | int
) -> np.ndarray:
    """Convert the flattened lists in `values` to a padded matrix with one row per list."""
    matrix = np.full((len(sizes), sizes.max(initial=0) + 1), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


class _BundleMembers:
    """The patients in one bundle, plus a sentinel member with no concepts that is used for padding."""

    def __init__(self, pages: pa.Table):
        table = unpack_pages(
            pages, patient_id=pa.int64(), bar=pa.float64(), bar_id=pa.int64()
        )
        self.ids, self.bars, self.bar_ids = (
            column.to_numpy() for column in table.columns
        )
        self.concepts = unpack_encoded_sets(pages["concepts"])
        id_list_type = pa.list_(pa.int64())
        self.known = pa.concat_arrays(
            [
                pack_sets(unpack_column(page, id_list_type))
                for page in pages["neighbor_ids"]
            ]
        )
        self.sizes = np.append(list_sizes(self.concepts), 0)
        # Minimum overlap needed to reach each similarity cutoff, as a fraction of the two sets' summed sizes.
        # Slightly underestimated, and always positive.
        self.least_shares = np.append(
            0.9999 * self.bars / (1 + self.bars) + 1e-12, 1
        ).astype(np.float32)

    def overlaps(self, members: np.ndarray) -> np.ndarray:
        """Count shared concepts for every pair in each circle. `members` has one row of member indices per circle."""
        (n_circles, n_members), sizes = members.shape, self.sizes[members]
        concepts = flatten_lists(self.concepts.take(members[members < len(self.ids)]))
        # Codes are assigned in order of first occurrence, so they are contiguous within each circle. Only codes that
        # occur more than once get their own column.
        encoded = pc.dictionary_encode(
            np.repeat(np.arange(n_circles) << 32, sizes.sum(axis=1)) | concepts
        )
        codes = encoded.indices.to_numpy().astype(np.intp)
        circles = encoded.dictionary.to_numpy() >> 32
        is_shared = np.bincount(codes) > 1
        widths = np.bincount(circles[is_shared], minlength=n_circles)
        columns = (
            np.cumsum(is_shared) - (np.cumsum(widths) - widths)[circles]
        ) * is_shared
        incidence = np.zeros((n_circles, n_members, widths.max() + 1), np.float32)
        incidence.ravel()[
            np.repeat(np.arange(members.size) * incidence.shape[2], sizes.ravel())
            + columns[codes]
        ] = 1
        incidence[:, :, 0] = 0
        return incidence @ incidence.transpose(0, 2, 1)

    def offers(self, members: np.ndarray, is_new: np.ndarray) -> NeighborCandidates:
        """Return the pairs in each circle that include a new member, beat the cutoff and are not known neighbors."""
        overlaps = self.overlaps(members)
        sizes = np.maximum(self.sizes[members], 1).astype(np.float32)
        min_overlaps = self.least_shares[members][:, :, None] * (
            sizes[:, :, None] + sizes[:, None]
        )
        pair_indices = np.flatnonzero(
            (overlaps >= min_overlaps) & (is_new[:, :, None] | is_new[:, None])
        )
        rows, columns = np.divmod(pair_indices, members.shape[1])
        src = members.ravel()[rows]
        dst = members[rows // members.shape[1], columns]
        n_shared = overlaps.ravel()[pair_indices]
        candidates = NeighborCandidates(
            self.ids[src],
            self.ids[dst],
            n_shared / (self.sizes[src] + self.sizes[dst] - n_shared),
        )
        is_better = beats_cutoff(
            candidates.similarities,
            candidates.neighbor_ids,
            self.bars[src],
            self.bar_ids[src],
        )
        selected = np.flatnonzero(is_better & (src != dst))
        return candidates.take(
            selected[self._is_unknown(src[selected], candidates.neighbor_ids[selected])]
        )

    def _is_unknown(
        self, member_indices: np.ndarray, neighbor_ids: np.ndarray
    ) -> np.ndarray:
        unique_members, inverse = np.unique(member_indices, return_inverse=True)
        lists = unpack_sets(self.known.take(unique_members))
        known_ids = _pad_lists(
            flatten_lists(lists), list_sizes(lists), self.ids[unique_members, None]
        )
        return (known_ids[inverse] != neighbor_ids[:, None]).all(axis=1)


def _search_bundle(
    assignment_pages: pa.Table, member_pages: pa.Table
) -> Iterator[NeighborCandidates]:
    members = _BundleMembers(member_pages)
    assignments = unpack_pages(
        assignment_pages, circle=pa.int64(), patient_id=pa.int64(), is_new=pa.bool_()
    )
    circles = pc.dictionary_encode(assignments["circle"].to_numpy()).indices.to_numpy()
    member_indices = pc.index_in(
        assignments["patient_id"], pa.array(members.ids)
    ).to_numpy()
    keys = np.sort(
        circles.astype(np.int64) << 32
        | member_indices << 1
        | assignments["is_new"].to_numpy()
    )
    # Mutual neighbors appear twice in each other's circle. Deduplicate to the last entry, which is new if either is.
    keys = keys[np.diff(keys >> 1, append=-1) != 0]
    circle_sizes = np.bincount(keys >> 32)
    keys &= 0xFFFFFFFF
    end_offsets = np.cumsum(circle_sizes)
    size_order = np.argsort(circle_sizes)
    n_concepts = np.add.reduceat(members.sizes[keys >> 1], end_offsets - circle_sizes)
    for size_bucket in np.array_split(
        size_order, ceil(len(size_order) / CIRCLES_PER_STACK)
    ):
        n_batches = min(
            len(size_bucket),
            ceil(len(size_bucket) * n_concepts[size_bucket].max() / STACK_CONCEPTS),
        )
        for batch in np.array_split(size_bucket, n_batches):
            sizes = circle_sizes[batch]
            batch_keys = keys[
                np.repeat(end_offsets[batch] - np.cumsum(sizes), sizes)
                + np.arange(sizes.sum())
            ]
            batch_members, is_new = np.divmod(
                _pad_lists(batch_keys, sizes, len(members.ids) << 1)[:, :-1], 2
            )
            yield members.offers(batch_members, is_new > 0)


def _assign_circle_members(
    lists: DataFrame, length: int, seed: int
) -> tuple[DataFrame, int]:
    """Assign members to the circles of all patients with a new link.

    Return the assignments (`circle`, `patient_id`, `is_new`) and their estimated row count.
    """
    links = inline(arrays_zip("neighbor_ids", "is_new"))
    incoming = lists.select("patient_id", links.alias("centre", "is_new"))
    outgoing = lists.selectExpr(
        "patient_id AS centre",
        "array_append(neighbor_ids, patient_id) AS neighbor_ids",
        "array_append(is_new, false) AS is_new",
    )
    endpoints = incoming.selectExpr("centre", "1 AS n_incoming", "is_new").union(
        outgoing.selectExpr("centre", "0", "array_contains(is_new, true)")
    )
    n_circles = expr(f"int(sum(n_incoming) div {2 * length}) + 1 AS n_circles")
    stats = endpoints.groupBy("centre").agg(
        n_circles, F.sum("n_incoming").alias("n"), F.max("is_new").alias("has_new")
    )
    centers, metrics = measure_with_metrics(
        stats.filter("has_new"), n_seats=expr(f"sum(n + n_circles * {length + 1}L)")
    )
    circle_counts = centers.lookup("centre", "n_circles")
    # Most centers have a single circle. Key it by the center's ID, which takes fewer bytes in a page than a hash.
    circle = expr("if(turn = 0, centre, xxhash64(centre, turn)) AS circle")
    reverse_members = (
        incoming.join(circle_counts, "centre")
        .withColumn("turn", expr(f"pmod(hash(patient_id, {seed}L), n_circles)"))
        .select(circle, "patient_id", "is_new")
    )
    forward_members = (
        outgoing.join(circle_counts, "centre")
        .withColumn("turn", expr("explode(sequence(0, n_circles - 1))"))
        .select(circle, links.alias("patient_id", "is_new"))
    )
    return reverse_members.union(forward_members), metrics["n_seats"] or 0


def candidates_from_circles(lists: Measured, length: int, seed: int) -> DataFrame:
    """Generate candidates for neighbor lists of size `length` by comparing the members of each circle."""

    def search(assignment_pages: pa.Table, member_pages: pa.Table) -> pa.Table:
        return select_top_candidates(
            _search_bundle(assignment_pages, member_pages), length
        ).as_lists()

    assignments, n_assignments = _assign_circle_members(lists.rows, length, seed)
    max_bundle_rows = min(
        BUNDLE_SEATS, BUNDLE_BYTES * lists.n_rows // max(lists.n_bytes, 1) + 1
    )
    n_bundles = choose_task_count(
        assignments.sparkSession,
        n_assignments,
        ceil(max_bundle_rows / 128),
        max_bundle_rows,
    )
    is_unconverged = (
        size(array_remove("is_new", False)) > UNCONVERGED_THRESHOLD * length
    )
    known_ids = (
        when(is_unconverged, col("neighbor_ids"))
        .otherwise(array())
        .alias("neighbor_ids")
    )
    members = replace(
        lists,
        rows=lists.rows.select("patient_id", *bars(length), "concepts", known_ids),
    )
    return search_bundles(
        assignments, "circle", members, n_bundles, search, CANDIDATES_SCHEMA
    )
