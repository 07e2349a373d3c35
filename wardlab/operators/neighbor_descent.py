"""Approximate k-nearest-neighbor search over patients, without an all-pairs comparison.

MinHash windows initialize each patient's neighbor list, sized at several times `k`. Rounds of NN-descent then compare
neighbors of neighbors until the top `k` entries converge. No setting limits which patients are reachable this way.
Converged lists are validated against the exact neighbors of a sample; if recall is below the target, the list length
and window size increase and the descent continues. Larger or harder datasets therefore take more work but meet the
same recall target.
"""

import logging
from dataclasses import dataclass, replace
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, expr, posexplode, size, zeroifnull

from wardlab.operators.bundles import unpack_encoded_sets, search_bundles, unpack_pages
from wardlab.operators.neighbor_circles import candidates_from_circles
from wardlab.operators.neighbor_lists import (
    CANDIDATES_SCHEMA,
    EligiblePatients,
    PreviousNeighborLists,
    bars,
    empty_lists,
    explode_neighbors,
    merge_candidates,
    nearest_in_matrix,
)
from wardlab.operators.neighbor_recall import RecallAudit
from wardlab.operators.similarity import Tile
from wardlab.operators.similarity_search import (
    find_pairs_above_cutoffs,
    split_signature,
    with_signatures,
)
from wardlab.plans.ordering import with_row_number
from wardlab.plans.parallel import choose_task_count, run_concurrently, union_all
from wardlab.plans.storage import Measured, measure_as_parquet

N_ORDERINGS = 16
HASHES_PER_ORDERING = 6
WINDOW_SIZE = 384
MIN_RECALL = 0.9
EXACT_SEARCH_THRESHOLD = 0.5

# Approximate number of window rows per task. Each task holds the candidates for all of its rows in memory.
WINDOW_ROWS_PER_BUNDLE = 250_000

# The list length starts at `LIST_LENGTH_FACTOR * k` and grows by `GROWTH_FACTOR` while recall is below the target.
LIST_LENGTH_FACTOR = 3
GROWTH_FACTOR = 1.5

# The lists have converged when a round changes at most this fraction of the top-k entries that were initially new.
CONVERGENCE_THRESHOLD = 0.02

_log = logging.getLogger(__name__)


class RoundStats(NamedTuple):
    """Per-round metrics: list `length`, count and fraction of changed top-k entries, and `recall` if converged."""

    length: int
    n_changed: int
    changed: float
    recall: float | None


@dataclass(frozen=True)
class DescentResult:
    """The converged neighbor lists and the metrics for each round."""

    lists: Measured
    rounds: list[RoundStats]


def candidates_from_windows(
    sets: Measured, k: int, n_orderings: int, window_size: int, seed: int
) -> DataFrame:
    """Sort patients by each of `n_orderings` MinHash signatures and return their top `k` candidates per window."""

    def search_window(members: pa.Table) -> pa.Table:
        return nearest_in_matrix(
            members, members, Tile(members, members).similarities(), k
        ).as_lists()

    def search(assignment_pages: pa.Table, member_pages: pa.Table) -> pa.Table:
        patients = unpack_pages(member_pages, patient_id=pa.int64()).append_column(
            "concepts", unpack_encoded_sets(member_pages["concepts"])
        )
        assignments = unpack_pages(
            assignment_pages, window=pa.int64(), patient_id=pa.int64()
        )
        assignments = assignments.sort_by(
            [("window", "ascending"), ("patient_id", "ascending")]
        )
        member_indices = pc.index_in(
            assignments["patient_id"], patients["patient_id"]
        ).to_numpy()
        windows = np.split(
            member_indices, np.flatnonzero(np.diff(assignments["window"])) + 1
        )
        return pa.concat_tables(
            search_window(patients.take(indices)) for indices in windows
        )

    bands = posexplode(split_signature(n_orderings, HASHES_PER_ORDERING)).alias(
        "ordering", "hashes"
    )
    banded = with_signatures(sets.rows, n_orderings * HASHES_PER_ORDERING, seed).select(
        "patient_id", bands
    )
    bits = 63 // HASHES_PER_ORDERING
    sort_key = f"aggregate(hashes, 0L, (key, hash) -> shiftleft(key, {bits}) | (hash & {(1 << bits) - 1})) AS key"
    keyed = banded.selectExpr("patient_id", "ordering", sort_key)
    ranked = with_row_number(keyed, ["ordering", "key", "patient_id"], "position")
    window = f"(position - ordering * {sets.n_rows}L) div {window_size} * {n_orderings} + ordering AS window"
    n_bundles = choose_task_count(
        sets.rows.sparkSession, ranked.n_rows, fewest=2_000, most=WINDOW_ROWS_PER_BUNDLE
    )
    members = replace(sets, rows=sets.rows.select("patient_id", "concepts"))
    assignments = ranked.rows.selectExpr(window, "patient_id")
    return search_bundles(
        assignments, "window", members, n_bundles, search, CANDIDATES_SCHEMA
    )


def _stored(lists: DataFrame, k: int) -> tuple[Measured, int]:
    """Materialize the neighbor lists as Parquet and return them with the number of new top-`k` entries."""
    n_new = zeroifnull(F.sum(size(array_remove(F.slice("is_new", 1, k), False))))
    materialized, metrics = measure_as_parquet(lists, "neighbors", n_new=n_new)
    return materialized, metrics["n_new"]


def run_nn_descent(
    sets: Measured,
    k: int = 10,
    n_orderings: int = N_ORDERINGS,
    seed: int = 0,
    window_size: int = WINDOW_SIZE,
    min_recall: float = MIN_RECALL,
    earlier: PreviousNeighborLists | None = None,
) -> DescentResult:
    """Build neighbor lists whose top `k` entries reach `min_recall` with high probability.

    The input must be materialized and contain no empty sets. Termination is guaranteed, because the lists are exact
    once a window covers all patients. If `earlier` is given, the search warm-starts from those lists and only
    compares around new or changed entries.
    """
    if not 0 <= min_recall <= 1 or min(n_orderings, window_size) < 1:
        raise ValueError(
            "min_recall must lie between 0 and 1, and orderings and window size must be positive"
        )
    if sets.n_rows < 2:
        return DescentResult(empty_lists(sets), [])
    length, rounds = (
        max(LIST_LENGTH_FACTOR * k, earlier.longest() if earlier else 0),
        [],
    )

    def find_window_candidates() -> DataFrame:
        return candidates_from_windows(
            sets,
            ceil(length / LIST_LENGTH_FACTOR),
            n_orderings,
            window_size,
            seed + len(rounds),
        )

    def initialize_lists() -> tuple[Measured, int]:
        lists, *candidates = (
            earlier.carried_over(sets) if earlier else [empty_lists(sets)]
        )
        return _stored(
            merge_candidates(
                lists, union_all([find_window_candidates(), *candidates]), length
            ),
            k,
        )

    (lists, n_initial_new), audit = run_concurrently(
        sets.rows.sparkSession,
        initialize_lists,
        lambda: RecallAudit.of(sets.rows, k, seed=seed),
    )
    for round_num in count(1):
        lists, n_new = _stored(
            merge_candidates(
                lists, candidates_from_circles(lists, length, seed + round_num), length
            ),
            k,
        )
        change_rate = n_new / max(n_initial_new, 1)
        recall = (
            audit.lower_bound(explode_neighbors(lists.rows, k))
            if change_rate <= CONVERGENCE_THRESHOLD
            else None
        )
        rounds.append(RoundStats(length, n_new, change_rate, recall))
        _log.info("neighbour descent, round %d: %s", round_num, rounds[-1])
        if recall is not None:
            if recall >= min_recall:
                return DescentResult(lists, rounds)
            length, window_size = ceil(GROWTH_FACTOR * length), ceil(
                GROWTH_FACTOR * window_size
            )
            all_new = expr("array_repeat(true, size(neighbor_ids))")
            lists, n_initial_new = _stored(
                merge_candidates(lists, find_window_candidates(), length).withColumn(
                    "is_new", all_new
                ),
                k,
            )


def complete_neighbor_lists(
    eligible: EligiblePatients,
    lists: DataFrame,
    threshold: float = EXACT_SEARCH_THRESHOLD,
) -> DataFrame:
    """Return ranked neighbors for all patients, adding any missing from `lists` with similarity >= `threshold`."""
    sets_with_cutoffs = replace(
        eligible.sets, rows=lists.select("patient_id", "concepts", *bars(eligible.k))
    )
    both_directions = "stack(2, id1, id2, id2, id1) AS (patient_id, neighbor_id)"
    exact_pairs = find_pairs_above_cutoffs(sets_with_cutoffs, threshold).selectExpr(
        both_directions, "similarity"
    )
    return eligible.ranked(
        explode_neighbors(lists, eligible.k).union(exact_pairs).distinct()
    )


def nearest_neighbors_approx(
    sets: Measured,
    k: int = 10,
    n_orderings: int = N_ORDERINGS,
    seed: int = 0,
    window_size: int = WINDOW_SIZE,
    threshold: float = EXACT_SEARCH_THRESHOLD,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbors per patient, with their rank (`place`) and exact similarity.

    `run_nn_descent` builds the lists. An exact search then adds missing neighbors with similarity >= `threshold`, so
    only true top-`k` neighbors below it can be missed. Results are deterministic for the same sets and settings.
    """
    eligible = EligiblePatients.among(sets, k)
    descent = run_nn_descent(
        eligible.sets, k, n_orderings, seed, window_size, min_recall
    )
    return complete_neighbor_lists(eligible, descent.lists.rows, threshold)
