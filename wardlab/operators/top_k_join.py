"""Exact k-nearest-neighbor join over patients, pruning tiles with each patient's current `k`-th best similarity.

Patients are sorted by set size and partitioned into panels of a few blocks. Each panel is first joined with itself to
initialize every patient's similarity cutoff (`bar`), then with other panels within a growing radius. The Jaccard
similarity of two sets is at most the smaller size divided by the larger, so panel pairs that cannot meet any cutoff are
pruned. Within the remaining pairs, a patient skips each block whose set sizes or concepts cannot beat their cutoff.

The savings depend on the data: most tiles are pruned if every patient has close neighbors, and none if the nearest
neighbors are chance matches, since every tile then contains some. Either way, only candidates that beat a cutoff are
emitted, so the row count scales with the number of patients rather than the number of tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, combinations_with_replacement, product, starmap
from math import ceil, comb, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wardlab.functions.batches import SparseRows, list_sizes
from wardlab.operators.neighbor_lists import (
    CANDIDATES_SCHEMA,
    EligiblePatients,
    NeighborCandidates,
    bars,
    beats_cutoff,
    select_top_candidates,
    empty_lists,
    explode_neighbors,
    merge_candidates,
    nearest_in_matrix,
)
from wardlab.operators.similarity import (
    BLOCK_SIZE,
    BLOCKS_PER_PANEL,
    TILES_PER_TASK,
    Tile,
    shared_counts,
)
from wardlab.operators.similarity_search import EPSILON
from wardlab.plans.ordering import with_row_number
from wardlab.plans.parallel import choose_task_count
from wardlab.plans.storage import Measured, materialize, measure_as_parquet

# Factor by which the search radius, measured in panels, grows each round.
RADIUS_GROWTH_FACTOR = 4

_SORT_COLUMNS = ("size", "rarest", "patient_id")


@dataclass(frozen=True)
class TopKJoinResult:
    """The `neighbors`, with total and compared tile and pair counts for eligible patients. Task retries count again."""

    neighbors: DataFrame
    n_tiles: int
    n_compared_tiles: int
    n_pairs: int
    n_compared_pairs: int


def _filter_candidates(queries: pa.Table, targets: pa.Table) -> pa.Table:
    """Return the query patients whose cutoff could be beaten by a patient in `targets`."""
    sets = SparseRows(queries["concepts"])
    target_sizes = list_sizes(targets["concepts"])
    in_targets = np.asarray(
        pc.is_in(
            pc.list_flatten(queries["concepts"]), pc.list_flatten(targets["concepts"])
        )
    )
    max_overlap = np.minimum(
        np.bincount(sets.rows, in_targets, len(sets)), target_sizes.max()
    )
    upper_bound = max_overlap / (
        sets.sizes + np.maximum(target_sizes.min() - max_overlap, 0)
    )
    min_id = targets["patient_id"][0].as_py()
    return queries.filter(
        beats_cutoff(
            upper_bound, min_id, queries["bar"].to_numpy(), queries["bar_id"].to_numpy()
        )
    )


def _count_overlaps(queries: pa.Table, targets: pa.Table) -> np.ndarray:
    return shared_counts(
        SparseRows(queries["concepts"]), SparseRows(targets["concepts"])
    )


def _filter_above_cutoffs(
    queries: pa.Table, targets: pa.Table, overlaps: np.ndarray
) -> NeighborCandidates:
    """Return the pairs that beat the query patient's cutoff, computing similarity only where overlap is sufficient."""
    ids, sizes, cutoffs, cutoff_ids = (
        queries[name].to_numpy() for name in ("patient_id", "size", "bar", "bar_id")
    )
    target_ids, target_sizes = (
        targets[name].to_numpy() for name in ("patient_id", "size")
    )
    min_overlap = (
        np.ceil((cutoffs - EPSILON) / (1 + cutoffs) * (sizes + target_sizes.min()))
        .clip(1)
        .astype(overlaps.dtype)
    )
    rows, columns = np.divmod(
        np.flatnonzero(overlaps >= min_overlap[:, None]), len(targets)
    )
    n_shared = overlaps[rows, columns].astype(float)
    candidates = NeighborCandidates(
        ids[rows],
        target_ids[columns],
        n_shared / (sizes[rows] + target_sizes[columns] - n_shared),
    )
    return candidates.take(
        beats_cutoff(
            candidates.similarities,
            candidates.neighbor_ids,
            cutoffs[rows],
            cutoff_ids[rows],
        )
    )


@dataclass(frozen=True)
class _PanelPairSearch:
    """Neighbor search over panel pairs, with accumulators for the tiles and patient pairs compared."""

    k: int
    block_size: int
    n_tiles: Accumulator
    n_pairs: Accumulator

    def _blocks(self, patients: pa.Table, panel: pa.Scalar) -> list[pa.Table]:
        rows = patients.filter(pc.equal(patients["panel"], panel)).sort_by(
            [(name, "ascending") for name in _SORT_COLUMNS]
        )
        offsets = range(0, rows.num_rows, self.block_size)
        return [
            rows.slice(offset, self.block_size).sort_by("patient_id")
            for offset in offsets
        ]

    def _search_at_home(
        self, left: pa.Table, right: pa.Table
    ) -> list[NeighborCandidates]:
        """Return the top candidates from a tile within one panel, before any cutoffs are known."""
        self.n_tiles.add(1)
        self.n_pairs.add(
            comb(len(left), 2) if left is right else len(left) * len(right)
        )
        return [
            nearest_in_matrix(*view, self.k) for view in Tile(left, right).directions()
        ]

    def _search_abroad(
        self, left: pa.Table, right: pa.Table
    ) -> list[NeighborCandidates]:
        """Search a cross-panel tile, comparing only its unpruned rows and columns, if any, when that is cheaper."""
        sides = [
            (_filter_candidates(left, right), right),
            (_filter_candidates(right, left), left),
        ]
        n_cells = min(
            sum(len(queries) * len(targets) for queries, targets in sides),
            len(left) * len(right),
        )
        self.n_tiles.add(int(n_cells > 0))
        self.n_pairs.add(n_cells)
        if n_cells < len(left) * len(right):
            return [
                _filter_above_cutoffs(
                    queries, targets, _count_overlaps(queries, targets)
                )
                for queries, targets in sides
                if len(queries)
            ]
        overlaps = _count_overlaps(left, right)
        return [
            _filter_above_cutoffs(left, right, overlaps),
            _filter_above_cutoffs(right, left, overlaps.T),
        ]

    def offers(self, patients: DataFrame, n_tasks: int) -> DataFrame:
        """Generate neighbor candidates, given one row per patient and pair (`meeting`) of panels `low` and `high`."""

        def search_panel_pair(group: pa.Table) -> pa.Table:
            low, high = group["low"][0], group["high"][0]
            low_blocks = self._blocks(group, low)
            if low == high:
                candidates = starmap(
                    self._search_at_home, combinations_with_replacement(low_blocks, 2)
                )
            else:
                candidates = starmap(
                    self._search_abroad, product(low_blocks, self._blocks(group, high))
                )
            return select_top_candidates(
                chain.from_iterable(candidates), self.k
            ).as_lists()

        task = expr(f"int(meeting % {n_tasks}) AS task")
        assigned = patients.select(
            task, "low", "high", "panel", *_SORT_COLUMNS, "concepts", *bars(self.k)
        )
        return (
            assigned.repartitionById(n_tasks, "task")
            .groupBy("task", "low", "high")
            .applyInArrow(search_panel_pair, CANDIDATES_SCHEMA)
        )


def _assign_panels(sets: Measured, panel_size: int) -> Measured:
    with_sort_keys = sets.rows.selectExpr(
        "*", "size(concepts) AS size", "concepts[0] AS rarest"
    )
    if sets.n_rows <= panel_size:
        return replace(sets, rows=with_sort_keys.withColumn("panel", lit(0)))
    numbered = with_row_number(with_sort_keys, _SORT_COLUMNS, "panel")
    return replace(
        numbered,
        rows=numbered.rows.withColumn("panel", expr(f"int(panel div {panel_size})")),
    )


def _find_candidate_panel_pairs(
    neighbor_lists: DataFrame, k: int, min_distance: int, max_distance: int
) -> Measured:
    """Return numbered panel pairs in the distance range where one panel's set sizes could meet a cutoff in the other."""
    panels = (
        neighbor_lists.select("panel", "size", *bars(k))
        .groupBy("panel")
        .agg(
            expr("min(size) AS smallest"),
            expr("max(size) AS largest"),
            expr(f"min(size * (bar - {EPSILON})) AS reach_down"),
            expr(
                f"max(if(bar > {EPSILON}, size / (bar - {EPSILON}), double('inf'))) AS reach_up"
            ),
        )
    )
    high_expr = (
        f"explode(sequence(panel + {min_distance}, panel + {max_distance})) AS high"
    )
    pairs = panels.selectExpr("panel AS low", "largest", "reach_up", high_expr).join(
        panels.selectExpr("panel AS high", "smallest", "reach_down"), "high"
    )
    candidate_pairs = pairs.filter(
        "reach_up >= smallest OR reach_down <= largest"
    ).select("low", "high")
    return with_row_number(candidate_pairs, ["low", "high"], "meeting")


def join_top_k(
    sets: Measured, k: int = 10, block_size: int = BLOCK_SIZE
) -> TopKJoinResult:
    """Return the same neighbors as `find_nearest_neighbors`, along with pruning metrics."""
    spark = sets.rows.sparkSession
    eligible = EligiblePatients.among(sets, k)
    n_patients = eligible.sets.n_rows
    sc = spark.sparkContext
    n_blocks = ceil(n_patients / block_size)
    target_panel_count = max(
        1, min(isqrt(16 * sc.defaultParallelism), n_patients // block_size)
    )
    blocks_per_panel = min(
        max(1, ceil(n_blocks / target_panel_count)), BLOCKS_PER_PANEL
    )
    n_panels = ceil(n_blocks / blocks_per_panel)

    def get_task_count(n_panel_pairs: int) -> int:
        return max(
            1,
            min(
                n_panel_pairs,
                choose_task_count(
                    spark, n_panel_pairs * blocks_per_panel**2, 1, TILES_PER_TASK
                ),
            ),
        )

    search = _PanelPairSearch(k, block_size, sc.accumulator(0), sc.accumulator(0))
    neighbor_lists = empty_lists(
        _assign_panels(eligible.sets, blocks_per_panel * block_size)
    )
    intra_panel_rows = neighbor_lists.rows.selectExpr(
        "*", "panel AS meeting", "panel AS low", "panel AS high"
    )
    candidates = search.offers(intra_panel_rows, get_task_count(n_panels))
    radius = 0
    while radius < n_panels - 1:
        neighbor_lists = measure_as_parquet(
            merge_candidates(neighbor_lists, candidates, k), "neighbors"
        )[0]
        min_distance = radius + 1
        radius = min(RADIUS_GROWTH_FACTOR * min_distance, n_panels - 1)
        panel_pairs = _find_candidate_panel_pairs(
            neighbor_lists.rows, k, min_distance, radius
        )
        cross_panel_rows = neighbor_lists.rows.join(
            panel_pairs.lookup("*", expr("explode(array(low, high)) AS panel")), "panel"
        )
        candidates = search.offers(cross_panel_rows, get_task_count(panel_pairs.n_rows))

    # Each patient pair is compared only once, so the final candidates cannot duplicate existing neighbors.
    neighbors = eligible.ranked(
        explode_neighbors(neighbor_lists.rows, k).union(
            explode_neighbors(materialize(candidates), k)
        )
    )
    return TopKJoinResult(
        neighbors,
        comb(n_blocks + 1, 2),
        search.n_tiles.value,
        comb(n_patients, 2),
        search.n_pairs.value,
    )


def find_nearest_neighbors(
    sets: Measured, k: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each patient's exact `k` nearest neighbors with positive similarity, breaking ties by smaller id."""
    return join_top_k(sets, k, block_size).neighbors
