"""Estimate the recall of a nearest-neighbour search against brute-force results for a sample of patients."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from wardlab.functions.batches import list_sizes, flatten_lists, rebatch
from wardlab.operators.neighbor_lists import (
    CANDIDATES_SCHEMA,
    NeighborCandidates,
    top_k_neighbors,
    select_top_candidates,
    explode_neighbors,
    nearest_in_matrix,
)
from wardlab.operators.similarity import BLOCK_SIZE, Tile
from wardlab.plans.passes import Batches, map_with_model

SAMPLE_SIZE = 512

# Number of standard errors between the recall estimate and its lower confidence bound.
STANDARD_ERRORS = 2

_PAIR_KEY = ["patient_id", "neighbor_id"]


@dataclass(frozen=True)
class RecallAudit:
    """The `exact` nearest neighbours of a fixed-size sample: `patient_id`, `place`, `neighbor_id` and `similarity`."""

    exact: pa.Table

    @classmethod
    def of(
        cls, sets: DataFrame, k: int, sample_size: int = SAMPLE_SIZE, seed: int = 0
    ) -> Self:
        """Sample patients by a hash of their ids, and compare them with all materialized `sets` in one pass."""
        non_empty = sets.filter("size(concepts) > 0").select("patient_id", "concepts")
        sampled = (
            non_empty.orderBy(xxhash64("patient_id", lit(seed)))
            .limit(sample_size)
            .toArrow()
        )
        offsets = np.append(0, np.cumsum(list_sizes(sampled["concepts"]))).astype(
            np.int32
        )

        def search_partition(
            model: tuple[np.ndarray, ...], batches: Batches
        ) -> Batches:
            sample = pa.table(
                {
                    "patient_id": model[0],
                    "concepts": pa.ListArray.from_arrays(*model[1:]),
                }
            )

            def search_block(batch: pa.RecordBatch) -> NeighborCandidates:
                block = pa.table(batch).sort_by("patient_id")
                matrix = Tile(sample, block).similarities() * (
                    model[0][:, None] != block["patient_id"].to_numpy()
                )
                return nearest_in_matrix(sample, block, matrix, k)

            yield from select_top_candidates(
                map(search_block, rebatch(batches, BLOCK_SIZE)), k
            ).as_lists().to_batches()

        model = (
            sampled["patient_id"].to_numpy(),
            offsets,
            flatten_lists(sampled["concepts"]),
        )
        candidates = map_with_model(
            non_empty, model, search_partition, CANDIDATES_SCHEMA
        )
        return cls(top_k_neighbors(explode_neighbors(candidates, k), k).toArrow())

    def _is_found(self, neighbors: DataFrame) -> np.ndarray:
        sample_ids_sql = ", ".join(
            [
                "NULL",
                *(
                    f"{patient}L"
                    for patient in self.exact["patient_id"].unique().to_pylist()
                ),
            ]
        )
        found_pairs = set(
            map(
                tuple,
                neighbors.filter(f"patient_id IN ({sample_ids_sql})")
                .select(*_PAIR_KEY)
                .collect(),
            )
        )
        return np.array(
            [
                pair in found_pairs
                for pair in zip(*self.exact.select(_PAIR_KEY).to_pydict().values())
            ],
            bool,
        )

    def lower_bound(self, neighbors: DataFrame) -> float:
        """Return a lower confidence bound on the recall of the given (`patient_id`, `neighbor_id`) pairs."""
        if not self.exact.num_rows:
            return 1.0
        is_found = self._is_found(neighbors)
        patient_indices = np.unique(self.exact["patient_id"], return_inverse=True)[1]
        deviations = np.bincount(patient_indices, is_found - is_found.mean())
        return float(
            is_found.mean()
            - STANDARD_ERRORS * np.linalg.norm(deviations) / len(is_found)
        )

    def by_place(self, neighbors: DataFrame) -> DataFrame:
        """Return the sample's `n_exact`, `n_found` and `recall` for each rank (`place`) in the exact lists."""
        flagged = pa.table(
            {"place": self.exact["place"], "is_found": self._is_found(neighbors)}
        )
        aggregates = (
            expr("count(1) AS n_exact"),
            expr("count_if(is_found) AS n_found"),
        )
        counts_by_rank = (
            neighbors.sparkSession.createDataFrame(flagged)
            .groupBy("place")
            .agg(*aggregates)
        )
        return counts_by_rank.withColumn("recall", col("n_found") / col("n_exact"))
