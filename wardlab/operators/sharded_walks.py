"""Random walks with restart that keep their vectors on the executors, for vocabularies and restart sets of any size.

As in `walks`, each pass advances the concepts' *levels* (degree-normalized probabilities) by two steps. Here the levels
are a DataFrame with one row per reached concept and walk. The subjects' adjacency lists are cached in partitions of
bounded size; a pass sends each partition only the levels of its own concepts and sums the partial results. Every few
passes, `walk_forecast` tries to extrapolate the sum of the remaining passes from the completed ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, posexplode, struct

from wardlab.functions.batches import SparseRows, from_matrix, flatten_lists
from wardlab.operators.graph import PatientGraph
from wardlab.operators.walk_forecast import forecast_sums
from wardlab.plans.parallel import choose_task_count, union_all
from wardlab.plans.resident import (
    CachedPartitions,
    hash_partition_column,
    resident,
    routes,
)
from wardlab.plans.storage import materialize, measure

RESTART_PROBABILITY = 0.15
ITERATIONS = 100

# Passes between forecast attempts, since each one reads the levels of all previous passes. Does not affect the scores.
FORECAST_INTERVAL = 8

# Approximate bytes of adjacency lists per partition, and the number of walks batched into the same passes.
PART_BYTES = 16 << 20
GROUP_WALKS = 8


def compute_step_weights(restart: float, iterations: int) -> np.ndarray:
    """Return the weight of each walk length (0, 1, 2... steps) in the final scores, padded to end on an even step."""
    weights = np.zeros(1 + 2 * max(1, (iterations + 1) // 2))
    weights[:iterations] = restart * (1 - restart) ** np.arange(iterations)
    weights[iterations] = (1 - restart) ** iterations
    return weights


def _build_local_levels(
    subjects: pa.Table, routed_levels: pa.Table, walks: range
) -> tuple[SparseRows, pa.Array, np.ndarray]:
    """Return a partition's locally indexed adjacency lists, its concepts, and a concept-by-walk matrix of levels."""
    neighbors = SparseRows(subjects["concepts"])
    encoded = pc.dictionary_encode(flatten_lists(subjects["concepts"]))
    neighbors.columns, levels = encoded.indices.to_numpy(), np.zeros(
        (len(encoded.dictionary), len(walks))
    )
    rows = pc.index_in(routed_levels["concept_index"], encoded.dictionary).to_numpy()
    levels[rows, routed_levels["walk"].to_numpy() - walks.start] = routed_levels[
        "level"
    ].to_numpy()
    return neighbors, encoded.dictionary, levels


@dataclass(frozen=True)
class _WalkGroup:
    """A batch of `walks` computed in the same passes. `send` replicates concept rows to the partitions using them."""

    subjects: CachedPartitions
    send: Callable[[DataFrame], DataFrame]
    walks: range

    def two_steps(self, levels: DataFrame) -> DataFrame:
        """Advance the `level` of each `concept_index` and `walk` by two steps."""
        walks = self.walks

        def propagate(subjects: pa.Table, routed_levels: pa.Table) -> pa.Table:
            neighbors, concepts, levels = _build_local_levels(
                subjects, routed_levels, walks
            )
            means = neighbors.times(levels) / np.maximum(neighbors.sizes, 1)[:, None]
            neighbors.values = 1 / flatten_lists(subjects["degrees"])
            next_levels = neighbors.transposed_times(means, len(concepts))
            rows, columns = next_levels.nonzero()
            walk_ids = (columns + walks.start).astype(np.int32)
            return pa.table(
                {
                    "concept_index": concepts.take(rows),
                    "walk": walk_ids,
                    "moved": next_levels[rows, columns],
                }
            )

        routed_levels = self.send(levels.select("concept_index", "walk", "level"))
        partial_sums = self.subjects.meet(
            routed_levels, propagate, "concept_index bigint, walk int, moved double"
        )
        return partial_sums.groupBy("concept_index", "walk").agg(
            F.sum("moved").alias("level")
        )

    def summed_levels(
        self, initial_levels: DataFrame, weights: np.ndarray, tolerance: float
    ) -> DataFrame:
        """Sum the levels using the step `weights`, giving `kept` for the concepts and `sent` for their subjects."""
        odd_even_weights = np.stack([weights[1::2], weights[2::2]])
        history = [materialize(initial_levels)]
        sums = None
        while sums is None:
            for _ in range(
                min(FORECAST_INTERVAL, odd_even_weights.shape[1] - len(history))
            ):
                history.append(materialize(self.two_steps(history[-1])))
            sums = forecast_sums(history, self.walks, odd_even_weights, tolerance)
        return sums

    def received(self, sums: DataFrame) -> DataFrame:
        """Return each subject's `walk`, `vertex_id`, `kind` and `score`, the sum of its concepts' `sent` values."""
        walks = self.walks

        def score_subjects(subjects: pa.Table, routed_levels: pa.Table) -> pa.Table:
            neighbors, _, levels = _build_local_levels(subjects, routed_levels, walks)
            return subjects.select(["vertex_id", "kind"]).append_column(
                "scores", from_matrix(neighbors.times(levels))
            )

        routed_levels = self.send(
            sums.selectExpr("concept_index", "walk", "sent AS level")
        )
        scored = self.subjects.meet(
            routed_levels,
            score_subjects,
            "vertex_id bigint, kind string, scores array<double>",
        )
        by_walk = scored.select(
            "vertex_id", "kind", posexplode("scores").alias("walk", "score")
        )
        return by_walk.withColumn("walk", col("walk") + walks.start)


def run_sharded_walks(
    graph: PatientGraph,
    restarts: DataFrame,
    n_walks: int,
    restart: float = RESTART_PROBABILITY,
    iterations: int = ITERATIONS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return `walk`, `vertex_id`, `kind` and `score` for every vertex in each of `n_walks` walks, numbered from 0.

    `restarts` gives the start and restart probability (`share`) for each `walk` and `subject_id`; ids that match no
    subject are ignored. Other behaviour is the same as in `walks.compute_walk_scores`.
    """
    neighborhoods = graph.neighborhoods(struct("concept_index", "degree")).toDF(
        "vertex_id", "kind", "links"
    )
    columns = [
        "vertex_id",
        "kind",
        "links.concept_index AS concepts",
        "links.degree AS degrees",
    ]
    adjacency = measure(neighborhoods.selectExpr(*columns))
    weights = compute_step_weights(restart, iterations)
    sources = materialize(
        adjacency.rows.join(
            restarts.withColumnRenamed("subject_id", "vertex_id"), "vertex_id"
        )
    )
    initial_levels = (
        sources.selectExpr(
            "walk",
            "try_divide(share, size(concepts)) AS share",
            "inline(arrays_zip(concepts, degrees))",
        )
        .groupBy(col("concepts").alias("concept_index"), "walk")
        .agg(expr("sum(share / degrees) AS level"))
    )
    n_partitions = choose_task_count(
        restarts.sparkSession, adjacency.n_bytes, PART_BYTES // 16, PART_BYTES
    )
    scores = [
        sources.select(
            "walk",
            "vertex_id",
            "kind",
            (col("share") * float(weights[0])).alias("score"),
        )
    ]
    sums = []
    with resident(
        adjacency.rows.select("*", hash_partition_column("vertex_id", n_partitions)),
        n_partitions,
    ) as subjects:
        partition_concepts = subjects.rows.select(
            "part", explode("concepts").alias("concept_index")
        ).distinct()
        with routes(partition_concepts, "concept_index") as send:
            for start in range(0, n_walks, GROUP_WALKS):
                group = _WalkGroup(
                    subjects, send, range(n_walks)[start : start + GROUP_WALKS]
                )
                sums.append(
                    group.summed_levels(
                        initial_levels.filter(col("walk").isin(*group.walks)),
                        weights,
                        tolerance,
                    )
                )
                scores.append(materialize(group.received(sums[-1])))

    concept_id = graph.concept_id().alias("vertex_id")
    walk_ids = expr(f"explode(sequence(0, {n_walks - 1}))")
    scores += [
        group_sums.select("walk", concept_id, col("kept").alias("score"))
        for group_sums in sums
    ]
    concepts = graph.concepts.rows.select(
        walk_ids.alias("walk"), concept_id, "kind", "degree"
    )
    # Concept sums are degree-normalized, so multiply by the degree to get a probability.
    score = expr("coalesce(sum(score), 0D) * coalesce(max(degree), 1) AS score")
    return (
        union_all([*scores, concepts])
        .groupBy("walk", "vertex_id")
        .agg(F.max("kind").alias("kind"), score)
    )


def run_cohort_walk(
    graph: PatientGraph,
    cohort: DataFrame,
    restart: float = RESTART_PROBABILITY,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return `vertex_id`, `kind` and `score` for a walk that starts and restarts uniformly over the cohort.

    The cohort may contain any number of `patient_id`s. If it is empty, all scores are 0.
    """
    members = measure(cohort.select("patient_id").distinct())
    share = lit(1 / max(members.n_rows, 1)).alias("share")
    restarts = members.lookup(
        lit(0).alias("walk"), col("patient_id").alias("subject_id"), share
    )
    return run_sharded_walks(graph, restarts, 1, restart, iterations).drop("walk")
