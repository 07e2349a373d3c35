"""Random walks with restart (personalized PageRank) on the patient graph, for several sources at once.

After `T` iterations, a vertex's score is a weighted sum, over `t` up to `T`, of the probability that a simple random
walk from the source is at that vertex after `t` steps. The graph is bipartite: a walk is at a concept after odd steps
and at a subject after even ones. The only state needed is therefore the vocabulary-sized vector of concept
probabilities, which one pass over the subjects' adjacency lists advances by two steps without shuffling any edges.
Sources share passes in groups whose combined vector size is bounded. `sharded_walks` implements the same steps for
vocabularies too large to broadcast.

Passes operate on *levels*: a vertex's probability divided by its degree, which is the mass it sends along each edge.
A step replaces every level with the mean of its neighbors' levels.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, format_string, posexplode

from wardlab.functions.batches import SparseRows, from_matrix
from wardlab.operators.graph import PatientGraph
from wardlab.operators.sharded_walks import (
    ITERATIONS,
    RESTART_PROBABILITY,
    compute_step_weights,
    run_sharded_walks,
)
from wardlab.operators.walk_forecast import (
    RELATIVE_ERROR,
    extrapolate_recurrence,
    fit_recurrence,
)
from wardlab.plans.ordering import with_row_number, get_top_k_per_group
from wardlab.plans.parallel import create_literal_df, union_all
from wardlab.plans.passes import Batches, Totals, apply_model, sum_partitions
from wardlab.plans.storage import cached, materialize_with_metrics

# Vectors of up to this many concepts are broadcast. The driver then holds one group's vectors for all passes.
MAX_BROADCAST_CONCEPTS = 1 << 17

# Limit on concepts times sources per group. Only affects how many sources share a pass.
MAX_GROUP_CELLS = 1 << 20

_SCORES_SCHEMA = "vertex_id bigint, kind string, scores array<double>"


def _compute_subject_means(levels: np.ndarray, neighbors: SparseRows) -> np.ndarray:
    return neighbors.times(levels) / np.maximum(neighbors.sizes, 1)[:, None]


def _compute_first_step(
    model: tuple[np.ndarray, int], batches: Batches
) -> Iterator[Totals]:
    """Yield partial sums of the concept degrees and the concept probabilities one step from each source."""
    sources, n_concepts = model
    for batch in batches:
        neighbors = SparseRows(batch["neighbors"])
        source_levels = (
            batch["vertex_id"].to_numpy()[:, None] == sources
        ) / np.maximum(neighbors.sizes, 1)[:, None]
        yield np.bincount(
            neighbors.columns, minlength=n_concepts
        ), neighbors.transposed_times(source_levels, n_concepts)


def _advance_two_steps(levels: np.ndarray, batches: Batches) -> Iterator[Totals]:
    """Yield partial sums of the concept probabilities two steps after `levels`."""
    for batch in batches:
        neighbors = SparseRows(batch["neighbors"])
        yield (
            neighbors.transposed_times(
                _compute_subject_means(levels, neighbors), len(levels)
            ),
        )


def _forecast_level_sums(
    history: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return weighted sums of one source's observed and extrapolated levels, with an error bound."""
    recurrence = fit_recurrence(history.T)
    effective_weights, error_growth = extrapolate_recurrence(recurrence, weights)
    return (
        effective_weights @ history,
        error_growth * np.abs(history[-1] - recurrence @ history[:-1]).max(),
    )


def _sum_levels(
    initial_levels: np.ndarray,
    advance: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return weighted sums of successive (concept, source) levels, calling `advance` only until the error bound is met."""
    history = [initial_levels]
    while len(history) < weights.shape[1]:
        history.append(advance(history[-1]))
        sums = []
        for source in range(initial_levels.shape[1]):
            total, error = _forecast_level_sums(
                np.array([levels[:, source] for levels in history]), weights
            )
            if not error <= max(
                tolerance,
                RELATIVE_ERROR
                * total[:, history[-1][:, source] > 0].min(initial=np.inf),
            ):
                break
            sums.append(total)
        else:
            return np.maximum(np.stack(sums, axis=2), 0)
    return np.tensordot(weights, np.array(history), axes=1)


def _run_walk_group(
    graph: PatientGraph,
    subjects: DataFrame,
    sources: np.ndarray,
    restart: float,
    iterations: int,
    tolerance: float,
) -> DataFrame:
    """Return every vertex with a `scores` array holding one score per source."""
    # Add a dummy concept with no edges so that a graph without concepts needs no special case.
    n_concepts = graph.concepts.n_rows + 1
    degrees, probabilities = sum_partitions(
        subjects, (sources, n_concepts), _compute_first_step
    )
    degrees = np.maximum(degrees, 1)

    # Each level vector contributes twice: to the concepts at its own step, and to their subjects one step later.
    weights = compute_step_weights(restart, iterations)
    odd_even_weights = np.stack([weights[1::2], weights[2::2]])
    concept_levels, outgoing_levels = _sum_levels(
        probabilities / degrees[:, None],
        lambda levels: sum_partitions(
            subjects.select("neighbors"), levels, _advance_two_steps
        )[0]
        / degrees[:, None],
        odd_even_weights,
        tolerance,
    )

    def score_subjects(levels: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        is_source = batch["vertex_id"].to_numpy()[:, None] == sources
        scores = SparseRows(batch["neighbors"]).times(levels) + weights[0] * is_source
        return batch.select(["vertex_id", "kind"]).append_column(
            "scores", from_matrix(scores)
        )

    def score_concepts(scores: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_scores = scores[batch["concept_index"].to_numpy()]
        return batch.select(["vertex_id", "kind"]).append_column(
            "scores", from_matrix(batch_scores)
        )

    concepts = graph.concepts.rows.select(
        graph.concept_id().alias("vertex_id"), "kind", "concept_index"
    )
    return apply_model(subjects, outgoing_levels, score_subjects, _SCORES_SCHEMA).union(
        apply_model(
            concepts, concept_levels * degrees[:, None], score_concepts, _SCORES_SCHEMA
        )
    )


def _explode_by_source(scores: DataFrame, sources: Sequence[int]) -> DataFrame:
    source_id_expr = (
        f"array({', '.join(f'{source}L' for source in sources)})[walk] AS source_id"
    )
    return scores.selectExpr(source_id_expr, "vertex_id", "kind", "score")


def compute_walk_scores(
    graph: PatientGraph,
    sources: Sequence[int],
    restart: float = RESTART_PROBABILITY,
    iterations: int = ITERATIONS,
    tolerance: float = 0.0,
    group_cells: int = MAX_GROUP_CELLS,
) -> DataFrame:
    """Return `source_id`, `vertex_id`, `kind` and `score` for every source and vertex.

    Scores start at 1 on the source. Each iteration distributes `1 - restart` of every score evenly over the vertex's
    edges and adds `restart` to the source. If a source is not a subject, all its scores are 0. A positive
    `tolerance` saves passes by allowing each score an error of up to `tolerance` times its vertex's degree.
    """
    if sources and graph.concepts.n_rows > MAX_BROADCAST_CONCEPTS:
        seeds = ((walk, source, 1.0) for walk, source in enumerate(sources))
        restarts = create_literal_df(
            graph.links.sparkSession, "walk int, subject_id bigint, share double", seeds
        )
        return _explode_by_source(
            run_sharded_walks(
                graph, restarts, len(sources), restart, iterations, tolerance
            ),
            sources,
        )

    neighborhoods = graph.neighborhoods(col("concept_index").cast("int")).toDF(
        "vertex_id", "kind", "neighbors"
    )
    subjects, metrics = materialize_with_metrics(neighborhoods, n_subjects=count("*"))
    if not (sources and metrics["n_subjects"]):
        return create_literal_df(
            graph.links.sparkSession,
            "source_id bigint, vertex_id bigint, kind string, score double",
        )
    # Source ids in the concept range are not subjects, so replace them with an id that matches no vertex.
    unused_id = graph.first_concept_id + graph.concepts.n_rows
    group_size = max(1, group_cells // (graph.concepts.n_rows + 1))
    group_scores = []
    with cached(subjects):
        for offset in range(0, len(sources), group_size):
            group = sources[offset : offset + group_size]
            seeds = np.array(
                [
                    source if source < graph.first_concept_id else unused_id
                    for source in group
                ]
            )
            scores = _run_walk_group(
                graph, subjects, seeds, restart, iterations, tolerance
            )
            group_scores.append(
                _explode_by_source(
                    scores.select("*", posexplode("scores").alias("walk", "score")),
                    group,
                )
            )
    return union_all(group_scores)


def _round_significant(score: str, digits: int = 9) -> Column:
    return format_string(f"%.{digits - 1}e", score).cast("double")


def rank_patients_by_walk_score(scores: DataFrame, k: int | None = 10) -> DataFrame:
    """Return each source's top `k` other patients by score, or all if `k` is None, with a one-based rank in `place`.

    Scores are compared to nine significant digits, so ties are broken by id, not by floating-point summation order.
    """
    candidates = scores.filter("kind = 'patient' AND vertex_id <> source_id").select(
        "source_id",
        col("vertex_id").alias("patient_id"),
        "score",
        _round_significant("score").alias("rank"),
    )
    order_by = [desc("rank"), "patient_id"]
    if k is None:
        ranked = with_row_number(
            candidates, order_by, "place", within=["source_id"]
        ).rows.withColumn("place", col("place") + 1)
    else:
        ranked = get_top_k_per_group(candidates, "source_id", order_by, k)
    return ranked.select("source_id", "place", "patient_id", "score")


def get_highest_degree_patients(graph: PatientGraph, n: int) -> list[int]:
    """Return the ids of the `n` highest-degree patients, breaking ties by smaller id."""
    patients = (
        graph.vertices()
        .filter("kind = 'patient'")
        .orderBy(desc("out_degree"), "vertex_id")
    )
    return [row.vertex_id for row in patients.select("vertex_id").take(n)]
