"""Extrapolate the sum over a random walk's remaining passes without running them.

The latest levels (degree-normalized probabilities) are fitted as a linear combination of the earlier ones, and that
*recurrence* is extrapolated. A pass only averages levels, so it never increases the maximum residual; only the
recurrence can, by a known factor. This bounds the error of every score. For levels in a DataFrame, the fit uses a
distributed tall-skinny QR (TSQR) decomposition (Demmel et al., 2012), so the driver collects only one passes-by-passes
matrix per walk, regardless of vocabulary size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wardlab.functions.batches import from_matrix, to_matrix
from wardlab.plans.parallel import union_all
from wardlab.plans.passes import Batches, apply_model
from wardlab.plans.storage import materialize, materialize_with_metrics

# Passes are skipped only if every score's error is at most this fraction of the smallest positive score.
RELATIVE_ERROR = 1e-11

_FACTOR_SCHEMA = "walk int, levels array<double>"
_SUMS_SCHEMA = "concept_index bigint, walk int, kept double, sent double, error double"


def fit_recurrence(levels: np.ndarray) -> np.ndarray:
    """Return the least-squares coefficients that predict the last column from the earlier ones."""
    return np.linalg.lstsq(levels[:, :-1], levels[:, -1], rcond=np.finfo(float).eps)[0]


def extrapolate_recurrence(
    recurrence: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return weights on the observed levels equivalent to `weights` on all levels, and the error per unit of residual."""
    n_passes = len(recurrence) + 1
    n_terms = weights.shape[1]
    coefficients = np.eye(n_terms, n_passes)
    for term in range(n_passes, n_terms):
        coefficients[term] = recurrence @ coefficients[term - n_passes + 1 : term]
    error_growth = np.cumsum(np.abs(coefficients[n_passes - 1 : -1, -1]))
    return weights @ coefficients, (weights[:, n_passes:] @ error_growth).max()


def _compute_triangular_factors(batches: Batches) -> Batches:
    """Yield the QR factor R of each walk's `levels`, which has the same Gram matrix and at most one row per pass."""
    factors = {}
    for batch in filter(len, batches):
        walk_ids = batch["walk"].to_numpy()
        levels = to_matrix(batch["levels"])
        for walk in np.unique(walk_ids).tolist():
            factors[walk] = np.linalg.qr(
                np.vstack([*factors.get(walk, ()), levels[walk_ids == walk]]), mode="r"
            )
    for walk, factor in factors.items():
        yield pa.record_batch(
            {
                "walk": np.full(len(factor), walk, np.int32),
                "levels": from_matrix(factor),
            }
        )


def _pivot_levels(passes: Sequence[DataFrame]) -> DataFrame:
    """Pivot all passes into a `levels` array per `concept_index` and `walk`, with 0 until the concept is reached."""
    combined = union_all(
        df.withColumn("pass", lit(index)) for index, df in enumerate(passes)
    )
    level_exprs = ", ".join(
        f"sum(if(pass = {index}, level, 0D))" for index in range(len(passes))
    )
    return materialize(
        combined.groupBy("concept_index", "walk").agg(
            expr(f"array({level_exprs}) AS levels")
        )
    )


def _fit_recurrences(history: DataFrame, walks: range, n_passes: int) -> np.ndarray:
    """Return one row of recurrence coefficients per walk. Walks without levels get a row of zeros."""
    partial_factors = history.select("walk", "levels").mapInArrow(
        _compute_triangular_factors, _FACTOR_SCHEMA
    )
    factors = (
        partial_factors.repartition("walk")
        .mapInArrow(_compute_triangular_factors, _FACTOR_SCHEMA)
        .toArrow()
    )
    recurrences = np.zeros((len(walks), n_passes - 1))
    walk_ids = factors["walk"].to_numpy()
    for walk in np.unique(walk_ids):
        recurrences[walk - walks.start] = fit_recurrence(
            to_matrix(factors["levels"])[walk_ids == walk]
        )
    return recurrences


def forecast_sums(
    passes: Sequence[DataFrame], walks: range, weights: np.ndarray, tolerance: float
) -> DataFrame | None:
    """Return `kept` and `sent` per `concept_index` and `walk`: the level sums weighted by the two rows of `weights`.

    `passes` holds the materialized `level` values of the passes run so far. Returns None unless every walk's error bound
    meets `RELATIVE_ERROR` or the absolute `tolerance`, which is guaranteed once there is a pass for each weight.
    """
    history = _pivot_levels(passes)
    first_walk = walks.start
    is_complete = len(passes) == weights.shape[1]
    coefficients = []
    for recurrence in (
        np.zeros((len(walks), len(passes) - 1))
        if is_complete
        else _fit_recurrences(history, walks, len(passes))
    ):
        effective_weights, error_growth = extrapolate_recurrence(recurrence, weights)
        coefficients.append(
            [*effective_weights, error_growth * np.append(recurrence, -1)]
        )

    def compute_weighted_sums(
        coefficients: np.ndarray, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        row_coefficients = coefficients[batch["walk"].to_numpy() - first_walk]
        concept_levels, outgoing_levels, error = np.einsum(
            "rij,rj->ir", row_coefficients, to_matrix(batch["levels"])
        )
        sums = {
            "kept": np.maximum(concept_levels, 0),
            "sent": np.maximum(outgoing_levels, 0),
            "error": np.abs(error),
        }
        return pa.record_batch(
            {"concept_index": batch["concept_index"], "walk": batch["walk"]} | sums
        )

    def build_convergence_expr(walk: int) -> str:
        max_error = f"max(if(walk = {walk}, error, NULL))"
        min_sum = f"min(if(walk = {walk}, least(kept, sent), NULL))"
        return f"coalesce(NOT isnan({max_error}) AND {max_error} <= greatest({tolerance}D, {RELATIVE_ERROR} * {min_sum}), true)"

    sums = apply_model(
        history, np.array(coefficients), compute_weighted_sums, _SUMS_SCHEMA
    )
    materialized, metrics = materialize_with_metrics(
        sums, settled=expr(" AND ".join(map(build_convergence_expr, walks)))
    )
    return materialized.drop("error") if metrics["settled"] else None
