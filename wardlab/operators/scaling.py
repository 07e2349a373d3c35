"""Standardization of sparse patient vectors. Missing features are treated as implicit zeros and are never stored."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, var_pop, when

from wardlab.functions.batches import SparseRows, from_matrix
from wardlab.operators.features import FEATURE_KEY, assemble_vectors, build_dictionary
from wardlab.plans.passes import apply_model
from wardlab.plans.storage import Measured, measure

# A standard deviation this small relative to the mean is floating-point noise in a constant feature.
CONSTANT_TOLERANCE = 1e-13

Scaling = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FeatureSpace:
    """A population's sparse vectors, and the dictionary with each feature's `feature_mean` and `feature_std`."""

    vectors: Measured
    dictionary: Measured


def _present_moment_aggregates() -> list:
    return [
        avg("feature_value").alias("present_mean"),
        var_pop("feature_value").alias("present_variance"),
    ]


def _with_population_moments(present_stats: DataFrame, n_total: int) -> DataFrame:
    """Combine the moments of the `n_patients` who have a feature with the implicit zeros of all other patients."""
    sum_squares = f"n_patients * (present_variance + pow(present_mean, 2) * ({n_total} - n_patients) / {n_total})"
    std = expr(f"sqrt({sum_squares} / {max(n_total - 1, 1)})")
    has_variance = std > CONSTANT_TOLERANCE * F.abs("present_mean")
    return present_stats.withColumns(
        {
            "feature_mean": expr(f"present_mean * (n_patients / {n_total})"),
            "feature_std": when(has_variance, std).otherwise(0.0),
        }
    ).drop("present_mean", "present_variance")


def compute_scaling_stats(features: DataFrame) -> DataFrame:
    """Compute each feature's mean and sample standard deviation over all patients.

    `features` is read twice, so materialize it first.
    """
    n_total = features.select("patient_id").distinct().count()
    present_stats = features.groupBy(*FEATURE_KEY).agg(
        count("*").alias("n_patients"), *_present_moment_aggregates()
    )
    return _with_population_moments(present_stats, n_total).selectExpr(
        *FEATURE_KEY,
        f"{n_total}L AS n_patients",
        "n_patients AS n_present",
        "feature_mean",
        "feature_std",
    )


def build_scaled_dictionary(features: DataFrame) -> Measured:
    """Build the same dictionary as `build_feature_space`, without assembling vectors.

    `features` is read twice, so materialize it first.
    """
    dictionary = build_dictionary(features, *_present_moment_aggregates())
    patients = features.select("patient_id").distinct()
    return replace(
        dictionary, rows=_with_population_moments(dictionary.rows, patients.count())
    )


def build_feature_space(features: DataFrame) -> FeatureSpace:
    """Index long-format features, assemble sparse vectors and compute scaling statistics.

    `features` is read twice, so materialize it first.
    """
    dictionary = build_dictionary(features, *_present_moment_aggregates())
    vectors = measure(
        assemble_vectors(features, dictionary).sortWithinPartitions("patient_id")
    )
    feature_stats = _with_population_moments(dictionary.rows, vectors.n_rows)
    return FeatureSpace(
        vectors, Measured(feature_stats, dictionary.n_rows, dictionary.n_bytes)
    )


def collect_scaling(dictionary: Measured) -> Scaling:
    """Collect the means and unit-variance scale factors (0 for constant features), each the size of one dense row."""
    table = (
        dictionary.rows.select("feature_index", "feature_mean", "feature_std")
        .toArrow()
        .sort_by("feature_index")
    )
    std = table["feature_std"].to_numpy()
    return table["feature_mean"].to_numpy(), np.divide(
        1, std, out=np.zeros_like(std), where=std > 0
    )


def to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    return SparseRows(batch["feature_indices"], batch["feature_values"])


def standardize(space: FeatureSpace) -> DataFrame:
    """Return each patient's dense `raw_vector` and `scaled_vector`. Intended for narrow, filtered feature sets."""

    def standardize_batch(scaling: Scaling, batch: pa.RecordBatch) -> pa.RecordBatch:
        mean, factor = scaling
        raw = to_sparse_rows(batch).dense(len(mean))
        scaled = from_matrix((raw - mean) * factor)
        return pa.record_batch(
            {
                "patient_id": batch["patient_id"],
                "raw_vector": from_matrix(raw),
                "scaled_vector": scaled,
            }
        )

    schema = "patient_id string, raw_vector array<double>, scaled_vector array<double>"
    return apply_model(
        space.vectors.rows, collect_scaling(space.dictionary), standardize_batch, schema
    )
