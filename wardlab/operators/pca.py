"""PCA of standardized patient vectors. Centring is applied after aggregation to keep the vectors sparse.

A fitted projection is a table with one row per feature, and is applied by a join. The exact fit takes one pass over
the patients, and then several over a cached, sparse table of feature cross-products. The approximate fit iterates over
the patients instead, so it also suits very high-dimensional vectors. Both keep their directions in a table, and neither
builds a covariance matrix larger than `START_CELLS`.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    expr,
    inline,
    posexplode,
    zip_with,
)

from wardlab.functions.batches import from_matrix, to_matrix
from wardlab.functions.vectors import literal_points
from wardlab.operators.covariance import (
    DIRECTIONS,
    IS_FEATURE,
    SHIFT,
    STRIPE_SIZE,
    feature_blocks,
    map_blocks,
    read_blocks,
    resident_covariance,
)
from wardlab.operators.features import FEATURE_KEY, assemble_vectors
from wardlab.operators.scaling import FeatureSpace, build_feature_space
from wardlab.plans.parallel import create_literal_df
from wardlab.plans.passes import (
    Batches,
    Totals,
    apply_model,
    map_with_model,
    sum_partitions,
)
from wardlab.plans.storage import (
    Measured,
    cached,
    materialize,
    measure,
    measure_with_metrics,
)

N_COMPONENTS = 10

# Number of search directions per requested component.
OVERSAMPLING = 3

# Target size of the exact fit's initial basis, in matrix elements. If it spans all features, no iteration is needed.
START_CELLS = 1 << 20

# Convergence tolerance for the exact fit's residuals, relative to the largest variance.
TOLERANCE = 1e-11

# Convergence has stalled if `PATIENCE` passes do not reduce the residual to `PROGRESS` times its previous minimum.
PATIENCE, PROGRESS = 25, 0.5

# Unit directions are treated as linearly dependent if their Gram matrix has an eigenvalue below this.
LINEAR_DEPENDENCE_TOLERANCE = 1e-6

_FEATURE_COLUMNS = [*FEATURE_KEY, "feature_index", "feature_mean", "feature_std"]
_TABLE_SCHEMA = (
    "domain string, feature string, feature_index int, feature_mean double, feature_std double, "
    "loadings array<double>, variances array<double>"
)


def _explode_vectors(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    entries = arrays_zip("feature_indices", "feature_values")
    return vectors.select(*keep_cols, inline(entries).alias("feature_index", "x"))


def _weighted_sums(weight: str, array_col: str, size: int) -> Column:
    """Build an aggregate expression for the element-wise weighted sum of an array column."""
    return expr(
        f"array({', '.join(f'coalesce(sum({weight} * {array_col}[{i}]), 0D)' for i in range(size))})"
    )


def _project_vectors(
    vectors: DataFrame, directions: Measured, size: int, *keep_cols: str
) -> DataFrame:
    """Standardize each vector and project it onto a feature table's `loadings`, returning `keep_cols` and `point`."""
    projected_mean = directions.rows.agg(
        _weighted_sums("try_divide(feature_mean, feature_std)", "loadings", size)
    ).first()[0]
    # Append a sentinel index so that vectors with no known features survive the explode.
    padded = vectors.withColumn("feature_indices", array_append("feature_indices", -1))
    return (
        _explode_vectors(padded, *keep_cols)
        .join(
            directions.lookup("feature_index", "feature_std", "loadings"),
            "feature_index",
            "left",
        )
        .groupBy(*keep_cols)
        .agg(
            _weighted_sums("try_divide(x, feature_std)", "loadings", size).alias(
                "point"
            )
        )
        .withColumn(
            "point",
            zip_with(
                "point",
                literal_points([projected_mean])[0],
                lambda total, shift: total - shift,
            ),
        )
    )


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: each feature's scaling statistics and `loadings`, plus the component `variances`."""

    table: Measured
    n_components: int

    def project_vectors(self, vectors: DataFrame, *keep_cols: str) -> DataFrame:
        """Project sparse vectors indexed by this model's table, returning `patient_id`, `keep_cols` and `point`.

        The result is empty if the model has no components.
        """
        if not self.n_components:
            return vectors.filter("false").selectExpr(
                "patient_id", *keep_cols, "CAST(NULL AS array<double>) AS point"
            )
        return _project_vectors(
            vectors, self.table, self.n_components, "patient_id", *keep_cols
        )

    def project(self, features: DataFrame) -> DataFrame:
        """Project patients onto the fitted components. Unseen features only count towards `n_unknown_features`."""
        n_unknown = expr("int(count_if(feature_index IS NULL)) AS n_unknown_features")
        return self.project_vectors(
            assemble_vectors(features, self.table, n_unknown), "n_unknown_features"
        )

    def loadings(self) -> DataFrame:
        """Return one row per `component` and feature, with the `loading` and the `component_variance`."""
        exploded = self.table.rows.select(
            "*", posexplode("loadings").alias("component", "loading")
        )
        return exploded.selectExpr(
            "component",
            *FEATURE_KEY,
            "loading",
            "variances[component] AS component_variance",
        )

    def save(self, path: str) -> None:
        self.table.rows.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        table = measure(spark.read.schema(_TABLE_SCHEMA).parquet(path))
        return cls(table, len(table.rows.first().variances) if table.n_rows else 0)

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        return cls(Measured(create_literal_df(spark, _TABLE_SCHEMA), 0, 0), 0)


def _descending_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of a positive semidefinite matrix, largest first. Only the lower triangle is read."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return np.maximum(eigenvalues[::-1], 0), eigenvectors[:, ::-1]


def _with_covariance_products(
    space: FeatureSpace, directions: Measured, size: int
) -> DataFrame:
    """Append to each feature's `loadings` the corresponding row of the product `covariance @ loadings`."""
    points = _project_vectors(space.vectors.rows, directions, size, "patient_id")
    sums = (
        _explode_vectors(space.vectors.rows.join(points, "patient_id"), "point")
        .groupBy("feature_index")
        .agg(_weighted_sums("x", "point", size).alias("sums"))
    )
    product_sql = f"transform(sums, total -> coalesce(try_divide(total, feature_std), 0D) / {space.vectors.n_rows - 1})"
    augmented = directions.rows.join(sums, "feature_index").withColumn(
        "loadings", expr(f"concat(loadings, {product_sql})")
    )
    return materialize(augmented.select(*directions.rows.columns))


def _inner_products(table: DataFrame) -> np.ndarray:
    def compute_gram_matrices(_: tuple, batches: Batches) -> Iterator[Totals]:
        return (
            (columns.T @ columns,)
            for columns in (to_matrix(batch["loadings"]) for batch in batches)
        )

    return sum_partitions(table.select("loadings"), (), compute_gram_matrices)[0]


def _combine_directions(table: DataFrame, mix: np.ndarray) -> DataFrame:
    def multiply(mix: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("loadings").append_column(
            "loadings", from_matrix(to_matrix(batch["loadings"]) @ mix)
        )

    return apply_model(table, mix, multiply, table.schema.toNullable())


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes directions with this Gram matrix, dropping linearly dependent ones."""
    norms = np.sqrt(gram.diagonal())
    scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)[:, None]
    values, vectors = _descending_eigenpairs(scales * gram * scales.T)
    return (
        scales
        * vectors[:, values > LINEAR_DEPENDENCE_TOLERANCE]
        / np.sqrt(values[values > LINEAR_DEPENDENCE_TOLERANCE])
    )


def _append_new_directions(
    stripe: int, block: np.ndarray, n_fresh: int, n_features: int
) -> np.ndarray:
    """Append `n_fresh` directions to a block: the standard basis if `n_fresh == n_features`, otherwise random ones."""
    if n_fresh == n_features:
        return np.hstack([block, np.eye(STRIPE_SIZE, n_features, stripe * STRIPE_SIZE)])
    random_directions = np.random.default_rng([stripe, n_fresh]).standard_normal(
        (STRIPE_SIZE, n_fresh)
    )
    return np.hstack([block, random_directions * block[:, [IS_FEATURE]]])


def _remixed(
    blocks: DataFrame, mix: np.ndarray, n_fresh: int, n_features: int
) -> DataFrame:
    """Replace each block's directions with `[shift, directions, images] @ mix`, then append `n_fresh` new ones."""

    def update_block(mix: np.ndarray, stripe: int, block: np.ndarray) -> np.ndarray:
        return _append_new_directions(
            stripe,
            np.hstack([block[:, :DIRECTIONS], block[:, SHIFT:] @ mix]),
            n_fresh,
            n_features,
        )

    return map_blocks(blocks, mix, update_block)


def _block_products(size: np.ndarray, batches: Batches) -> Iterator[Totals]:
    """Yield the inner products `[shift, directions].T @ [shift, directions, images]` for each block."""
    for batch in batches:
        yield from (
            (block[:, SHIFT : DIRECTIONS + size].T @ block[:, SHIFT:],)
            for _, block in read_blocks(batch)
        )


def _leading_directions(
    space: FeatureSpace, k: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the materialized basis blocks, the top `k` components' coefficients in that basis, and their variances."""
    n_features = space.dictionary.n_rows
    width = min(OVERSAMPLING * k, n_features)
    size = min(max(width, START_CELLS // n_features), n_features)
    blocks = feature_blocks(
        space, partial(_append_new_directions, n_fresh=size, n_features=n_features)
    )
    residual_norms = None
    with resident_covariance(space) as covariance:
        while True:
            materialized = materialize(covariance.with_images(blocks))
            (products,) = sum_partitions(materialized, size, _block_products)
            if not np.isfinite(products).all():
                raise ValueError("principal components need finite feature values")
            shifts, gram, moments = (
                products[1:, 0],
                products[1:, 1 : size + 1],
                products[1:, size + 1 :],
            )
            whitening = _whitening_matrix(gram)
            eigenvalues, rotation = _descending_eigenpairs(
                whitening.T @ (moments - np.outer(shifts, shifts)) @ whitening
            )
            leading, trailing = np.hsplit(whitening @ rotation, [width])
            residual_norms = (
                []
                if residual_norms is None
                else [*residual_norms, sqrt(gram.diagonal()[-width:][:k].max())]
            )
            # Centring leaves rounding errors proportional to the squared shifts, which further passes cannot remove.
            tolerance = (
                TOLERANCE * eigenvalues[0] + 100 * np.finfo(float).eps * products[0, 0]
            )
            if len(eigenvalues) == n_features or (
                residual_norms and residual_norms[-1] <= tolerance
            ):
                return materialized, leading[:, :k], eigenvalues[:k]

            if len(residual_norms) > PATIENCE and min(
                residual_norms[-PATIENCE:]
            ) > PROGRESS * min(residual_norms[:-PATIENCE]):
                n_fresh, retained = (
                    (width, leading)
                    if 4 * width < n_features
                    else (n_features, leading[:, :0])
                )
                mix, width, residual_norms = (
                    np.pad(retained, ((1, size), (0, 0))),
                    min(2 * width, n_features),
                    None,
                )
            else:
                steps = trailing @ np.linalg.qr(trailing.T @ gram[:, :width]).Q
                residual_coeffs = np.vstack(
                    [-shifts @ leading, -leading * eigenvalues[:width], leading]
                )
                mix, n_fresh = (
                    np.hstack(
                        [
                            np.pad(np.hstack([leading, steps]), ((1, size), (0, 0))),
                            residual_coeffs,
                        ]
                    ),
                    0,
                )
            blocks, size = (
                _remixed(materialized, mix, n_fresh, n_features),
                mix.shape[1] + n_fresh,
            )


def _loading_rows(mix: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for stripe, block in read_blocks(batch):
            offsets = np.flatnonzero(block[:, IS_FEATURE]).astype(np.int32)
            loadings = from_matrix(
                block[offsets, DIRECTIONS : DIRECTIONS + len(mix)] @ mix
            )
            yield pa.record_batch(
                {"feature_index": stripe * STRIPE_SIZE + offsets, "loadings": loadings}
            )


def fit_projection(space: FeatureSpace, k: int = N_COMPONENTS) -> Projection:
    """Fit the exact top `k` principal components, each signed so that its first largest-magnitude loading is positive.

    The model is empty with fewer than two patients. Each pass multiplies the covariance by a block of directions, their
    residuals and their previous steps, and selects the best directions in that span (Knyazev's LOBPCG). Iteration stops
    when they span all features or all `k` residuals meet `TOLERANCE`. If convergence stalls, the block is widened.
    """
    if space.vectors.n_rows < 2 or not space.dictionary.n_rows:
        return Projection.empty(space.vectors.rows.sparkSession)
    k = min(k, space.dictionary.n_rows)
    blocks, mix, variances = _leading_directions(space, k)
    loadings = map_with_model(
        blocks, mix, _loading_rows, "feature_index int, loadings array<double>"
    )
    sign_sql = (
        "signum(max_by(loadings[{0}], (round(abs(loadings[{0}]), 9), -feature_index)))"
    )
    feature_loadings = loadings.join(
        space.dictionary.lookup("*"), "feature_index"
    ).drop("n_patients")
    table, metrics = measure_with_metrics(
        feature_loadings, **{f"sign{i}": expr(sign_sql.format(i)) for i in range(k)}
    )
    signs, variances = (
        literal_points([values])[0]
        for values in ([metrics[f"sign{i}"] for i in range(k)], variances)
    )
    columns = {
        "loadings": zip_with("loadings", signs, lambda loading, sign: loading * sign),
        "variances": variances,
    }
    return Projection(replace(table, rows=table.rows.withColumns(columns)), k)


def fit_projection_approx(
    space: FeatureSpace, min_gain: float, k: int = N_COMPONENTS, seed: int = 0
) -> Projection:
    """Fit `k` approximate principal components by randomized subspace iteration.

    Iteration stops when the gain in explained variance exceeds neither `min_gain` times the total nor the last gain.
    The directions are orthonormal, and their variances are exact. The model is empty with fewer than two patients.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, not {min_gain}")
    if space.vectors.n_rows < 2:
        return Projection.empty(space.vectors.rows.sparkSession)
    size = min(OVERSAMPLING * k, space.dictionary.n_rows)
    init_sql = f"transform(sequence(1, {size}), i -> xxhash64(domain, feature, i, {seed}L) / pow(2, 63)) AS loadings"
    directions = space.dictionary.rows.selectExpr(*_FEATURE_COLUMNS, init_sql)
    prev_total = None
    prev_gain = 0.0
    with cached(space.vectors.rows):
        while True:
            table = _with_covariance_products(space, measure(directions), size)
            products = _inner_products(table)
            whitening = np.linalg.inv(np.linalg.cholesky(products[:size, :size])).T
            variances, rotation = _descending_eigenpairs(
                whitening.T @ products[:size, size:] @ whitening
            )
            leading, total = whitening @ rotation, variances[:k].sum()
            if prev_total is not None:
                if (gain := total - prev_total) <= min(min_gain * total, prev_gain):
                    break
                prev_gain = gain
            # Add a small multiple of the old directions to keep the new ones independent on rank-deficient data.
            update = np.vstack([1e-6 * max(variances[0], 1) * leading, leading])
            directions = _combine_directions(
                table,
                update
                @ np.linalg.inv(np.linalg.cholesky(update.T @ products @ update)).T,
            )
            prev_total = total
    fitted = _combine_directions(table, np.pad(leading[:, :k], ((0, size), (0, 0))))
    return Projection(
        measure(fitted.withColumn("variances", literal_points([variances[:k]])[0])),
        min(k, size),
    )


def reduce_features(features: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Standardize materialized features, fit their components, and return every patient's `point`."""
    space = build_feature_space(features)
    return fit_projection(space, k).project_vectors(space.vectors.rows)
