"""Standardization and PCA stages for patient features, supporting Spark ML's fit, save and load APIs.

Spark's `StandardScaler` makes centred vectors dense, and its `PCA` builds the covariance matrix on the driver, for at
most 65,535 features. These stages keep the vectors sparse and store their fitted state in tables with a row per feature.
"""

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from wardlab.ml.persistence import TableModel
from wardlab.operators import kmeans
from wardlab.operators.features import (
    FEATURE_COLUMNS,
    FEATURE_KEY,
    assemble_indexed_vectors,
)
from wardlab.operators.pca import N_COMPONENTS, Projection, fit_projection
from wardlab.operators.scaling import FeatureSpace, build_scaled_dictionary
from wardlab.plans.storage import materialize, measure

_VECTOR_COLUMNS = ["vector_size", "feature_indices", "feature_values"]


class FeatureScaler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each feature's index, mean and sample standard deviation on long-format data. Missing values count as 0."""

    def _fit(self, features: DataFrame) -> "FeatureScalerModel":
        return FeatureScalerModel(build_scaled_dictionary(features))


class FeatureScalerModel(TableModel):
    """Assembles long-format features into one sparse vector per patient, scaled to unit standard deviation.

    Constant features become 0. Features not seen during fitting are counted in `n_unknown_features`. Centring is left
    to `PrincipalComponents`, which does it without making the vectors dense.
    """

    def _transform(self, features: DataFrame) -> DataFrame:
        feature_stats = self.table.lookup(*FEATURE_KEY, "feature_index", "feature_std")
        indexed = features.select(*FEATURE_COLUMNS).join(
            feature_stats, FEATURE_KEY, "left"
        )
        scaled = indexed.withColumn(
            "feature_value",
            expr("coalesce(try_divide(feature_value, feature_std), 0D)"),
        )
        n_unknown = expr("int(count_if(feature_index IS NULL)) AS n_unknown_features")
        return assemble_indexed_vectors(scaled, self.table.n_rows, n_unknown)


class _ComponentParams(HasOutputCol):
    k = Param(
        Params._dummy(), "k", "the number of principal components", TypeConverters.toInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(k=N_COMPONENTS, outputCol="point")


class PrincipalComponents(
    Estimator, _ComponentParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes the exact top `k` principal components of assembled sparse vectors."""

    def __init__(self, *, k: int = N_COMPONENTS, outputCol: str = "point"):
        super().__init__()
        self._set(k=k, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> "PrincipalComponentsModel":
        vectors = measure(dataset.select(*_VECTOR_COLUMNS))
        k = self.getOrDefault(self.k)
        n_features = vectors.rows.first().vector_size if vectors.n_rows else 0
        if vectors.n_rows < 2 or min(n_features, k) < 1:
            raise ValueError(
                "principal components need two patients, one feature and a positive k"
            )
        entries = vectors.rows.selectExpr(
            "inline(arrays_zip(feature_indices, feature_values)) AS (feature_index, x)"
        )
        means = (
            entries.union(
                dataset.sparkSession.range(n_features).selectExpr(
                    "int(id)", "double(NULL)"
                )
            )
            .groupBy("feature_index")
            .agg(
                count("x").alias("n_patients"),
                (zeroifnull(F.sum("x")) / vectors.n_rows).alias("feature_mean"),
            )
        )
        feature_space = FeatureSpace(
            vectors, measure(means.withColumn("feature_std", lit(1.0)))
        )
        return self._copyValues(
            PrincipalComponentsModel(fit_projection(feature_space, k).table)
        )


class PrincipalComponentsModel(TableModel, _ComponentParams):
    """Replaces each patient's sparse vector with its centred PCA projection, as an ML vector in `outputCol`.

    The projections are materialized so that a downstream estimator does not recompute them on every pass.
    """

    @property
    def variances(self) -> list[float]:
        """The variance along each component, in descending order."""
        return self.table.rows.select("variances").first()[0]

    def _transform(self, vectors: DataFrame) -> DataFrame:
        extra_cols = [
            name
            for name in vectors.columns
            if name not in ("patient_id", *_VECTOR_COLUMNS)
        ]
        projected = materialize(
            Projection(self.table, len(self.variances)).project_vectors(
                vectors, *extra_cols
            )
        )
        return projected.select(
            "patient_id",
            *extra_cols,
            array_to_vector("point").alias(self.getOutputCol())
        )


def cohort_pipeline(
    n_components: int = N_COMPONENTS, n_clusters: int = kmeans.N_CLUSTERS
) -> Pipeline:
    """Build a scaling, PCA and k-means pipeline that outputs each patient's `point` and `cluster_id`.

    Fit it on materialized long-format features.
    """
    kmeans_stage = KMeans(
        featuresCol="point",
        predictionCol="cluster_id",
        k=n_clusters,
        maxIter=kmeans.MAX_ITERATIONS,
        seed=kmeans.SEED,
    )
    return Pipeline(
        stages=[FeatureScaler(), PrincipalComponents(k=n_components), kmeans_stage]
    )
