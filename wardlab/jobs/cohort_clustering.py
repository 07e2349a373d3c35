"""Compare three patient clustering methods by phenotype purity, on both the full and filtered feature sets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardlab.operators.clustering import (
    METHODS,
    cluster_by_all_methods,
    count_cells,
    purity,
    reduced_points,
)
from wardlab.operators.features import features_and_labels, keep_candidates
from wardlab.operators.kmeans import N_CLUSTERS
from wardlab.operators.scaling import build_feature_space
from wardlab.plans.parallel import create_literal_df, run_concurrently
from wardlab.plans.storage import Measured, materialize, measure
from wardlab.sources.clinic import (
    ClinicExtract,
    to_candidate_features,
    read_filter_lists,
)

REPORT_SCHEMA = "feature_set string, method string, n_labelled bigint, n_clustered bigint, n_features int, purity double"


def _score_feature_set(name: str, features: DataFrame, labels: Measured) -> list[tuple]:
    feature_space = build_feature_space(features)
    contingency_table = count_cells(
        cluster_by_all_methods(reduced_points(feature_space)), labels.lookup("*")
    )
    scores = purity(contingency_table, METHODS).select(
        "method", when(col("n_patients") >= N_CLUSTERS, col("purity"))
    )
    purity_by_method = dict(scores.collect())
    return [
        (
            name,
            method,
            labels.n_rows,
            feature_space.vectors.n_rows,
            feature_space.dictionary.n_rows,
            purity_by_method[method],
        )
        for method in METHODS
    ]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the four clinic CSV files and three candidate lists in `input_dir`; print and return six purity scores."""
    features, labels = features_and_labels(
        ClinicExtract.from_csv(spark, input_dir).records()
    )
    filtered_features = keep_candidates(
        features, to_candidate_features(read_filter_lists(spark, input_dir))
    )
    labels, filtered_features = run_concurrently(
        spark, partial(measure, labels), partial(materialize, filtered_features)
    )
    unfiltered_scores, filtered_scores = run_concurrently(
        spark,
        partial(_score_feature_set, "all", features, labels),
        partial(_score_feature_set, "filtered", filtered_features, labels),
    )
    for feature_set, method, *_, score in unfiltered_scores + filtered_scores:
        print(
            f"{feature_set} features, {method}: purity {'undefined' if score is None else format(score, '.5f')}"
        )
    return create_literal_df(spark, REPORT_SCHEMA, unfiltered_scores + filtered_scores)
