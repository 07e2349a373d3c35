"""Patient features in long format (`patient_id`, `domain`, `feature`, `feature_value`) and as sparse vectors."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlab.functions.vectors import sparse_ml_vector
from wardlab.operators import phenotype
from wardlab.plans.ordering import with_row_number
from wardlab.plans.storage import Measured, materialize, store_columns

FEATURE_KEY = ["domain", "feature"]
FEATURE_COLUMNS = ["patient_id", *FEATURE_KEY, "feature_value"]


def _feature_value() -> Column:
    return expr(
        "CASE WHEN domain = 'lab' THEN avg(lab_value) ELSE double(sum(n_records)) END AS feature_value"
    )


def summarize_patients(records: DataFrame) -> DataFrame:
    """Return each patient's record count per domain and their first and last event times."""
    count_domains = {"n_diagnoses": "dx", "n_labs": "lab", "n_orders": "med"}
    return records.groupBy("patient_id").agg(
        *(
            expr(f"sum(if(domain = '{domain}', n_records, 0)) AS {name}")
            for name, domain in count_domains.items()
        ),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def build_features(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute per-patient diagnosis and drug counts, mean lab test values, and any `extra_aggs`."""
    return records.groupBy("patient_id", *FEATURE_KEY).agg(
        _feature_value(), *extra_aggs
    )


def features_and_labels(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute patient features and phenotype labels in a single scan of the records."""
    combined = store_columns(
        build_features(phenotype.with_evidence(records), *phenotype.merged_evidence()),
        "features",
    )
    return combined.select(*FEATURE_COLUMNS), phenotype.label_patients(
        phenotype.merge_evidence(combined)
    )


def keep_candidates(
    df: DataFrame, candidates: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Filter records or features to those matching `candidates` (`domain` and lowercase `entry`)."""
    name = lower(df["feature"]) if ignore_case else df["feature"]
    return df.join(
        candidates,
        (df["domain"] == candidates["domain"]) & (name == candidates["entry"]),
        "left_semi",
    )


def build_dictionary(features: DataFrame, *extra_aggs: Column) -> Measured:
    """Return one row per feature with `n_patients`, any `extra_aggs`, and a `feature_index` in sorted key order."""
    feature_stats = features.groupBy(*FEATURE_KEY).agg(
        count("*").alias("n_patients"), *extra_aggs
    )
    indexed = with_row_number(feature_stats, FEATURE_KEY, "feature_index")
    return replace(
        indexed,
        rows=indexed.rows.withColumn("feature_index", col("feature_index").cast("int")),
    )


def assemble_indexed_vectors(
    indexed_features: DataFrame, vector_size: int, *extra_aggs: Column
) -> DataFrame:
    """Like `assemble_vectors`, for features that already have a `feature_index`. Null indices are ignored."""
    entry = when(
        col("feature_index").isNotNull(), struct("feature_index", "feature_value")
    )
    # The aggregation sorts by the grouping key. Lead with a hash: Spark sorts faster when 8-byte key prefixes differ,
    # and patient IDs tend to share a prefix.
    return (
        indexed_features.groupBy(xxhash64("patient_id").alias("hash"), "patient_id")
        .agg(sort_array(collect_list(entry)).alias("cells"), *extra_aggs)
        .selectExpr(
            "* EXCEPT (hash, cells)",
            f"int({vector_size}) AS vector_size",
            "cells.feature_index AS feature_indices",
            "cells.feature_value AS feature_values",
        )
    )


def assemble_vectors(
    features: DataFrame, dictionary: Measured, *extra_aggs: Column
) -> DataFrame:
    """Build one sparse vector per patient: `vector_size`, sorted `feature_indices`, `feature_values` and `extra_aggs`.

    Features missing from the dictionary are ignored. Vector length is bounded by the dictionary size, regardless of
    the patient's record count.
    """
    indexed_features = features.join(
        dictionary.lookup(*FEATURE_KEY, "feature_index"), FEATURE_KEY, "left"
    )
    return assemble_indexed_vectors(indexed_features, dictionary.n_rows, *extra_aggs)


def as_ml_vectors(vectors: DataFrame) -> DataFrame:
    """Convert assembled vectors to `patient_id` and a sparse `features` column for Spark ML estimators."""
    vector = sparse_ml_vector(
        col("vector_size"), col("feature_indices"), col("feature_values")
    )
    return vectors.select("patient_id", vector.alias("features"))


def profile_by_label(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the patient count, prevalence and mean value of each feature within each label."""
    labels = materialize(labels)
    label_sizes = labels.groupBy("label").agg(count("*").alias("label_size"))
    return (
        features.join(labels, "patient_id")
        .groupBy("label", *FEATURE_KEY)
        .agg(count("*").alias("n_patients"), avg("feature_value").alias("mean_value"))
        .join(label_sizes, "label")
        .selectExpr(
            "label",
            *FEATURE_KEY,
            "n_patients",
            "n_patients / label_size AS prevalence",
            "mean_value",
        )
    )
