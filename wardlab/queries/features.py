"""Queries for patient features, feature dictionaries, vectors and scaling on the clinic extract."""

from pyspark.sql import DataFrame, SparkSession

from wardlab.operators import features, scaling
from wardlab.plans.parallel import run_concurrently, union_all
from wardlab.plans.storage import materialize
from wardlab.sources.clinic import ClinicExtract, to_candidate_features
from wardlab.sources.tables import read_table


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_candidate_features(read_table(spark, data_dir, "filter_lists"))


def _build_domain_features(
    spark: SparkSession, data_dir: str, domain: str
) -> DataFrame:
    return features.build_features(
        ClinicExtract.from_parquet(spark, data_dir).records([domain])
    ).drop("domain")


def diagnosis_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses per patient and code."""
    return _build_domain_features(spark, data_dir, "dx")


def medication_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per patient and medication."""
    return _build_domain_features(spark, data_dir, "med")


def lab_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean result per patient and lab test."""
    return _build_domain_features(spark, data_dir, "lab")


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis, lab and medication features of all patients in one DataFrame."""
    return features.build_features(
        ClinicExtract.from_parquet(spark, data_dir).records()
    )


def filtered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the features in the candidate lists, filtering records before aggregation."""
    records = ClinicExtract.from_parquet(spark, data_dir).records()
    return features.build_features(
        features.keep_candidates(records, read_candidates(spark, data_dir))
    )


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's vector index and patient count, for both the full and filtered feature sets."""
    features_df = materialize(all_features(spark, data_dir))
    filtered_df = features.keep_candidates(
        features_df, read_candidates(spark, data_dir)
    )
    dictionaries = run_concurrently(
        spark,
        lambda: features.build_dictionary(features_df),
        lambda: features.build_dictionary(filtered_df),
    )
    return union_all(
        dictionary.rows.selectExpr(
            f"'{name}' AS feature_set",
            "domain",
            "feature",
            "feature_index",
            "n_patients",
        )
        for name, dictionary in zip(("all", "filtered"), dictionaries)
    )


def sparse_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble all features into one sparse vector per patient."""
    features_df = materialize(all_features(spark, data_dir))
    return features.assemble_vectors(
        features_df, features.build_dictionary(features_df)
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and standard deviation over all patients, treating missing values as 0."""
    return scaling.compute_scaling_stats(materialize(all_features(spark, data_dir)))


def standardized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's filtered features as raw and standardized dense vectors."""
    return scaling.standardize(
        scaling.build_feature_space(materialize(filtered_features(spark, data_dir)))
    )


def phenotype_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's prevalence and mean among cases, controls and others, to guide candidate selection."""
    return features.profile_by_label(
        *features.features_and_labels(
            ClinicExtract.from_parquet(spark, data_dir).records()
        )
    )
