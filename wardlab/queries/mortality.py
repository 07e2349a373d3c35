"""Queries for hospital visit sequences and the mortality models trained on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlab.jobs import mortality_baseline, mortality_etl, mortality_prediction
from wardlab.jobs.mortality_submission import read_predictions, write_predictions
from wardlab.networks.architectures import VISIT
from wardlab.networks.visit_risk import risk_after_each_visit
from wardlab.operators import visits
from wardlab.operators.validation import check_splits
from wardlab.plans.storage import materialize, resolve_output_folder
from wardlab.sources.stays import StayExtract
from wardlab.sources.tables import SPLITS, read_table
from wardlab.sources.weights import load_weights


def mortality_split_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each split's diagnoses, admissions and outcomes for consistency and for subject leakage across splits."""
    return check_splits(StayExtract.from_parquet(spark, data_dir))


def icd9_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each diagnosis category in the training split to a zero-based index."""
    return visits.build_code_map(read_table(spark, data_dir, "diagnoses_icd")).rows


def icd9_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's occurrences per split and flag whether it is in the code map."""
    diagnoses = read_table(spark, data_dir, "diagnoses_icd")
    return visits.compute_category_coverage(diagnoses, visits.build_code_map(diagnoses))


def visit_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's subject, admission time and diagnoses encoded as feature ids."""
    admissions, diagnoses, _ = StayExtract.from_parquet(spark, data_dir)
    return visits.encode_visits(admissions, diagnoses, visits.build_code_map(diagnoses))


def visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's outcome and chronological visit sequence, the input to the recurrent mortality model."""
    admissions, diagnoses, outcomes = StayExtract.from_parquet(spark, data_dir)
    return visits.build_labelled_sequences(
        admissions, diagnoses, outcomes, visits.build_code_map(diagnoses)
    )


def visit_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse matrix of visits by diagnosis categories for each subject."""
    admissions, diagnoses, _ = StayExtract.from_parquet(spark, data_dir)
    return visits.build_visit_matrix(
        admissions, diagnoses, visits.build_code_map(diagnoses)
    )


def padded_visit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sequences into batches of 32, sorted longest first and padded to equal length for tensor libraries."""
    return visits.pad_batches(visit_sequences(spark, data_dir))


def patient_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's outcome, visit count and count per diagnosis category."""
    admissions, diagnoses, outcomes = StayExtract.from_parquet(spark, data_dir)
    return visits.with_labels(
        visits.count_codes_per_subject(
            admissions, diagnoses, visits.build_code_map(diagnoses)
        ),
        outcomes,
    )


def _predict_risks(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    admissions, diagnoses, _ = StayExtract.from_parquet(spark, data_dir)
    code_counts = visits.count_codes_per_visit(
        admissions, diagnoses, visits.build_code_map(diagnoses)
    )
    weights = load_weights(read_table(spark, data_dir, "network_weights"), VISIT.name)
    return risk_after_each_visit(
        materialize(code_counts.filter(code_counts["split_name"].isin(*splits))),
        weights,
    )


def mortality_risk_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mortality probability after each visit with the saved network, using that visit and all earlier ones."""
    return _predict_risks(spark, data_dir).drop("is_latest")


def mortality_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the saved network's mortality probability for each test subject, then read the prediction file back."""
    output_dir = resolve_output_folder(spark, output_dir)
    write_predictions(
        materialize(_predict_risks(spark, data_dir, ["test"]).filter("is_latest")),
        output_dir,
    )
    return read_predictions(spark, output_dir)


def mortality_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sequence datasets, train a recurrent network on them from scratch, and score the test subjects."""
    folder = resolve_output_folder(spark, output_dir)
    mortality_etl.write_datasets(
        StayExtract.from_parquet(spark, data_dir), f"{folder}/datasets"
    )
    return mortality_prediction.run(spark, f"{folder}/datasets", folder)


def mortality_learning_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the recurrent network and return each epoch's loss, accuracy and whether a checkpoint was saved."""
    admissions, diagnoses, outcomes = StayExtract.from_parquet(spark, data_dir)
    code_map = visits.build_code_map(diagnoses)
    sequences = materialize(
        visits.build_labelled_sequences(admissions, diagnoses, outcomes, code_map)
    )
    training_result = mortality_prediction.train_on_sequences(
        sequences, code_map.n_rows, resolve_output_folder(spark, output_dir)
    )
    return training_result.history.withColumnRenamed("n_rows", "n_subjects")


def mortality_count_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each subject's mortality probability using logistic regression on diagnosis and visit counts."""
    return mortality_baseline.fit_and_score(
        StayExtract.from_parquet(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )
