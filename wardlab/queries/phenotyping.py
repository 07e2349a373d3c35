"""Queries for cleaned clinic records and the type 2 diabetes phenotype."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlab.functions.text import is_one_of
from wardlab.jobs.extract_validation import quarantine_invalid_rows
from wardlab.operators import phenotype
from wardlab.operators.diabetes_rules import TYPE1_DRUGS, TYPE2_DRUGS
from wardlab.operators.features import summarize_patients
from wardlab.plans.storage import resolve_output_folder
from wardlab.sources import clinic
from wardlab.sources.clinic import ClinicExtract
from wardlab.sources.tables import read_table


def _load_evidence(
    spark: SparkSession,
    data_dir: str,
    besides_diagnoses: Sequence[str] = ("lab", "med"),
) -> DataFrame:
    return phenotype.extract_evidence(
        ClinicExtract.from_parquet(spark, data_dir), besides_diagnoses
    )


def load_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load diagnosis codes with the patient ID and timestamp of their encounter."""
    return clinic.clean_diagnostics(
        read_table(spark, data_dir, "encounters"),
        read_table(spark, data_dir, "encounter_dx"),
    )


def load_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load numeric lab results with parsed values and timestamps and lowercase test names."""
    return clinic.clean_labs(read_table(spark, data_dir, "lab_results"))


def load_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load medication orders with parsed timestamps and lowercase drug names."""
    return clinic.clean_medications(read_table(spark, data_dir, "med_orders"))


def clinic_extract_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows in `output_dir` and return row counts by table and validation status."""
    return quarantine_invalid_rows(
        ClinicExtract.from_parquet(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def all_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and first and last event times for each patient with a diagnosis, lab or medication."""
    return summarize_patients(ClinicExtract.from_parquet(spark, data_dir).records())


def cohort_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each patient ever had a type 1 or type 2 diabetes diagnosis or medication."""
    return _load_evidence(spark, data_dir).select(
        "patient_id", "type1_dx", "type2_dx", "type1_med", "type2_med"
    )


def first_medication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treated patient's first type 1 and type 2 drug order times, and whether type 2 came first."""
    orders = load_medications(spark, data_dir).filter(
        is_one_of("medicine", TYPE1_DRUGS + TYPE2_DRUGS)
    )
    evidence = phenotype.patient_evidence(clinic.medication_records(orders))
    return evidence.select(
        "patient_id",
        *phenotype.FIRST_ORDERS,
        phenotype.type2_drug_first().alias("type2_first")
    )


def diabetes_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type 2 diabetes cases and the inclusion rule each one matches."""
    classified = _load_evidence(spark, data_dir, ["med"]).select(
        "patient_id", phenotype.case_rule().alias("case_rule")
    )
    return classified.filter("case_rule IS NOT NULL")


def abnormal_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lab results that are abnormal according to the diabetes thresholds."""
    return phenotype.abnormal_results(load_labs(spark, data_dir))


def glucose_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each patient with a glucose test has any abnormal lab result."""
    return phenotype.screen_glucose(load_labs(spark, data_dir))


def diabetes_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the controls: patients with a glucose test, no abnormal result and no diabetes-related diagnosis."""
    return (
        _load_evidence(spark, data_dir, ["lab"])
        .filter(phenotype.is_control())
        .select("patient_id")
    )


def phenotype_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each patient as 1 (type 2 diabetes case), 2 (control) or 3 (other)."""
    return phenotype.label_patients(_load_evidence(spark, data_dir))


def phenotype_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an attrition report with patient counts at each stage of the case and control rules."""
    return phenotype.funnel(_load_evidence(spark, data_dir))


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap of the six diabetes cohorts."""
    return phenotype.overlap(_load_evidence(spark, data_dir))
