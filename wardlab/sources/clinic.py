"""Read and clean the clinic extract: encounters, diagnoses, medication orders, lab results and candidate features.

Phenotyping and feature engineering consume the events in a common *records* schema: `patient_id`, `domain`
('dx', 'lab' or 'med'), `feature` (the code, test or drug), `event_time`, `lab_value` and `n_records`, the number
of identical events that the row represents.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, lower

from wardlab.functions.text import (
    with_pushdown_barrier,
    is_finite,
    is_present,
    parse_instant,
    parse_leading_number,
)
from wardlab.plans.joins import salted_join_with_duplicates
from wardlab.plans.parallel import run_concurrently, union_all
from wardlab.sources.delimited import select_and_cast, read_csv
from wardlab.sources.tables import COLUMNS, read_table

DOMAINS = ("dx", "lab", "med")

# File name for each table in a CSV extract.
CSV_FILES = {
    "encounters": "encounter_INPUT.csv",
    "encounter_dx": "encounter_dx_INPUT.csv",
    "med_orders": "medication_orders_INPUT.csv",
    "lab_results": "lab_results_INPUT.csv",
}

# Maps each candidate feature list (`<name>.txt`) to the domain it filters.
LIST_DOMAINS = {"icd9_filter": "dx", "lab_filter": "lab", "med_filter": "med"}


class ClinicExtract(NamedTuple):
    """The four raw clinic tables, with all columns as strings."""

    encounters: DataFrame
    encounter_dx: DataFrame
    med_orders: DataFrame
    lab_results: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*(read_table(spark, folder, name) for name in cls._fields))

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> Self:
        def read_csv_table(name: str) -> DataFrame:
            return select_and_cast(
                read_csv(spark, f"{folder}/{CSV_FILES[name]}"), COLUMNS[name]
            )

        return cls(
            *run_concurrently(
                spark, *(partial(read_csv_table, name) for name in cls._fields)
            )
        )

    def records(self, domains: Sequence[str] = DOMAINS) -> DataFrame:
        """Return cleaned records for the given domains. Tables for other domains are not scanned."""
        readers = {
            "dx": lambda: diagnosis_records(
                count_diagnostics(self.encounters, self.encounter_dx)
            ),
            "lab": lambda: lab_records(clean_labs(self.lab_results)),
            "med": lambda: medication_records(clean_medications(self.med_orders)),
        }
        return union_all(readers[domain]() for domain in domains)


def clean_encounters(encounters: DataFrame) -> DataFrame:
    """Return `encounter_id`, `patient_id` and `event_time`, dropping encounters missing either ID."""
    return encounters.filter(is_present("encounter_id", "member_id")).select(
        "encounter_id",
        col("member_id").alias("patient_id"),
        parse_instant(col("encounter_datetime")).alias("event_time"),
    )


def clean_codes(encounter_dx: DataFrame) -> DataFrame:
    """Return `encounter_id` and `code`, dropping diagnoses missing either value."""
    return encounter_dx.filter(is_present("encounter_id", "code")).select(
        "encounter_id", "code"
    )


def clean_diagnostics(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Join diagnoses to encounters, preserving duplicates, and return `patient_id`, `event_time` and `code`."""
    joined = salted_join_with_duplicates(
        clean_encounters(encounters), clean_codes(encounter_dx), "encounter_id"
    )
    return joined.select("patient_id", "event_time", "code")


def count_diagnostics(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Like `clean_diagnostics`, but aggregate duplicate codes within an encounter into an `n_records` count.

    Pre-aggregating keeps the join linear even when both tables are skewed on the same encounter ID. The grouping key
    is finer than the join key, so both sides get a plain shuffle, whose skewed partitions AQE can split.
    """
    code_counts = (
        clean_codes(encounter_dx)
        .groupBy("encounter_id", "code")
        .agg(count("*").alias("n_records"))
    )
    return (
        clean_encounters(encounters)
        .join(code_counts, "encounter_id")
        .drop("encounter_id")
    )


def clean_labs(lab_results: DataFrame) -> DataFrame:
    """Return `patient_id`, `event_time`, `test_name` and `lab_value` for labs with a patient, name and finite value."""
    return (
        lab_results.filter(is_present("member_id", "result_name"))
        .withColumn(
            "lab_value",
            with_pushdown_barrier(parse_leading_number(col("numeric_result"))),
        )
        .filter(is_finite(col("lab_value")))
        .select(
            col("member_id").alias("patient_id"),
            parse_instant(col("date_resulted")).alias("event_time"),
            lower("result_name").alias("test_name"),
            "lab_value",
        )
    )


def clean_medications(med_orders: DataFrame) -> DataFrame:
    """Return `patient_id`, `event_time` and lowercase `medicine` for orders with a patient ID and drug name."""
    return med_orders.filter(is_present("member_id", "drug_name")).select(
        col("member_id").alias("patient_id"),
        parse_instant(col("order_date")).alias("event_time"),
        lower("drug_name").alias("medicine"),
    )


def _to_records(events: DataFrame, domain: str, feature_column: str) -> DataFrame:
    return events.selectExpr(
        "patient_id",
        f"'{domain}' AS domain",
        f"{feature_column} AS feature",
        (
            "event_time"
            if "event_time" in events.columns
            else "CAST(NULL AS timestamp_ltz) AS event_time"
        ),
        (
            "lab_value"
            if "lab_value" in events.columns
            else "CAST(NULL AS double) AS lab_value"
        ),
        "n_records" if "n_records" in events.columns else "1L AS n_records",
    )


def diagnosis_records(diagnostics: DataFrame) -> DataFrame:
    return _to_records(diagnostics, "dx", "code")


def lab_records(labs: DataFrame) -> DataFrame:
    return _to_records(labs, "lab", "test_name")


def medication_records(medications: DataFrame) -> DataFrame:
    return _to_records(medications, "med", "medicine")


def read_filter_lists(
    spark: SparkSession, folder: str, names: Sequence[str] = tuple(LIST_DOMAINS)
) -> DataFrame:
    """Read the `<name>.txt` files into `list_name` and `entry` columns, with one row per line."""
    return union_all(
        spark.read.text(f"{folder}/{name}.txt").select(
            lit(name).alias("list_name"), col("value").alias("entry")
        )
        for name in names
    )


def clean_filter_lists(filter_lists: DataFrame) -> DataFrame:
    """Lowercase and deduplicate each list, dropping empty entries. Whitespace is significant and is not trimmed."""
    return (
        filter_lists.filter(is_present("entry"))
        .select("list_name", lower("entry").alias("entry"))
        .distinct()
    )


def to_candidate_features(filter_lists: DataFrame) -> DataFrame:
    """Return lowercase filter list entries with the `domain` they apply to."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{domain}'" for name, domain in LIST_DOMAINS.items()
    )
    return filter_lists.selectExpr(
        f"CASE list_name {when_clauses} END AS domain", "lower(entry) AS entry"
    )
