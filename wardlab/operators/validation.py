"""Data quality checks on raw extracts, run before any downstream processing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wardlab.functions.text import (
    is_finite,
    is_present,
    parse_instant,
    parse_leading_number,
)
from wardlab.plans.parallel import create_literal_df, union_all
from wardlab.plans.storage import measure
from wardlab.sources.clinic import ClinicExtract, clean_encounters
from wardlab.sources.stays import StayExtract
from wardlab.sources.tables import SPLITS

OK = "ok"
STATUSES = ("missing_id", "missing_name", "no_encounter", "bad_number", "bad_time", OK)


def _with_status(df: DataFrame, **error_conditions: Column) -> DataFrame:
    """Add `status`: the name of the first error condition a row matches, or 'ok'."""
    return df.withColumn(
        "status",
        coalesce(
            *(when(cond, name) for name, cond in error_conditions.items()), lit(OK)
        ),
    )


def validate_clinic_tables(extract: ClinicExtract) -> dict[str, DataFrame]:
    """Return the clinic tables by name, with a validation `status` added to the otherwise unchanged rows."""
    valid_ids = measure(
        clean_encounters(extract.encounters).select("encounter_id").distinct()
    )
    return {
        "encounters": _with_status(
            extract.encounters,
            missing_id=~is_present("encounter_id", "member_id"),
            bad_time=parse_instant(col("encounter_datetime")).isNull(),
        ),
        "encounter_dx": _with_status(
            extract.encounter_dx.join(
                valid_ids.lookup("encounter_id", lit(True).alias("known")),
                "encounter_id",
                "left",
            ),
            missing_id=~is_present("encounter_id"),
            missing_name=~is_present("code"),
            no_encounter=col("known").isNull(),
        ).drop("known"),
        "med_orders": _with_status(
            extract.med_orders,
            missing_id=~is_present("member_id"),
            missing_name=~is_present("drug_name"),
            bad_time=parse_instant(col("order_date")).isNull(),
        ),
        "lab_results": _with_status(
            extract.lab_results,
            missing_id=~is_present("member_id"),
            missing_name=~is_present("result_name"),
            bad_number=~is_finite(
                parse_leading_number(col("numeric_result"))
            ).eqNullSafe(True),
            bad_time=parse_instant(col("date_resulted")).isNull(),
        ),
    }


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each text column's `ordinal`, its table's `n_rows`, and `n_missing`, its count of null or empty values."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                count("*").alias("n_rows"),
                count_if(~is_present(column)).alias("n_missing"),
            )
            for ordinal, column in enumerate(df.columns, 1)
        )
        return df.agg(array(*column_stats).alias("all")).select(
            lit(name).alias("table_name"), inline("all")
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def check_splits(extract: StayExtract) -> DataFrame:
    """Return per-split counts of records, uncoded and orphan diagnoses, outcomes, and subjects shared across splits.

    Uses a union and aggregation instead of a join, so hot keys are partially aggregated before any shuffle.
    """
    admissions = extract.admissions.withColumn("admitted", lit(1))
    diagnoses = extract.diagnoses_icd.withColumn("coded", is_present("icd9_code"))
    stay_stats = (
        union_all([admissions, diagnoses])
        .groupBy("split_name", "hadm_id")
        .agg(
            expr("count(admitted) AS n_admissions"),
            expr("count(coded) AS n_diagnoses"),
            expr("count_if(NOT coded) AS n_missing_codes"),
            expr("if(count(admitted) = 0, count(coded), 0) AS n_orphan_diagnoses"),
        )
    )
    subject_stats = (
        union_all([admissions, extract.mortality_labels.filter("mortality IN (0, 1)")])
        .groupBy("split_name", "subject_id")
        .agg(
            F.max("admitted").alias("n_subjects"), F.max("mortality").alias("n_deaths")
        )
        .filter("n_subjects = 1")
        .selectExpr(
            "*",
            "int(n_deaths IS NULL) AS n_unlabelled",
            "int(count(1) OVER (PARTITION BY subject_id) > 1) AS n_shared_subjects",
        )
    )
    all_splits = create_literal_df(
        admissions.sparkSession, "split_name string", zip(SPLITS)
    )
    count_columns = (
        "n_admissions",
        "n_subjects",
        "n_diagnoses",
        "n_missing_codes",
        "n_orphan_diagnoses",
        "n_unlabelled",
        "n_deaths",
        "n_shared_subjects",
    )
    totals = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    return (
        union_all([stay_stats, subject_stats, all_splits])
        .groupBy("split_name")
        .agg(*totals)
    )
