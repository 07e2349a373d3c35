"""Merge batches of hospital stays into stored visit sequences, using the code map that trained models depend on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardlab.jobs.mortality_etl import read_code_map, write_code_map
from wardlab.operators.visits import (
    SUBJECT_COLUMNS,
    SUBJECT_KEY,
    build_code_map,
    encode_visits,
    group_stays_by_subject,
    merge_stays,
    sequence_columns,
)
from wardlab.plans.storage import Measured, measure
from wardlab.sources.stays import StayExtract
from wardlab.sources.upsert_table import UpsertTable

_STAY_SCHEMA = "struct<untimed: boolean, admittime: timestamp_ntz, hadm_id: bigint, feature_ids: array<int>>"


def _table(spark: SparkSession, store_dir: str) -> UpsertTable:
    schema = f"split_name string, subject_id bigint, stays array<{_STAY_SCHEMA}>, merge_action string, merge_number int"
    return UpsertTable(spark, f"{store_dir}/subjects", SUBJECT_KEY, schema)


def create_store(
    admissions: DataFrame, diagnoses: DataFrame, code_map: Measured, store_dir: str
) -> None:
    """Initialize the store with a fixed code map and the visit sequences of the first batch."""
    write_code_map(code_map, store_dir)
    subjects = group_stays_by_subject(encode_visits(admissions, diagnoses, code_map))
    initial_df = subjects.selectExpr(
        "*", "'unchanged' AS merge_action", "0 AS merge_number"
    )
    _table(admissions.sparkSession, store_dir).upsert(initial_df, 0)


def upsert_batch(admissions: DataFrame, diagnoses: DataFrame, store_dir: str) -> None:
    """Encode a batch with the stored code map and upsert changed subjects. Idempotent, even after an interruption."""
    spark = admissions.sparkSession
    table = _table(spark, store_dir)
    code_map = measure(read_code_map(spark, store_dir))
    incoming_visits = measure(encode_visits(admissions, diagnoses, code_map))
    version = table.next_version()
    table.upsert(
        merge_stays(table.read(), incoming_visits).withColumn(
            "merge_number", lit(version)
        ),
        version,
    )


def read_merged(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored sequences, with `merge_action` reflecting the latest batch that changed any row."""
    stored_df = _table(spark, store_dir).read()
    latest_version = stored_df.select(F.max("merge_number")).scalar()
    action = when(col("merge_number") == latest_version, col("merge_action")).otherwise(
        "unchanged"
    )
    return stored_df.select(
        *SUBJECT_COLUMNS, *sequence_columns(), action.alias("merge_action")
    )


def run(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Merge the splits in `input_dir` into `store_dir`. The initial load creates the store and freezes its code map."""
    admissions, diagnoses, _ = StayExtract.from_csv(spark, input_dir)
    if _table(spark, store_dir).next_version() == 0:
        create_store(admissions, diagnoses, build_code_map(diagnoses), store_dir)
    else:
        upsert_batch(admissions, diagnoses, store_dir)
    return read_merged(spark, store_dir)
