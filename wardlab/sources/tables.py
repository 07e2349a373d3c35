"""Schemas and Parquet I/O for the raw tables, each stored at `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SPLITS = ("train", "validation", "test")
SAMPLE_COLUMNS = tuple(f"x{index}" for index in range(1, 179))


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


COLUMNS = {
    "encounters": _string_columns("encounter_id", "member_id", "encounter_datetime"),
    "encounter_dx": _string_columns("encounter_id", "code"),
    "med_orders": _string_columns("member_id", "order_date", "drug_name"),
    "lab_results": _string_columns(
        "member_id", "date_resulted", "result_name", "numeric_result"
    ),
    "filter_lists": _string_columns("list_name", "entry"),
    "graph_patients": _string_columns("subject_id", "sex", "dob", "dod"),
    "graph_events": _string_columns(
        "subject_id",
        "source_file",
        "event_date",
        "event_name",
        "lab_value",
        "dx_sequence",
    ),
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "split_name": "string",
    },
    "diagnoses_icd": {
        "hadm_id": "bigint",
        "icd9_code": "string",
        "split_name": "string",
    },
    "mortality_labels": {
        "subject_id": "bigint",
        "mortality": "int",
        "split_name": "string",
    },
    "eeg_segments": {
        "segment_id": "bigint",
        "split_name": "string",
        **dict.fromkeys(SAMPLE_COLUMNS, "float"),
        "y": "int",
    },
    "network_weights": {
        "tensor_name": "string",
        "dims": "array<int>",
        "weights": "array<float>",
    },
}


def get_schema_ddl(name: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[name].items()
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(get_schema_ddl(name)).parquet(f"{folder}/{name}.parquet")


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing or partial output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
