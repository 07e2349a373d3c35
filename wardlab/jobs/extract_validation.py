"""Validate a clinic extract, count rows by status, and quarantine invalid rows with their failure reason."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from wardlab.operators.validation import OK, STATUSES, validate_clinic_tables
from wardlab.plans.parallel import create_literal_df, run_concurrently
from wardlab.sources.clinic import ClinicExtract


def quarantine_invalid_rows(extract: ClinicExtract, output_dir: str) -> DataFrame:
    """Write each table's invalid rows to `<output_dir>/quarantine/<table>`, counting all statuses in the same scan."""

    def quarantine_table(name: str, df: DataFrame) -> list[tuple]:
        observation = Observation()
        observed_df = df.observe(
            observation,
            *(
                expr(f"count_if(status = '{status}') AS {status}")
                for status in STATUSES
            ),
        )
        observed_df.filter(col("status") != OK).write.mode("overwrite").parquet(
            f"{output_dir}/quarantine/{name}"
        )
        return [
            (name, status, n_rows)
            for status, n_rows in observation.get.items()
            if n_rows
        ]

    spark = extract.encounters.sparkSession
    reports = run_concurrently(
        spark,
        *(
            partial(quarantine_table, name, df)
            for name, df in validate_clinic_tables(extract).items()
        ),
    )
    return create_literal_df(
        spark,
        "table_name string, status string, n_rows bigint",
        (row for report in reports for row in report),
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate the clinic CSV files in `input_dir` and return row counts by table and status."""
    return quarantine_invalid_rows(ClinicExtract.from_csv(spark, input_dir), output_dir)
