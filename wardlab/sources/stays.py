"""Read the hospital stay extract: admissions, diagnosis codes and mortality labels for the three splits."""

from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlab.plans.parallel import run_concurrently, union_all
from wardlab.sources.delimited import select_and_cast, read_csv
from wardlab.sources.tables import COLUMNS, SPLITS, read_table

# File name for each table within a split's folder.
CSV_FILES = {
    "admissions": "ADMISSIONS.csv",
    "diagnoses_icd": "DIAGNOSES_ICD.csv",
    "mortality_labels": "MORTALITY.csv",
}


class StayExtract(NamedTuple):
    """The three typed hospital stay tables. `split_name` identifies each row's source split."""

    admissions: DataFrame
    diagnoses_icd: DataFrame
    mortality_labels: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*(read_table(spark, folder, name) for name in cls._fields))

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> Self:
        """Read `<folder>/<split>/<file>` for every split. Codes are read as strings to preserve leading zeros."""

        def read_split(name: str, split: str) -> DataFrame:
            raw_df = read_csv(spark, f"{folder}/{split}/{CSV_FILES[name]}")
            return select_and_cast(
                raw_df.withColumn("split_name", lit(split)), COLUMNS[name]
            )

        def read_csv_table(name: str) -> DataFrame:
            return union_all(
                run_concurrently(
                    spark, *(partial(read_split, name, split) for split in SPLITS)
                )
            )

        return cls(
            *run_concurrently(
                spark, *(partial(read_csv_table, name) for name in cls._fields)
            )
        )
