"""Read and clean the graph extract: a patient list and three files of dated diagnosis, lab and medication events."""

from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from wardlab.functions.text import with_pushdown_barrier, is_present, parse_whole_number
from wardlab.plans.parallel import run_concurrently, union_all
from wardlab.sources.delimited import select_and_cast, read_csv
from wardlab.sources.tables import COLUMNS, read_table

PATIENT_FILE = "PATIENT"

# Maps source columns to `graph_events` columns for each event file in a CSV extract.
EVENT_FILES = {
    "DIAGNOSTIC": {
        "subject_id": "subject_id",
        "date": "event_date",
        "code": "event_name",
        "sequence": "dx_sequence",
    },
    "LAB": {
        "subject_id": "subject_id",
        "date": "event_date",
        "lab_name": "event_name",
        "value": "lab_value",
    },
    "MEDICATION": {
        "subject_id": "subject_id",
        "date": "event_date",
        "med_name": "event_name",
    },
}


class GraphExtract(NamedTuple):
    """The raw patient table and the union of the three event files, with all columns as strings."""

    graph_patients: DataFrame
    graph_events: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*(read_table(spark, folder, name) for name in cls._fields))

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> Self:
        def read_patients() -> DataFrame:
            return select_and_cast(
                read_csv(spark, f"{folder}/{PATIENT_FILE}.csv"),
                COLUMNS["graph_patients"],
            )

        def read_events(name: str) -> DataFrame:
            raw_df = select_and_cast(
                read_csv(spark, f"{folder}/{name}.csv"),
                dict.fromkeys(EVENT_FILES[name], "string"),
            )
            return raw_df.toDF(*EVENT_FILES[name].values()).withColumn(
                "source_file", lit(name)
            )

        patients, *events = run_concurrently(
            spark, read_patients, *(partial(read_events, name) for name in EVENT_FILES)
        )
        return cls(patients, union_all(events))

    def patients(self) -> DataFrame:
        return clean_patients(self.graph_patients)

    def events(self) -> DataFrame:
        return clean_events(self.graph_events)


def clean_patients(graph_patients: DataFrame) -> DataFrame:
    """Return one row per numeric `patient_id`, with `sex`, `dob` and `dod` (empty for living patients).

    Deduplication keeps the row with the maximum (dod, dob, sex), so a recorded death is never lost.
    """
    details = struct(coalesce("dod", lit("")).alias("dod"), "dob", "sex")
    return (
        graph_patients.withColumn(
            "patient_id", with_pushdown_barrier(parse_whole_number(col("subject_id")))
        )
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.max(details).alias("details"))
        .select("patient_id", "details.sex", "details.dob", "details.dod")
    )


def clean_events(graph_events: DataFrame) -> DataFrame:
    """Parse events and set `kind` to 'dx', 'lab' or 'med'.

    Events without a name or a numeric subject ID are dropped, as are labs without a value.
    """
    kind = expr(
        "CASE source_file WHEN 'DIAGNOSTIC' THEN 'dx' WHEN 'LAB' THEN 'lab' WHEN 'MEDICATION' THEN 'med' END"
    )
    return (
        graph_events.filter(
            is_present("event_name")
            & ((kind != "lab") | ((kind == "lab") & is_present("lab_value")))
        )
        .withColumn(
            "subject", with_pushdown_barrier(parse_whole_number(col("subject_id")))
        )
        .filter("subject IS NOT NULL")
        .select(
            col("subject").alias("subject_id"),
            kind.alias("kind"),
            parse_whole_number(col("event_date")).alias("event_date"),
            "event_name",
            when(kind == "lab", col("lab_value")).alias("lab_value"),
            when(kind == "dx", parse_whole_number(col("dx_sequence"), "int")).alias(
                "dx_sequence"
            ),
        )
    )
