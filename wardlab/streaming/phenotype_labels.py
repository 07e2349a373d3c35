"""Incrementally update diabetes phenotype labels from streams of encounters, diagnoses, drug orders and lab results.

Stream-stream joins require append mode, which unwindowed aggregations do not support, so the job uses two queries: the
first joins diagnoses to their encounters regardless of arrival order, and the second aggregates all evidence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from wardlab.operators import phenotype
from wardlab.sources import clinic
from wardlab.sources.upsert_table import UpsertTable
from wardlab.streaming.runner import FileStreamSource, StreamRunner

# Patients sharing an encounter id are salted across this many state keys. The flags are replicated for each salt.
ENCOUNTER_SALTS = 4


def table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output_dir}/labels", ["patient_id"], "patient_id string, label int"
    )


def _join_diagnosis_evidence(
    encounters: DataFrame, encounter_dx: DataFrame, salts: int
) -> DataFrame:
    """Join encounters to diagnoses on a salted key and return `patient_id` with the diagnosis flags.

    Codes are mapped to flags and deduplicated before the join. That leaves at most four flag rows per
    encounter, so the join stays linear even for a hot key in both streams.
    """
    salt = pmod(F.hash("patient_id"), lit(salts)).alias("salt")
    exploded_salts = expr(f"explode(sequence(0, {salts - 1})) AS salt")
    patients_df = (
        clinic.clean_encounters(encounters)
        .select("encounter_id", "patient_id")
        .distinct()
        .select("*", salt)
    )
    flags_df = phenotype.encounter_flags(clinic.clean_codes(encounter_dx))
    return patients_df.join(
        flags_df.select("*", exploded_salts), ["encounter_id", "salt"]
    ).drop("encounter_id", "salt")


def start(
    spark: SparkSession,
    inbox: FileStreamSource,
    runner: StreamRunner,
    salts: int = ENCOUNTER_SALTS,
) -> list[StreamingQuery]:
    """Start streaming the four clinic tables. The state depends on `salts`, so it must not change between restarts."""
    extract = clinic.ClinicExtract(
        *(inbox.stream(spark, name) for name in clinic.ClinicExtract._fields)
    )
    joined_df = _join_diagnosis_evidence(
        extract.encounters, extract.encounter_dx, salts
    )
    join_query, diagnoses_df = runner.append(joined_df, "diagnosis_evidence")
    labels_df = phenotype.label_patients(
        phenotype.patient_evidence(extract.records(["lab", "med"]), diagnoses_df)
    )
    return [
        join_query,
        runner.upsert(labels_df, table(spark, runner.output_dir), "labels"),
    ]
