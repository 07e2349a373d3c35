"""Incrementally update each patient's mortality risk after each stay from streams of admissions and diagnoses.

The `stays` table holds the state of each stay: its admission, once received, and a count per feature, so row size is
bounded by the code map. Each micro-batch updates the stays it references, rescores their subjects' visits, and upserts
the risks from each subject's earliest changed visit onward. It starts from the table snapshots preceding the batch,
so replaying it after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardlab.networks.visit_risk import risk_after_each_visit
from wardlab.operators.visits import (
    STAY_KEY,
    SUBJECT_COLUMNS,
    SUBJECT_KEY,
    categorize_diagnoses,
)
from wardlab.plans.parallel import union_all
from wardlab.plans.storage import Measured, materialize, measure
from wardlab.sources.upsert_table import UpsertTable
from wardlab.sources.weights import Weights
from wardlab.streaming.runner import FileStreamSource, StreamRunner

# Feature id for diagnoses missing from the code map. Their stay still counts as a visit, but the network ignores them.
UNKNOWN_FEATURE = -1

_STAYS_SCHEMA = (
    "hadm_id bigint, split_name string, subject_id bigint, admittime timestamp_ntz, "
    "counts array<struct<feature_id int, n_codes bigint>>"
)
_RISKS_SCHEMA = "split_name string, subject_id bigint, visit_index int, hadm_id bigint, mortality double"
_IS_VISIT = "subject_id IS NOT NULL AND size(counts) > 0"


def table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output_dir}/risks", [*SUBJECT_KEY, "visit_index"], _RISKS_SCHEMA
    )


def _upsert_stays(
    stays_df: DataFrame, batch_df: DataFrame, code_map: Measured
) -> DataFrame:
    """Return the batch's stays merged with their stored state, keeping the first admission received for each stay."""
    matched_df = stays_df.join(
        measure(batch_df.select(*STAY_KEY).distinct()).lookup("*"),
        STAY_KEY,
        "left_semi",
    )
    existing_df = matched_df.select(
        *STAY_KEY,
        "subject_id",
        "admittime",
        lit(0).alias("turn"),
        inline_outer("counts"),
    )
    incoming_df = batch_df.join(code_map.lookup("*"), "category", "left").selectExpr(
        *STAY_KEY,
        "subject_id",
        "admittime",
        "1 AS turn",
        f"if(category IS NULL, NULL, coalesce(feature_id, {UNKNOWN_FEATURE})) AS feature_id",
        "1L AS n_codes",
    )
    admission = when(
        col("subject_id").isNotNull(), struct("turn", "subject_id", "admittime")
    )
    feature_count = when(col("feature_id").isNotNull(), struct("feature_id", "n_codes"))
    return (
        existing_df.unionByName(incoming_df)
        .groupBy(*STAY_KEY, "feature_id")
        .agg(F.min(admission).alias("admission"), F.sum("n_codes").alias("n_codes"))
        .groupBy(*STAY_KEY)
        .agg(
            F.min("admission").alias("admission"),
            sort_array(collect_list(feature_count)).alias("counts"),
        )
        .select(*STAY_KEY, "admission.subject_id", "admission.admittime", "counts")
    )


def _recompute_risks(
    stays_df: DataFrame, changes: Measured, weights: Weights
) -> DataFrame:
    """Return recomputed risks for each subject's earliest changed visit and all subsequent visits."""
    visits_df = materialize(
        stays_df.filter(_IS_VISIT).join(
            changes.lookup(*SUBJECT_KEY), SUBJECT_KEY, "left_semi"
        )
    )
    risks_df = materialize(risk_after_each_visit(visits_df, weights))
    changed_risks_df = risks_df.join(changes.lookup(*STAY_KEY), STAY_KEY, "left_semi")
    first_changed_df = changed_risks_df.groupBy(*SUBJECT_KEY).agg(
        F.min("visit_index").alias("first_changed")
    )
    affected_df = risks_df.join(first_changed_df, SUBJECT_KEY).filter(
        "visit_index >= first_changed"
    )
    return affected_df.select(*SUBJECT_COLUMNS, "visit_index", "hadm_id", "mortality")


def start(
    spark: SparkSession,
    inbox: FileStreamSource,
    runner: StreamRunner,
    weights: Weights,
    code_map: Measured,
) -> list[StreamingQuery]:
    """Start streaming `admissions` and `diagnoses_icd`, in any arrival order. Diagnoses are not deduplicated."""
    stays_table = UpsertTable(
        spark, f"{runner.output_dir}/stays", STAY_KEY, _STAYS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = materialize(
            _upsert_stays(stays_table.read(before=batch_id), batch_df, code_map)
        )
        stays_table.upsert(merged_df, batch_id)
        changes = measure(merged_df.filter(_IS_VISIT).select("hadm_id", *SUBJECT_KEY))
        risks_df = _recompute_risks(
            stays_table.read(before=batch_id + 1), changes, weights
        )
        table(spark, runner.output_dir).upsert(risks_df, batch_id)

    events_df = union_all(
        [
            inbox.stream(spark, "admissions"),
            categorize_diagnoses(inbox.stream(spark, "diagnoses_icd")),
        ]
    )
    return [
        runner.start(
            spark,
            events_df.dropna(subset=STAY_KEY).writeStream.foreachBatch(process_batch),
            "risks",
        )
    ]
