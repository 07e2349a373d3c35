"""Build per-subject visit sequences from coded hospital stays and convert them to model input formats."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    lit,
    row_number,
    size,
    sort_array,
)

from wardlab.functions.text import icd9_category, is_present
from wardlab.plans.ordering import with_row_number
from wardlab.plans.storage import Measured

# The id comes first in both keys because Spark sorts much faster when the leading column has high cardinality.
STAY_KEY = ["hadm_id", "split_name"]
SUBJECT_KEY = ["subject_id", "split_name"]
SUBJECT_COLUMNS = ["split_name", "subject_id"]
BATCH_SIZE = 32


def categorize_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Map each diagnosis to its ICD-9 `category`, dropping those without a code."""
    return diagnoses.filter(is_present("icd9_code")).select(
        *STAY_KEY, icd9_category(col("icd9_code")).alias("category")
    )


def build_code_map(diagnoses: DataFrame) -> Measured:
    """Assign a `feature_id` to each training `category` in sorted order. The map's size is the model's input dimension."""
    categories = (
        categorize_diagnoses(diagnoses)
        .filter("split_name = 'train'")
        .select("category")
        .distinct()
    )
    numbered = with_row_number(categories, ["category"], "feature_id")
    return replace(
        numbered,
        rows=numbered.rows.withColumn("feature_id", col("feature_id").cast("int")),
    )


def compute_category_coverage(diagnoses: DataFrame, code_map: Measured) -> DataFrame:
    """Count diagnoses and stays per split and category. `feature_id` is null for categories unseen in training."""
    return (
        categorize_diagnoses(diagnoses)
        .groupBy("split_name", "category")
        .agg(
            count("*").alias("n_diagnoses"), count_distinct("hadm_id").alias("n_stays")
        )
        .join(code_map.lookup("*"), "category", "left")
        .select("split_name", "category", "feature_id", "n_diagnoses", "n_stays")
    )


def _encode_diagnoses(diagnoses: DataFrame, code_map: Measured) -> DataFrame:
    return categorize_diagnoses(diagnoses).join(
        code_map.lookup("*"), "category", "left"
    )


def _count_codes_per_stay(
    diagnoses: DataFrame, code_map: Measured, keep_unknown: bool = False
) -> DataFrame:
    """Return `counts` per stay with a coded diagnosis: each distinct `feature_id`, ascending, with its `n_codes`.

    Duplicates are aggregated before `collect_list`, so a stay's array is bounded by the size of the code map.
    """
    feature_id = (
        coalesce("feature_id", lit(code_map.n_rows))
        if keep_unknown
        else col("feature_id")
    )
    return (
        _encode_diagnoses(diagnoses, code_map)
        .groupBy(*STAY_KEY, feature_id.alias("feature_id"))
        .agg(count("*").alias("n_codes"))
        .groupBy(*STAY_KEY)
        .agg(_collect_known_counts())
    )


def _collect_known_counts() -> Column:
    return expr(
        "sort_array(collect_list(if(feature_id IS NULL, NULL, struct(feature_id, n_codes)))) AS counts"
    )


def encode_visits(
    admissions: DataFrame,
    diagnoses: DataFrame,
    code_map: Measured,
    keep_unknown: bool = False,
) -> DataFrame:
    """Encode each stay with a coded diagnosis as `feature_ids`, sorted ascending with duplicates preserved.

    `subject_id` and `admittime` are null for stays without an admission. Categories missing from the code map are
    dropped or, with `keep_unknown`, share one out-of-vocabulary id: the first id the map does not use.
    """
    feature_ids = "flatten(transform(counts, c -> array_repeat(c.feature_id, int(c.n_codes)))) AS feature_ids"
    stays = _count_codes_per_stay(diagnoses, code_map, keep_unknown).join(
        admissions, STAY_KEY, "left"
    )
    return stays.selectExpr(
        "split_name", "hadm_id", "subject_id", "admittime", feature_ids
    )


def stay_struct() -> Column:
    """Return a visit struct that sorts by admission time (nulls last), then by stay id."""
    return expr("struct(admittime IS NULL AS untimed, admittime, hadm_id, feature_ids)")


def group_stays_by_subject(visits: DataFrame) -> DataFrame:
    """Collect each subject's visits into `stays`, a sorted array of `stay_struct` values."""
    admitted = visits.filter("subject_id IS NOT NULL")
    return admitted.groupBy(*SUBJECT_KEY).agg(
        sort_array(collect_list(stay_struct())).alias("stays")
    )


def sequence_columns() -> list[Column]:
    """Derive `n_visits` and `visits`, the ordered lists of feature ids, from `stays`."""
    return [size("stays").alias("n_visits"), col("stays.feature_ids").alias("visits")]


def build_sequences(visits: DataFrame) -> DataFrame:
    """Return `n_visits` and `visits` for each split and subject with at least one visit."""
    return group_stays_by_subject(visits).select(*SUBJECT_COLUMNS, *sequence_columns())


def with_labels(subjects: DataFrame, mortality_labels: DataFrame) -> DataFrame:
    """Left join the mortality `label` on subject and split, leaving it null where there is no match."""
    labels = mortality_labels.select(*SUBJECT_KEY, col("mortality").alias("label"))
    non_key_columns = [name for name in subjects.columns if name not in SUBJECT_KEY]
    return subjects.join(labels, SUBJECT_KEY, "left").select(
        *SUBJECT_COLUMNS, "label", *non_key_columns
    )


def build_labelled_sequences(
    admissions: DataFrame,
    diagnoses: DataFrame,
    mortality_labels: DataFrame,
    code_map: Measured,
) -> DataFrame:
    """Run all preprocessing steps, returning `label`, `n_visits` and `visits` per split and subject with a visit."""
    return with_labels(
        build_sequences(encode_visits(admissions, diagnoses, code_map)),
        mortality_labels,
    )


def count_codes_per_visit(
    admissions: DataFrame, diagnoses: DataFrame, code_map: Measured
) -> DataFrame:
    """Return admissions with a coded diagnosis, adding `counts`: each known `feature_id` with its `n_codes`."""
    return _count_codes_per_stay(diagnoses, code_map).join(
        admissions.filter("subject_id IS NOT NULL"), STAY_KEY
    )


def visit_order() -> list[Column]:
    """Return the sort order for a subject's visits: admission time (nulls last), then stay id."""
    return [asc_nulls_last("admittime"), asc("hadm_id")]


def build_visit_matrix(
    admissions: DataFrame, diagnoses: DataFrame, code_map: Measured
) -> DataFrame:
    """Return each subject's sparse visit-by-feature matrix as (`visit_index`, `feature_id`, `n_codes`) entries."""
    visits = count_codes_per_visit(admissions, diagnoses, code_map)
    indexed = with_row_number(
        visits, visit_order(), "visit_index", within=SUBJECT_KEY
    ).rows
    return indexed.selectExpr(
        *SUBJECT_COLUMNS, "int(visit_index) AS visit_index", "inline(counts)"
    )


def count_codes_per_subject(
    admissions: DataFrame, diagnoses: DataFrame, code_map: Measured
) -> DataFrame:
    """Return `n_visits`, `n_features`, ascending `feature_ids` and their `code_counts` per subject with a visit.

    No intermediate sequence is built, so row size is bounded by the code map regardless of the number of visits.
    """
    return (
        _encode_diagnoses(diagnoses, code_map)
        .join(admissions.filter("subject_id IS NOT NULL"), STAY_KEY)
        .groupingSets(
            [[*SUBJECT_KEY, "feature_id"], [*SUBJECT_KEY, "hadm_id"]],
            *SUBJECT_KEY,
            "feature_id",
            "hadm_id",
        )
        .agg(count("*").alias("n_codes"))
        .groupBy(*SUBJECT_KEY)
        .agg(expr("int(count(hadm_id)) AS n_visits"), _collect_known_counts())
        .selectExpr(
            *SUBJECT_COLUMNS,
            "n_visits",
            f"int({code_map.n_rows}) AS n_features",
            "counts.feature_id AS feature_ids",
            "counts.n_codes AS code_counts",
        )
    )


def assign_batch_ids(
    df: DataFrame, id_column: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add a zero-based `batch_id` that groups each split's rows into batches of `batch_size` in ascending id order."""
    numbered = with_row_number(df, [id_column], "position", within=["split_name"]).rows
    return numbered.withColumn("batch_id", expr(f"position div {batch_size}")).drop(
        "position"
    )


def pad_batches(sequences: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch labelled sequences, ordering each batch longest first and padding with empty visits to its max length."""
    batch_window = Window.partitionBy("split_name", "batch_id").orderBy(
        desc("n_visits"), "subject_id"
    )
    padding = array_repeat(
        array().cast("array<int>"),
        first("n_visits").over(batch_window) - col("n_visits"),
    )
    return assign_batch_ids(sequences, "subject_id", batch_size).select(
        "split_name",
        "batch_id",
        (row_number().over(batch_window) - 1).alias("slot"),
        "subject_id",
        "label",
        col("n_visits").alias("seq_length"),
        concat("visits", padding).alias("padded_visits"),
    )


def merge_stays(existing: DataFrame, visits: Measured) -> DataFrame:
    """Upsert incoming visits and return only the changed subjects, with their merged `stays` and `merge_action`.

    An incoming stay replaces the subject's existing stay with the same id, so the merge is idempotent.
    """
    affected_subjects = existing.join(
        visits.lookup(*SUBJECT_KEY), SUBJECT_KEY, "left_semi"
    )
    old_stays = affected_subjects.select(
        *SUBJECT_KEY, explode("stays").alias("old")
    ).select("*", "old.hadm_id")
    new_stays = visits.rows.filter("subject_id IS NOT NULL").select(
        *SUBJECT_KEY, "hadm_id", stay_struct().alias("new")
    )
    return (
        old_stays.join(new_stays, [*SUBJECT_KEY, "hadm_id"], "full")
        .groupBy(*SUBJECT_KEY)
        .agg(
            expr("sort_array(collect_list(coalesce(new, old))) AS stays"),
            expr("if(count(old) = 0, 'inserted', 'updated') AS merge_action"),
            expr("bool_or(NOT coalesce(new, old) <=> old) AS changed"),
        )
        .filter("changed")
        .drop("changed")
    )
