"""Rule-based type 2 diabetes phenotyping.

Every rule depends only on whether a patient ever had some kind of record, or when they first had it. So each record is
mapped to a few *evidence* columns, one aggregation merges them per patient, and the rules are expressions on
that row. Partial aggregation before the shuffle handles skew, even if one patient has a third of all rows. The
aggregation can also be reapplied to its own output, which lets batch and streaming jobs share it.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wardlab.functions.text import is_one_of, sql_text
from wardlab.operators import diabetes_rules as rules
from wardlab.plans.parallel import union_all
from wardlab.sources.clinic import ClinicExtract, clean_codes, clean_encounters

CASE, CONTROL, OTHER = LABELS = (1, 2, 3)

COHORTS = (
    "abnormal_lab",
    "glucose_tested",
    "type1_dx",
    "type1_med",
    "type2_dx",
    "type2_med",
)
FLAGS = (*COHORTS, "related_dx")
FIRST_ORDERS = ("first_type1", "first_type2")


def abnormal_threshold(test_name_col: str) -> Column:
    """Return the diabetes threshold for the test in `test_name_col` if `lab_value` is abnormal, otherwise null."""
    branches = (
        f"WHEN `{test_name_col}` = {sql_text(name)} AND lab_value {comparison} {threshold}D THEN {threshold}D"
        for comparison, thresholds in (
            (">=", rules.ABNORMAL_AT_OR_ABOVE),
            (">", rules.ABNORMAL_ABOVE),
        )
        for name, threshold in thresholds.items()
    )
    return expr(f"CASE {' '.join(branches)} END")


def _has_lab_threshold() -> Column:
    """Match tests that have a threshold. Filtering on this first drops most results before their values are parsed."""
    return is_one_of("test_name", [*rules.ABNORMAL_AT_OR_ABOVE, *rules.ABNORMAL_ABOVE])


def abnormal_results(labs: DataFrame) -> DataFrame:
    """Return the abnormal lab results, each with its diabetes `threshold`."""
    with_threshold = labs.filter(_has_lab_threshold()).withColumn(
        "threshold", abnormal_threshold("test_name")
    )
    return with_threshold.filter("threshold IS NOT NULL")


def screen_glucose(labs: DataFrame) -> DataFrame:
    """Count glucose tests and abnormal results (of any test) for each patient with a glucose test."""
    is_glucose = col("test_name").contains(rules.GLUCOSE_TEST)
    return (
        labs.filter(is_glucose | _has_lab_threshold())
        .groupBy("patient_id")
        .agg(
            count_if(is_glucose).alias("n_glucose_tests"),
            count(abnormal_threshold("test_name")).alias("n_abnormal"),
        )
        .filter("n_glucose_tests > 0")
        .withColumn("abnormal", col("n_abnormal") > 0)
    )


def _diagnosis_flags(code_col: str) -> dict[str, Column]:
    """Build the diabetes flag expressions for the diagnosis code in `code_col`."""
    return {
        "type1_dx": is_one_of(code_col, rules.TYPE1_CODES),
        "type2_dx": is_one_of(code_col, rules.TYPE2_CODES),
        "related_dx": col(code_col).startswith(rules.DIABETES_CODE_PREFIX)
        | is_one_of(code_col, rules.RELATED_CODES),
    }


def encounter_flags(codes: DataFrame) -> DataFrame:
    """Return the distinct diagnosis flags of each `encounter_id`: at most four rows, however many codes it has."""
    return codes.withColumns(_diagnosis_flags("code")).drop("code").distinct()


def with_evidence(records: DataFrame) -> DataFrame:
    """Add the diabetes evidence columns, `FLAGS` and `FIRST_ORDERS`, to each record."""
    is_dx, is_lab, is_med = (
        expr(f"domain = '{domain}'") for domain in ("dx", "lab", "med")
    )
    type1_med, type2_med = (
        is_med & is_one_of("feature", drugs)
        for drugs in (rules.TYPE1_DRUGS, rules.TYPE2_DRUGS)
    )
    return records.withColumns(
        {
            **{
                flag: is_dx & condition
                for flag, condition in _diagnosis_flags("feature").items()
            },
            "type1_med": type1_med,
            "type2_med": type2_med,
            "first_type1": when(type1_med, col("event_time")),
            "first_type2": when(type2_med, col("event_time")),
            "glucose_tested": is_lab & col("feature").contains(rules.GLUCOSE_TEST),
            "abnormal_lab": is_lab & abnormal_threshold("feature").isNotNull(),
        }
    )


def merged_evidence() -> list[Column]:
    """Return aggregate expressions that merge the evidence columns, preserving their names."""
    return [
        *(expr(f"bool_or({flag}) AS {flag}") for flag in FLAGS),
        *(expr(f"min({time_col}) AS {time_col}") for time_col in FIRST_ORDERS),
    ]


def merge_evidence(evidence: DataFrame) -> DataFrame:
    """Aggregate evidence to one row per patient."""
    return evidence.groupBy("patient_id").agg(*merged_evidence())


def patient_evidence(
    records: DataFrame, diagnoses: DataFrame | None = None
) -> DataFrame:
    """Return one row of evidence per patient in `records` or `diagnoses` (encounter flags joined to their patient)."""
    evidence = with_evidence(records)
    return merge_evidence(
        evidence
        if diagnoses is None
        else union_all([evidence, diagnoses]).fillna(False)
    )


def extract_evidence(
    extract: ClinicExtract, non_dx_domains: Sequence[str] = ("lab", "med")
) -> DataFrame:
    """Compute `patient_evidence` for a raw extract, reducing codes to flags before joining them to encounters."""
    flags = encounter_flags(clean_codes(extract.encounter_dx))
    diagnoses = clean_encounters(extract.encounters).join(flags, "encounter_id")
    return patient_evidence(extract.records(non_dx_domains), diagnoses)


def type2_drug_first() -> Column:
    """Return true only if both first order times are known and the type 2 drug came strictly earlier."""
    return expr("coalesce(first_type2 < first_type1, false)")


def case_rule() -> Column:
    """Return the case rule matched by a patient with a type 2 and no type 1 diagnosis; null for everyone else.

    1: never on insulin. 2: on insulin but on no type 2 drug. 3: on both, the type 2 drug first.
    """
    rule = (
        when(~col("type1_med"), 1)
        .when(~col("type2_med"), 2)
        .when(type2_drug_first(), 3)
    )
    return when(expr("type2_dx AND NOT type1_dx"), rule)


def is_control() -> Column:
    """Match patients with a glucose test, no abnormal lab result and no diabetes-related diagnosis."""
    return expr("glucose_tested AND NOT abnormal_lab AND NOT related_dx")


def label() -> Column:
    return (
        when(case_rule().isNotNull(), CASE).when(is_control(), CONTROL).otherwise(OTHER)
    )


def label_patients(evidence: DataFrame) -> DataFrame:
    """Return `patient_id` and `label` (1 case, 2 control, 3 other) from per-patient evidence."""
    return evidence.select("patient_id", label().alias("label"))


def funnel(evidence: DataFrame) -> DataFrame:
    """Count the patients remaining at each `stage` of the case and control rules, in one aggregation."""
    stages = {
        "all": lit(True),
        "type2_dx": col("type2_dx"),
        "no_type1_dx": expr("type2_dx AND NOT type1_dx"),
        **{f"case_rule_{rule}": col("case_rule") == rule for rule in (1, 2, 3)},
        "glucose_tested": col("glucose_tested"),
        "no_abnormal_lab": expr("glucose_tested AND NOT abnormal_lab"),
        "control": col("label") == CONTROL,
        "other": col("label") == OTHER,
    }
    stage_counts = (
        struct(lit(stage).alias("stage"), count_if(condition).alias("n_patients"))
        for stage, condition in stages.items()
    )
    labeled = evidence.withColumns({"case_rule": case_rule(), "label": label()})
    return labeled.agg(array(*stage_counts).alias("stages")).select(inline("stages"))


def overlap(evidence: DataFrame, cohorts: tuple[str, ...] = COHORTS) -> DataFrame:
    """Count the intersection, both differences and the union of each pair of cohorts, given as flag columns."""
    pair_counts = (
        expr(
            f"struct('{a}' AS cohort_a, '{b}' AS cohort_b,"
            f" count_if({a}) AS n_a, count_if({b}) AS n_b, count_if({a} AND {b}) AS n_both)"
        )
        for a, b in combinations(sorted(cohorts), 2)
    )
    return (
        evidence.agg(array(*pair_counts).alias("pairs"))
        .select(inline("pairs"))
        .selectExpr(
            "cohort_a",
            "cohort_b",
            "n_both",
            "n_a - n_both AS n_only_a",
            "n_b - n_both AS n_only_b",
            "n_a + n_b - n_both AS n_either",
        )
    )
