"""Tests for the phenotype rules, using synthetic patients named after the scenario they cover."""

from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_rows_equal, collect_sorted_rows
from wardlab.operators import diabetes_rules as rules
from wardlab.operators import features, phenotype
from wardlab.queries import phenotyping
from wardlab.queries.features import all_features, read_candidates
from wardlab.sources.clinic import ClinicExtract, clean_diagnostics


def test_each_case_rule_matches_expected_patient(spark, awkward_dir):
    assert_rows_equal(
        phenotyping.diabetes_cases(spark, awkward_dir),
        [("diet", 1), ("insulin", 2), ("pills first", 3)],
    )


def test_borderline_records_do_not_exclude_control(spark, awkward_dir):
    assert_rows_equal(phenotyping.diabetes_controls(spark, awkward_dir), [("control",)])


def test_members_without_valid_records_are_not_labelled(spark, awkward_dir):
    labels = dict(collect_sorted_rows(phenotyping.phenotype_labels(spark, awkward_dir)))
    assert not {"no diagnosis", "no id", "no drug", "no number", "no test"} & set(
        labels
    )
    assert {
        labels[name]
        for name in (
            "tie",
            "untimed",
            "both types",
            "related",
            "on the limit",
            "high a1c",
        )
    } == {3}


def test_lowercase_lists_match_uppercase_codes_only_when_case_is_ignored(
    spark, awkward_dir
):
    codes_df = all_features(spark, awkward_dir).filter("domain = 'dx'")
    candidates_df = read_candidates(spark, awkward_dir)
    for ignore_case, expected in (
        (True, ["250.3", "V77.1", "v77.1"]),
        (False, ["250.3", "v77.1"]),
    ):
        assert_rows_equal(
            features.keep_candidates(codes_df, candidates_df, ignore_case)
            .select("feature")
            .distinct(),
            zip(expected),
        )


def test_hot_encounter_id_in_both_tables_is_counted_without_join_explosion(
    spark, empty_dir
):
    ids_df = spark.range(200_000)
    extract = ClinicExtract.from_parquet(spark, empty_dir)._replace(
        encounters=ids_df.selectExpr(
            "'E' AS encounter_id",
            "string(id % 2) AS member_id",
            "'' AS encounter_datetime",
        ),
        encounter_dx=ids_df.selectExpr("'E' AS encounter_id", "'250.00' AS code"),
    )
    assert_rows_equal(
        features.build_features(extract.records()),
        [(member, "dx", "250.00", 2e10) for member in "01"],
    )
    assert_rows_equal(
        phenotype.label_patients(phenotype.extract_evidence(extract)),
        [("0", 1), ("1", 1)],
    )


def test_labelling_scans_each_table_once_and_prunes_dates_except_order_date(
    spark, awkward_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    phenotyping.phenotype_labels(spark, awkward_dir).explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert len(scans) == 4 and [
        "order_date" in scan for scan in scans if "date" in scan
    ] == [True]


def test_hot_encounter_id_uses_aqe_skew_join(spark, empty_dir, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    ids_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS encounter_id"
    )
    extract = ClinicExtract.from_parquet(spark, empty_dir)._replace(
        encounters=ids_df.selectExpr(
            "encounter_id", "string(id) AS member_id", "'' AS encounter_datetime"
        ),
        encounter_dx=ids_df.selectExpr(
            "encounter_id", "if(id % 2 = 0, '250.00', '401') AS code"
        ),
    )
    for result_df in (
        features.build_features(extract.records()),
        phenotype.extract_evidence(extract),
    ):
        assert len(result_df.toArrow()["patient_id"].unique()) == 60_000
        assert (
            "SortMergeJoin(skew=true)"
            in result_df._jdf.queryExecution().executedPlan().toString()
        )


def test_diagnoses_of_hot_encounter_id_are_spread_across_partitions(spark):
    ids_df = spark.range(9_000)
    encounters_df = ids_df.selectExpr(
        "'E' AS encounter_id", "string(id) AS member_id", "'' AS encounter_datetime"
    )
    codes_df = ids_df.selectExpr("'E' AS encounter_id", "string(id % 300) AS code")
    joined_df = clean_diagnostics(encounters_df, codes_df)
    partition_sizes = [
        n_rows
        for _, n_rows in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000**2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_rule_lists_match_clinical_criteria():
    """Check the library's rule lists against independently written values, with drugs grouped by class."""
    insulin_types = ["reg", "nph", "lente", "aspart", "detemir", "glargine"]
    insulins = [
        *(f"insulin {insulin_type}" for insulin_type in insulin_types),
        "insulin,ultralente",
        "lantus",
    ]
    sulfonylureas = """acetohexamide chlorpropamide diabinese diabinase diabanase tolazamide tolbutamide glipizide
        glucotrol glyburide diabeta diabetamide glynase micronase glimepiride amaryl"""
    other_drugs = """metformin repaglinide prandin nateglinide pioglitazone actos rosiglitazone avandia troglitazone
        acarbose miglitol sitagliptin exenatide"""
    pregnancy_codes = [
        "648",
        *(f"648.{subcategory}{episode}" for subcategory in "08" for episode in "1234"),
    ]
    glucose_codes = ["790.2", "790.21", "790.22", "790.29", "791.5"]
    assert set(rules.TYPE1_DRUGS) == set(insulins)
    assert set(rules.TYPE2_DRUGS) == {
        *sulfonylureas.split(),
        "glucotrol xl",
        "glucatrol ",
        *other_drugs.split(),
    }
    assert set(rules.RELATED_CODES) == {
        *pregnancy_codes,
        *glucose_codes,
        "256.4",
        "277.7",
        "V77.1",
    }
