"""Tests for batch and streaming per-visit risk scores, against a reference network run on full visit sequences."""

from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.brute_force import ReferenceNetwork, visit_risks
from tests.comparison import assert_rows_equal, collect_sorted_rows, sql_rows
from tests.tables import EDGE_CASE_TABLES, write_parquet
from tests.test_jobs import write_stays
from tests.test_streaming import delete_last_commits
from wardlab.jobs import mortality_risk
from wardlab.jobs.mortality_etl import write_code_map
from wardlab.jobs.mortality_submission import read_predictions
from wardlab.networks import visit_risk
from wardlab.operators.visits import build_code_map
from wardlab.queries import mortality, mortality_sql
from wardlab.sources.tables import read_table
from wardlab.sources.weights import read_weights
from wardlab.streaming import follow


def reference_risks(data_dir):
    network = ReferenceNetwork(f"{data_dir}/network_weights.parquet", "visit")
    rows = []
    for _, group in groupby(
        sorted(sql_rows(mortality_sql.ORDERED_VISITS, data_dir)), lambda row: row[:2]
    ):
        visits = list(group)
        rows += [
            (*row[:4], risk)
            for row, risk in zip(
                visits, visit_risks(network, [row[4] for row in visits])
            )
        ]
    return rows


def make_numbered_visits(spark, n_visits, subject_expr="0L"):
    """Build visits where visit `n` has `hadm_id` `n` and the single feature given by `feature_ids(n)`."""
    counts_expr = "array(struct(int(id * id % 11) AS feature_id, id % 3 + 1 AS n_codes)) AS counts"
    columns = [
        f"{subject_expr} AS subject_id",
        "'test' AS split_name",
        "CAST(NULL AS timestamp_ntz) AS admittime",
    ]
    return spark.range(n_visits).selectExpr("id AS hadm_id", *columns, counts_expr)


def feature_ids(number):
    return [number * number % 11] * (number % 3 + 1)


@pytest.fixture
def model(awkward_dir):
    return f"{awkward_dir}/network_weights.parquet"


@pytest.fixture
def datasets(spark, awkward_dir, tmp_path):
    write_code_map(
        build_code_map(read_table(spark, awkward_dir, "diagnoses_icd")),
        f"{tmp_path}/datasets",
    )
    return f"{tmp_path}/datasets"


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_each_visit_is_scored_using_prior_visits(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        mortality.mortality_risk_by_visit(spark, data_dir), reference_risks(data_dir)
    )


@pytest.mark.parametrize("update_bias", [-2, 6], ids=["forgetful", "long memory"])
def test_hidden_states_carry_across_batches_and_chunks(
    spark, model, as_if_large, monkeypatch, update_bias
):
    monkeypatch.setattr(visit_risk, "SCORED_VISITS", 23)
    network = ReferenceNetwork(model, "visit")
    weights = read_weights(spark, model, "visit")
    network.tensor("gru1.input.bias")[16:32] = update_bias
    weights["gru1.input.bias"], expected = network.tensor("gru1.input.bias"), []
    for subject, stays in enumerate(
        [range(0, 200), range(200, 328), range(328, 392), range(392, 400)]
    ):
        for visit_index, (stay, risk) in enumerate(
            zip(stays, visit_risks(network, map(feature_ids, stays)))
        ):
            expected.append(
                ("test", subject, visit_index, stay, stay == stays[-1], risk)
            )
    visits_df = make_numbered_visits(
        spark, 400, "bigint(id >= 200) + bigint(id >= 328) + bigint(id >= 392)"
    )
    assert_rows_equal(
        visit_risk.risk_after_each_visit(visits_df, weights, chunk_visits=64), expected
    )


def test_subject_with_million_stays_is_scored_across_partitions(spark, model):
    """This network's effective memory is under 1,000 visits, so the reference only needs the last 1,000 per stay."""
    risks_df = visit_risk.risk_after_each_visit(
        make_numbered_visits(spark, 10**6), read_weights(spark, model, "visit")
    )
    row_counts = [
        row[1]
        for row in collect_sorted_rows(risks_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(row_counts) == 10**6 and max(row_counts) < 10**6 / 2
    network = ReferenceNetwork(model, "visit")
    stays = [100 * visit_risk.CHUNK_VISITS, 10**6 - 1]
    expected = [
        (
            n,
            n == stays[-1],
            visit_risks(network, map(feature_ids, range(n - 999, n + 1)))[-1],
        )
        for n in stays
    ]
    assert_rows_equal(
        risks_df.filter(col("hadm_id").isin(stays)).select(
            "visit_index", "is_latest", "mortality"
        ),
        expected,
    )


def test_batch_job_scores_input_using_stored_code_map(
    spark, awkward_dir, model, datasets, tmp_path
):
    risks_df = mortality_risk.run(
        spark, write_stays(tmp_path, **EDGE_CASE_TABLES), datasets, model, str(tmp_path)
    )
    expected = reference_risks(awkward_dir)
    assert_rows_equal(risks_df.drop("is_latest"), expected)
    latest_risks = {
        subject: risk for split, subject, _, _, risk in expected if split == "test"
    }
    assert_rows_equal(read_predictions(spark, str(tmp_path)), latest_risks.items())


def test_late_admissions_and_diagnoses_update_only_affected_and_later_visits(
    spark, awkward_dir, model, datasets, tmp_path
):
    admissions = EDGE_CASE_TABLES["admissions"]
    diagnoses = EDGE_CASE_TABLES["diagnoses_icd"]
    late_index = diagnoses.index((1, "0591", "train"))
    batches = [
        {
            "admissions": [row for row in admissions if row[0] in (1, 4, 6, 9)],
            "diagnoses_icd": diagnoses[:late_index],
        },
        {
            "admissions": [row for row in admissions if row[0] != 4],
            "diagnoses_icd": diagnoses[late_index + 1 :],
        },
        {"diagnoses_icd": [diagnoses[late_index]]},
    ]
    for batch_index, batch in enumerate(batches):
        for table, rows in batch.items():
            write_parquet(
                tmp_path / "inbox" / table / f"{batch_index}.parquet", table, rows
            )
        if batch_index == 2:
            delete_last_commits(tmp_path)
        options = {"model_path": model, "datasets_dir": datasets}
        risks_df = follow.run(
            spark, "mortality-risk", f"{tmp_path}/inbox", str(tmp_path), **options
        )
    assert_rows_equal(risks_df, reference_risks(awkward_dir))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/risks/changes/2").drop("mortality"),
        [("train", 1, 3, 1)],
    )
