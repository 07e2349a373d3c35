"""End-to-end job tests, from CSV extracts of the synthetic edge-case tables to the stored outputs."""

import csv
from datetime import datetime

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import ReferenceNetwork
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    sql_rows,
)
from tests.tables import (
    EDGE_CASE_TABLES,
    make_wave_segments,
    write_csv_file,
    write_tables,
)
from wardlab.__main__ import main
from wardlab.jobs import (
    cohort_assignment,
    cohort_clustering,
    cohort_fit,
    extract_validation,
    mortality_baseline,
    mortality_etl,
    mortality_evaluation,
    mortality_prediction,
    mortality_submission,
    patient_graph,
    patient_similarity,
    phenotype_export,
    signal_scoring,
    visit_merge,
)
from wardlab.plans.parallel import create_literal_df
from wardlab.queries import (
    clustering,
    features_sql,
    graph_sql,
    mortality_sql,
    phenotyping_sql,
    similarity_sql,
)
from wardlab.sources import clinic, graph, stays
from wardlab.sources.signals import CLASS_NAMES
from wardlab.sources.tables import COLUMNS, SAMPLE_COLUMNS, SPLITS


def write_stays(folder, **tables):
    for name, file in stays.CSV_FILES.items():
        header = [column.upper() for column in COLUMNS[name]][:-1]
        for split in SPLITS:
            write_csv_file(
                folder / split / file,
                header,
                [row[:-1] for row in tables.get(name, []) if row[-1] == split],
            )
    return str(folder)


def write_signals(folder, segments):
    for split in SPLITS:
        write_csv_file(
            folder / f"seizure_{split}.csv",
            COLUMNS["eeg_segments"],
            [row for row in segments if row[1] == split],
        )
    return str(folder)


def get_latest_version_dir(model_dir):
    return max(model_dir.iterdir(), key=lambda version: int(version.name))


def write_labs(folder, labs):
    for name, file in clinic.CSV_FILES.items():
        write_csv_file(
            folder / file, COLUMNS[name], labs if name == "lab_results" else []
        )
    return str(folder)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    for name, file in clinic.CSV_FILES.items():
        rows = [("ignored", *reversed(row)) for row in EDGE_CASE_TABLES[name]] + [
            ("cut short",)
        ]
        write_csv_file(
            folder / file, ["Extra", *map(str.title, reversed(COLUMNS[name]))], rows
        )
    for name in clinic.LIST_DOMAINS:
        (folder / f"{name}.txt").write_text(
            "\n".join(
                entry
                for list_name, entry in EDGE_CASE_TABLES["filter_lists"]
                if list_name == name
            )
        )
    write_csv_file(
        folder / "PATIENT.csv",
        COLUMNS["graph_patients"],
        EDGE_CASE_TABLES["graph_patients"],
    )
    events = [
        dict(zip(COLUMNS["graph_events"], row))
        for row in EDGE_CASE_TABLES["graph_events"]
    ]
    for name, columns in graph.EVENT_FILES.items():
        rows = [
            [event[column] for column in columns.values()]
            for event in events
            if event["source_file"] == name
        ]
        write_csv_file(folder / f"{name}.csv", columns, rows)
    return write_stays(folder, **EDGE_CASE_TABLES)


def test_invalid_rows_are_quarantined_unchanged(spark, delivery, awkward_dir, tmp_path):
    counts_df = extract_validation.run(spark, delivery, str(tmp_path))
    assert_matches_sql(counts_df, phenotyping_sql.ROW_STATUS_COUNTS, awkward_dir)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/encounter_dx").filter(
        "status NOT LIKE 'missing%'"
    )
    assert_rows_equal(
        quarantined_df,
        [
            ("E-nobody", "250.30", "no_encounter"),
            ("E-missing", "250.00", "no_encounter"),
        ],
    )


def test_export_overwrites_partial_output(spark, delivery, awkward_dir, tmp_path):
    (tmp_path / "labels").mkdir()
    (tmp_path / "labels" / "part-left-over.csv").write_text("diet\t3\n")
    labels = dict(sql_rows(phenotyping_sql.PHENOTYPE_LABELS, awkward_dir))
    expected = [
        (*row, labels[row[0]])
        for row in sql_rows(features_sql.ALL_FEATURES, awkward_dir)
    ]
    assert_rows_equal(phenotype_export.run(spark, delivery, str(tmp_path)), expected)


def test_reported_purity_matches_cluster_table(spark, delivery, awkward_dir, capsys):
    report = cohort_clustering.run(spark, delivery).collect()
    assert [line.split()[-1] for line in capsys.readouterr().out.splitlines()] == [
        f"{row.purity:.5f}" for row in report
    ]
    cells = collect_sorted_rows(clustering.cluster_phenotype_table(spark, awkward_dir))
    for row in report:
        features = sql_rows(
            (
                features_sql.ALL_FEATURES
                if row.feature_set == "all"
                else features_sql.FILTERED_FEATURES
            ),
            awkward_dir,
        )
        assert (row.n_clustered, row.n_features) == (
            len({f[0] for f in features}),
            len({f[1:3] for f in features}),
        )
        assert row.n_labelled == len(
            sql_rows(phenotyping_sql.PHENOTYPE_LABELS, awkward_dir)
        )
        n_majority = sum(
            max(cell[3] for cell in cells if cell[:2] == (row.method, cluster))
            for cluster in range(3)
        )
        assert row.feature_set == "all" or row.purity == n_majority / row.n_clustered


def test_patient_graph_writes_edges_and_returns_summary(
    spark, delivery, awkward_dir, tmp_path
):
    summary_df = patient_graph.run(spark, delivery, str(tmp_path))
    edges_df = spark.read.parquet(f"{tmp_path}/edges")
    assert_rows_equal(
        edges_df.select("src", "dst", "lab_value"),
        [(*row[:2], row[6]) for row in sql_rows(graph_sql.EDGES, awkward_dir)],
    )
    expected = [
        ("patient", 8, 1, 13, -3, 5_000_000_000),
        ("unknown", 1, 0, 2, 6_000_000_000, 6_000_000_000),
    ]
    assert_rows_equal(summary_df.filter("kind IN ('patient', 'unknown')"), expected)


def test_closest_patients_include_stored_cluster_id(
    spark, delivery, awkward_dir, tmp_path
):
    closest_df = patient_similarity.run(spark, delivery, str(tmp_path))
    clusters = dict(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/clusters")))
    sql_by_method = {
        "jaccard": similarity_sql.CLOSEST_BY_OVERLAP,
        "random_walk": graph_sql.CLOSEST_BY_WALK,
    }
    assert set(clusters) == {-3, 2, 4, 5, 9}
    assert_rows_equal(
        closest_df,
        [
            (method, *row, clusters.get(row[1]))
            for method, sql in sql_by_method.items()
            for row in sql_rows(sql, awkward_dir)
        ],
    )


def test_mortality_pipeline_end_to_end(spark, delivery, awkward_dir, tmp_path):
    datasets_dir = f"{tmp_path}/datasets"
    output_dir = tmp_path / "trained"
    assert_matches_sql(
        mortality_etl.run(spark, delivery, datasets_dir),
        mortality_sql.VISIT_SEQUENCES,
        awkward_dir,
    )
    predictions_df = mortality_prediction.run(spark, datasets_dir, str(output_dir))
    network = ReferenceNetwork(output_dir / "model", "visit")
    expected = [
        (row[1], network.probabilities(row[4])[1])
        for row in sql_rows(mortality_sql.VISIT_SEQUENCES, awkward_dir)
        if row[0] == "test"
    ]
    assert network.tensor("dense1.weight").shape == (32, 8)
    assert spark.read.parquet(f"{output_dir}/history").count() == 6
    assert_rows_equal(predictions_df.select("subject_id", "mortality"), expected)
    assert_rows_equal(
        mortality_submission.run(
            spark, datasets_dir, f"{output_dir}/model", str(output_dir)
        ),
        expected,
    )
    headers = {
        tuple(next(csv.reader(part.read_text().splitlines())))
        for part in output_dir.glob("predictions.csv/part-*")
    }
    assert headers == {("SUBJECT_ID", "MORTALITY")}


@pytest.mark.parametrize(
    "rows", [[(1, 0.5), (1, 0.6)], [(1, None)], [(1, float("nan"))], [(None, 0.5)]]
)
def test_predictions_must_match_ids_one_to_one(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="distinct ids"):
        mortality_submission.write_predictions(
            create_literal_df(spark, "subject_id bigint, mortality double", rows),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_held_out_labels_do_not_leak_into_baseline(spark, delivery, tmp_path):
    flipped_labels = [*EDGE_CASE_TABLES["mortality_labels"], (5_000_000_000, 1, "test")]
    relabelled_dir = write_stays(
        tmp_path / "relabelled",
        **{**EDGE_CASE_TABLES, "mortality_labels": flipped_labels},
    )
    original_df, relabelled_df = (
        mortality_baseline.run(spark, folder, f"{tmp_path}/model").drop("label")
        for folder in (delivery, relabelled_dir)
    )
    assert_rows_equal(original_df, collect_sorted_rows(relabelled_df))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/model/metrics").select("split_name", "n_rows"),
        [("train", 2), ("validation", 1)],
    )


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    day = datetime(2020, 1, 1)
    store_dir = f"{tmp_path}/store"
    initial = {
        "admissions": [
            (1, 1, None, "train"),
            (2, 2, day, "train"),
            (3, 3, day, "train"),
        ],
        "diagnoses_icd": [
            (1, "100", "train"),
            (2, "200", "train"),
            (3, "100", "train"),
        ],
    }
    updates = {
        "admissions": [
            (4, 1, day, "train"),
            (5, 1, day, "test"),
            (6, 2, day, "train"),
            (3, 3, None, "train"),
        ],
        "diagnoses_icd": [
            (4, "200", "train"),
            (5, "050", "test"),
            (6, "", "train"),
            (3, "200", "train"),
        ],
    }
    merged_dir = write_tables(
        tmp_path / "merged",
        **{name: initial[name][:2] + updates[name] for name in initial},
    )
    actions = {
        ("train", 1): "updated",
        ("test", 1): "inserted",
        ("train", 2): "unchanged",
        ("train", 3): "updated",
    }
    expected = [
        (*row[:2], *row[3:], actions[row[:2]])
        for row in sql_rows(mortality_sql.VISIT_SEQUENCES, merged_dir)
    ]
    visit_merge.run(spark, write_stays(tmp_path / "first", **initial), store_dir)
    for _ in range(2):
        assert_rows_equal(
            visit_merge.run(
                spark, write_stays(tmp_path / "second", **updates), store_dir
            ),
            expected,
        )


def test_cohorts_are_fitted_in_one_run_and_assigned_in_another(spark, tmp_path):
    rng = np.random.default_rng(0)
    model_dir = f"{tmp_path}/model"
    x_train = rng.normal(size=(30, 4)).round(3)
    x_new = rng.normal(size=(5, 4)).round(3)

    def make_labs(values, timestamp):
        return [
            (f"M{patient}", timestamp, f"test {test}", value)
            for (patient, test), value in np.ndenumerate(values)
        ]

    fit_labs = [
        *make_labs(x_train, "2022-12-31T23:59:59Z"),
        *make_labs(100 * x_new, "2023-01-01T00:00:00Z"),
        *make_labs(x_new, "unknown"),
    ]
    centers = collect_sorted_rows(
        cohort_fit.run(
            spark,
            write_labs(tmp_path / "early", fit_labs),
            model_dir,
            before="2023-01-01",
        )
    )
    new_dir = write_labs(
        tmp_path / "later",
        [*make_labs(x_new, ""), ("M0", "", "novel", 1), ("M5", "", "novel", 1)],
    )
    _, n_unknown, points, _, clusters, _ = zip(
        *collect_sorted_rows(
            cohort_assignment.run(spark, new_dir, model_dir, str(tmp_path))
        )
    )
    _, components = brute_force.principal_components(brute_force.standardize(x_train))
    expected = (
        brute_force.standardize(np.vstack([x_new, np.zeros(4)]), x_train) @ components
    )
    np.testing.assert_allclose(np.abs(points), np.abs(expected), atol=1e-9)
    assert n_unknown == (1, 0, 0, 0, 0, 1)
    assert (
        list(clusters)
        == brute_force.nearest_center(
            np.array(points), np.array([*dict(centers).values()])
        ).tolist()
    )

    cohort_fit.run(
        spark, write_labs(tmp_path / "few", make_labs(x_new[:2], "")), model_dir
    )
    assert_rows_equal(
        cohort_assignment.run(spark, new_dir, model_dir, str(tmp_path)), []
    )


def test_unlabelled_files_are_scored_regardless_of_column_order(
    spark, awkward_dir, tmp_path
):
    segments = [(row[0], *row[2:-1]) for row in make_wave_segments(3)]
    header = ("segment_id", *SAMPLE_COLUMNS)
    invalid_segment = (99, None, "NaN", "-inf", *segments[0][4:])
    write_csv_file(
        tmp_path / "in" / "ward 1%.csv", header, [*segments[:2], invalid_segment]
    )
    write_csv_file(tmp_path / "in" / "ward 2.csv", header[::-1], [segments[2][::-1]])
    model_path = f"{awkward_dir}/network_weights.parquet"
    probs_by_id = {
        segment_id: ReferenceNetwork(model_path, "cnn").probabilities(samples)
        for segment_id, *samples in segments
    }
    expected = [
        ("cnn", segment_id, 0, np.argmax(probs), CLASS_NAMES[np.argmax(probs)], probs)
        for segment_id, probs in probs_by_id.items()
    ]
    predictions_df = signal_scoring.run(
        spark, f"{tmp_path}/in", model_path, str(tmp_path), "CNN"
    )
    assert_rows_equal(
        predictions_df, [*expected, ("cnn", 99, 3, None, None, None)], tolerance=1e-5
    )


def test_mortality_evaluation_matches_reference_metrics(
    spark, medium_dir, tmp_path, as_if_large
):
    mortality_etl.write_datasets(
        stays.StayExtract.from_parquet(spark, medium_dir), str(tmp_path)
    )
    model_path = f"{medium_dir}/network_weights.parquet"
    expected = []
    network = ReferenceNetwork(model_path, "visit")
    sequences = sql_rows(mortality_sql.VISIT_SEQUENCES, medium_dir)
    for split in SPLITS:
        scored = [
            (row[2], network.probabilities(row[4]))
            for row in sequences
            if row[0] == split and row[2] in (0, 1)
        ]
        confusion_counts = np.bincount(
            [2 * label + (probs[1] > 0.5) for label, probs in scored], minlength=4
        )
        auc = brute_force.area_under_curve(
            [round(probs[1], 9) for _, probs in scored], [row[0] for row in scored]
        )
        expected.append(
            (
                split,
                len(scored),
                *confusion_counts,
                *brute_force.loss_and_accuracy(scored),
                auc,
            )
        )
    assert_rows_equal(
        mortality_evaluation.run(spark, str(tmp_path), model_path, str(tmp_path)),
        expected,
    )
    shares_df = (
        spark.read.parquet(f"{tmp_path}/confusion_matrix")
        .groupBy("split_name", "label")
        .sum("share")
    )
    assert_rows_equal(
        shares_df, [(split, label, 1.0) for split in SPLITS for label in (0, 1)]
    )


def test_cli_passes_options_to_job(spark, delivery, tmp_path, capsys):
    main(
        [
            "patient-similarity",
            delivery,
            str(tmp_path),
            "--patient",
            "2",
            "--top",
            "1",
            "--affinities",
            "nearest",
        ]
    )
    printed_rows = [
        line.replace(" ", "").split("|")[1:5]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert ["jaccard", "1", "-3", "1.0"] in printed_rows


def test_cli_creates_and_refreshes_nearest_patients_store(
    spark, delivery, awkward_dir, tmp_path
):
    for _ in range(2):
        main(["nearest-patients", delivery, str(tmp_path), "--min-recall", "0.95"])
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/neighbors"),
            similarity_sql.NEAREST_PATIENTS,
            awkward_dir,
        )


def test_cli_writes_analysis_result(spark, awkward_dir, tmp_path):
    main(["analyze", "diabetes_controls", awkward_dir, str(tmp_path)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/diabetes_controls"), [("control",)]
    )


def test_cli_writes_analysis_artifacts_next_to_result(spark, awkward_dir, tmp_path):
    main(["analyze", "mortality_submission", awkward_dir, str(tmp_path)])
    predictions_df = mortality_submission.read_predictions(
        spark, f"{tmp_path}/mortality_submission_files"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/mortality_submission"),
        collect_sorted_rows(predictions_df),
    )
