"""Tests that streaming results match batch results despite out-of-order data, restarts and replayed micro-batches."""

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.tables import EDGE_CASE_TABLES, write_csv_file, write_parquet
from wardlab.operators.kmeans import StreamingCenters
from wardlab.plans.parallel import create_literal_df
from wardlab.queries import features_sql, graph_sql, phenotyping_sql, signals
from wardlab.sources.tables import COLUMNS
from wardlab.streaming import cluster_centers, follow
from wardlab.streaming.runner import STATE_SETTINGS, FileStreamSource, StreamRunner


def delete_last_commits(output_dir):
    """Delete each query's latest commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in output_dir.glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def run_stream_with_restart(spark, base_dir, stream_name, start_offsets, **options):
    """Stream every other row of each table from its start offset, simulate a crash, then restart with the rest."""
    for run_index in (0, 1):
        for table, start in start_offsets.items():
            write_parquet(
                base_dir / "inbox" / table / f"{run_index}.parquet",
                table,
                EDGE_CASE_TABLES[table][(start + run_index) % 2 :: 2],
            )
        delete_last_commits(base_dir / "output")
        result_df = follow.run(
            spark, stream_name, f"{base_dir}/inbox", f"{base_dir}/output", **options
        )
    return result_df


def test_lab_means(spark, awkward_dir, tmp_path):
    means_df = run_stream_with_restart(
        spark, tmp_path, "lab-means", {"lab_results": 0}, state_partitions=3
    )
    assert_matches_sql(means_df.drop("n_results"), features_sql.LAB_MEANS, awkward_dir)
    assert_rows_equal(
        means_df.filter("n_results > 1").select("patient_id", "n_results"),
        [("high a1c", 2), ("numbers", 9)],
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert len(list(tmp_path.glob("output/progress/lab_means/state/0/[0-9]*"))) == 3


def test_csv_source_reads_one_file_per_micro_batch(spark, awkward_dir, tmp_path):
    for half in (0, 1):
        lines = [
            *EDGE_CASE_TABLES["lab_results"][half::2],
            ("made up", "", "too", "5", "long"),
        ]
        write_csv_file(
            tmp_path / "lab_results" / f"{half}.csv", COLUMNS["lab_results"], lines
        )
    means_df = follow.run(
        spark,
        "lab-means",
        str(tmp_path),
        f"{tmp_path}/output",
        file_format="csv",
        max_files=1,
    )
    assert_matches_sql(means_df.drop("n_results"), features_sql.LAB_MEANS, awkward_dir)
    assert len(list(tmp_path.glob("output/lab_means/changes/*"))) == 2


@pytest.mark.parametrize("start", [0, 1])
def test_latest_events(spark, awkward_dir, tmp_path, start):
    assert_matches_sql(
        run_stream_with_restart(
            spark, tmp_path, "graph-links", {"graph_events": start}
        ),
        graph_sql.LATEST_EVENTS,
        awkward_dir,
    )


def test_phenotype_labels_with_diagnoses_before_and_after_their_encounters(
    spark, awkward_dir, tmp_path
):
    start_offsets = {
        "encounters": 0,
        "encounter_dx": 1,
        "med_orders": 0,
        "lab_results": 1,
    }
    assert_matches_sql(
        run_stream_with_restart(spark, tmp_path, "phenotype-labels", start_offsets),
        phenotyping_sql.PHENOTYPE_LABELS,
        awkward_dir,
    )


def test_duplicate_encounters_do_not_fan_out_join(spark, tmp_path):
    encounters = [
        ("E1", f"M{i % 2}", f"2020-01-{1 + i % 28:02}T00:00:00Z") for i in range(200)
    ]
    tables = {
        "encounters": encounters,
        "encounter_dx": [("E1", "250.00")] * 50,
        "med_orders": [],
        "lab_results": [],
    }
    for table, rows in tables.items():
        write_parquet(tmp_path / table / "0.parquet", table, rows)
    labels_df = follow.run(
        spark,
        "phenotype-labels",
        str(tmp_path),
        f"{tmp_path}/output",
        state_partitions=2,
        salts=7,
    )
    assert_rows_equal(labels_df, [("M0", 1), ("M1", 1)])
    assert spark.read.parquet(f"{tmp_path}/output/diagnosis_evidence").count() == 2


def test_every_segment_is_scored_exactly_once(spark, awkward_dir, tmp_path):
    model_path = f"{awkward_dir}/network_weights.parquet"
    totals_df = run_stream_with_restart(
        spark, tmp_path, "signal-evaluation", {"eeg_segments": 0}, model_path=model_path
    )
    scores_df = signals.mlp_signal_scores(spark, awkward_dir)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/predictions").select(scores_df.columns),
        collect_sorted_rows(scores_df),
    )
    evaluation_df = (
        signals.network_evaluation(spark, awkward_dir)
        .filter("network = 'mlp'")
        .drop("network")
    )
    assert_rows_equal(
        totals_df.drop("n_scored", "n_seizures"), collect_sorted_rows(evaluation_df)
    )
    assert_rows_equal(
        totals_df.groupBy().sum("n_scored", "n_seizures"),
        [(scores_df.count(), scores_df.filter("predicted = 0").count())],
    )


def test_cluster_centers_are_updated_once_per_micro_batch(spark, tmp_path):
    initial_state = StreamingCenters.random(dimension=2)
    centers = initial_state.centers
    weights = initial_state.weights
    for points in np.random.default_rng(0).normal(size=(3, 20, 2)):
        points_df = create_literal_df(
            spark,
            cluster_centers.POINTS_SCHEMA,
            (("patient", point) for point in points.tolist()),
        )
        points_df.write.mode("append").parquet(f"{tmp_path}/points")
        delete_last_commits(tmp_path)
        cluster_centers.start(
            spark,
            FileStreamSource(str(tmp_path)),
            StreamRunner(str(tmp_path)),
            initial_state,
        )
        centers, weights = brute_force.streaming_kmeans_update(centers, weights, points)
    assert_rows_equal(
        cluster_centers.table(spark, str(tmp_path)).read(),
        zip(range(3), centers.tolist(), weights),
    )
