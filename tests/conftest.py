"""Shared fixtures. `TEST_DATA_DIR` points to the directory of tables generated at several scale factors."""

import os

import pytest

from tests.tables import EDGE_CASE_TABLES, write_tables
from wardlab.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wardlab tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-input code paths on small data by disabling partition coalescing and broadcast joins."""
    monkeypatch.setattr("wardlab.plans.storage.MAX_LOOKUP_BYTES", -1)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def with_cores(configure, monkeypatch):
    """Simulate a cluster with a given core count, adjusting shuffle partitions and Arrow batch size to match."""

    def set_cores(n_cores):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", n_cores)
        batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
        configure(
            {
                "spark.sql.shuffle.partitions": str(n_cores),
                batch_size_key: str(1000 // n_cores),
            }
        )

    return set_cores


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        network_weights=EDGE_CASE_TABLES["network_weights"],
    )
