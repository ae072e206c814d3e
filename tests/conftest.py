from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_data import write_edge_case_tables
from tests.support import JobRunner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    # Retry failed tasks once to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing so that small tables span several partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def runs(request, spark, rough_dir, tmp_path_factory):
    """Provide a runner that runs each job once for all tests, on the smallest dataset plus edge-case rows.

    Jobs named by the selected tests' ``job`` parameter start immediately, in a session isolated from config overrides.
    """
    with JobRunner(
        spark.newSession(), rough_dir, tmp_path_factory.mktemp("outputs")
    ) as runner:
        for item in request.session.items:
            if {"runs", "job"} <= set(item.fixturenames):
                runner.start(item.callspec.params["job"])
        yield runner
        runner.shutdown(cancel_futures=True)
