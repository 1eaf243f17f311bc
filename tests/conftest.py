"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from matchcast.ml import passes
from matchcast.runtime import build_session
from tests import awkward_rows
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs are distributed like a large table."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def forbid_training(monkeypatch):
    """Return a function that makes any subsequent model fit fail."""
    return lambda: monkeypatch.delattr(passes, "run")


@pytest.fixture
def count_jobs(spark):
    """Return a helper that runs a function and returns its Spark job count and result."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def run_and_count_jobs(func):
        jobs_before = scheduler.numTotalJobs()
        result = func()
        return scheduler.numTotalJobs() - jobs_before, result

    return run_and_count_jobs


@pytest.fixture(scope="session")
def small_dir() -> Path:
    """Sample dataset with three leagues and about 250 tournament games."""
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> Path:
    """Sample dataset with a dozen leagues and about 2,400 tournament games, enough for model evaluation."""
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> Path:
    """The small dataset with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_rows.TABLES, base=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Dataset in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def _sample_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)
