"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from parcelwise.session import build_session, overriding
from tests.awkward import write_edge_case_sources
from tests.helpers import JobResultCache

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The suite runs hundreds of short queries, which finish faster without the JVM's optimizing (C2) compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_sources(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_runs(spark, source_dir) -> JobResultCache:
    return JobResultCache(spark, source_dir)


@pytest.fixture(scope="session")
def result_of(sample_runs):
    """Return a cached function that gives a job's result on the sample tables as a pandas DataFrame."""
    return cache(lambda job_name: sample_runs.result(job_name).to_pandas())


@pytest.fixture(scope="module")
def selected_jobs(request) -> list[str]:
    """Return the job names that the module's selected tests are parametrized with."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return [
        test.callspec.params["job_name"]
        for test in tests
        if "job_name" in test.callspec.params
    ]


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
