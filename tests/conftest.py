"""Fixtures for the shared Spark session and the datasets used in end-to-end job tests."""

from __future__ import annotations

import os

import pytest

from furrow.session import create_session
from furrow.workspace import scratch_scope
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The suite's many short jobs run faster without the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(
        get_test_data_dir("sf0.001"), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(
        get_test_data_dir("sf0.001"), tmp_path_factory.mktemp("empty")
    )


def pytest_generate_tests(metafunc):
    """Parametrize the ``tables`` fixture from the comma-separated ``FURROW_TEST_TABLES``.

    Each entry is an absolute directory path or a dataset name: 'sample', 'awkward' or 'empty'.
    """
    if "tables" in metafunc.fixturenames:
        datasets = os.environ.get("FURROW_TEST_TABLES", "sample,awkward").split(",")
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture
def tables(request) -> str:
    """Return the directory of the dataset selected by the current test parameter."""
    if os.path.isabs(request.param):
        return request.param
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
