"""Shared Spark session and logbook fixtures."""

import os
from pathlib import Path

import pytest

from airledger.session import build_session
from tests.logbooks import (
    edge_case_logbook,
    large_logbook,
    example_logbook,
    write_logbook,
)
from tests.support import LARGE_TABLE_SETTINGS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Allow sessions in different tests to share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans on small inputs: disable broadcasts and split skewed keys."""
    with configured(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a charter operator's logbook of about 13,000 legs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small logbook in which most rows are edge cases."""
    return write_logbook(tmp_path_factory.mktemp("awkward"), edge_case_logbook(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a logbook in which every table is empty."""
    return write_logbook(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def worked(tmp_path) -> str:
    """Write six example legs and empty stored tables to a folder the test may add files to."""
    return write_logbook(tmp_path / "source", example_logbook())


@pytest.fixture
def backlog(spark, tmp_path):
    """Write a logbook whose lookup tables can be broadcast, but not its loaded or new sheet keys."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield write_logbook(tmp_path / "source", large_logbook())
