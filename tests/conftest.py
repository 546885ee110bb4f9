"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir

import pytest

from tastegrid.operators.partitioning import BROADCAST_SETTING
from tastegrid.session import build_session
from tastegrid.sources.tables import SCHEMAS
from tests.helpers import settings
from tests.tables import add_file, make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Start outside the repository so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data directories by name: two supplied scale factors, small multi-file edge cases, and empty tables."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, rows in make_edge_case_tables().items():
        add_file(edge_case_dir, name, rows[1::2])
        add_file(edge_case_dir, name, rows[::2][::-1])
    for name in SCHEMAS:
        add_file(empty_dir, name, [])
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return {
        "sample": f"{data_root}/sf0.001",
        "larger": f"{data_root}/sf0.01",
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def scattered(spark):
    """Simulate large inputs by keeping small data in many partitions and tiny Arrow batches."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request, spark):
    """Run a test twice: with default settings, and with broadcasting disabled."""
    with settings(
        spark, {BROADCAST_SETTING: "0"} if request.param == "shuffled" else {}
    ):
        yield
