"""Shared fixtures for the Spark session and the test datasets."""

import os
import time
from pathlib import Path

import pytest

from ordermason.session import get_spark_session
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to this process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Disable compression so that shuffle bytes are a proxy for the number of rows shuffled.
            "spark.shuffle.compress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the typical, edge-case and empty datasets."""
    return {
        "typical": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "lake"), prefix=f"{tmp_path.name.lower()}_")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to this test's input tables and returns the inputs."""
    return lambda **tables: Inputs(spark, write_tables(tmp_path / "inputs", **tables))


@pytest.fixture
def ask(spark, deliver):
    """Return a helper that appends rows to this test's input tables and runs a query on them."""
    return lambda query, **tables: query(spark, deliver(**tables).folder)
