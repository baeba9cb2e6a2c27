"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starling.session import configure


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_root(name: str = "sf0.001") -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="starling-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starling-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    """The smallest table set."""
    return tables_root("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """A small table set with nulls, repeated rows and repeated keys."""
    return tables_root("odd")
