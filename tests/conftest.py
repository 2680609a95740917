"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import duck_views


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="claimflow-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("claimflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck_views(small_dir)


@pytest.fixture(scope="session")
def duck_mid(mid_dir):
    return duck_views(mid_dir)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="claimflow-scratch-")
