"""Shared fixtures: one local Spark session, the test tables, DuckDB views.

The folder holding the sf0.001, sf0.01, sf0.1 and odd tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Python workers import the library for its Arrow UDFs.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO_ROOT, os.environ.get("PYTHONPATH")) if p)


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="touchpoint-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("touchpoint-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        # A non-UTC zone: no wall-clock timestamp or day may move with it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
