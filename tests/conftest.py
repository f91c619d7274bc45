"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUTS = ["notifications", "notification_lines", "coordinates", "population", "states",
          "districts", "city_rings"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def mid_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="notilake-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("notilake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw inputs of ``root`` as views."""
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def rows_of(df, order=None):
    """Collected rows as sorted tuples, floats rounded, for comparisons."""
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        return v
    out = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(con, sql):
    out = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in con.execute(sql).fetchall()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
