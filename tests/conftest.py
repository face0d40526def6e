"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "apps",
    "banks",
    "lemmas",
    "store_payloads",
    "raw_reviews",
    "themed_reviews",
    "review_facts",
    "review_updates",
)


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="revlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("revlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root_small() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def root_mid() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def root_odd() -> str:
    odd = os.path.join(os.path.dirname(data_dir()), "odd")
    if not os.path.isdir(odd):
        odd = f"{data_dir()}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the test data")
    return odd


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
