"""Shared fixtures: one local Spark session, the table folders, and a DuckDB helper.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the ``TEST_DATA_DIR``
environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["mortality_stats", "mortality_feed", "movie_titles", "vehicle_ratings", "vehicle_entries"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("tablewise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(rows) -> list[tuple]:
    """Rows as sorted tuples, doubles to 9 significant digits, for multiset comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_as_sql(df, con, sql: str) -> None:
    got = rows_of(df.collect())
    expected = rows_of(con.sql(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
