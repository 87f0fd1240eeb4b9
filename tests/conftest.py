"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from weblens.session import build_session
from weblens.sources.tables import RAW_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="weblens-warehouse-")
    session = build_session("local[4]", "weblens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": warehouse,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return table_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with every raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_views(sf001)


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
