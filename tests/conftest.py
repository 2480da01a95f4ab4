"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from pricelink.session import build_session
from pricelink.sources.tables import TABLES, table_path


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale of the tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, extra={"spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    yield con
    con.close()
