"""Shared fixtures: one local Spark session and the folder of feed tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from rivulet.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("rivulet-tests", master="local[4]", spark_sql_shuffle_partitions="4",
                            spark_ui_showConsoleProgress="false")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd-rows copy of the tables")
    return str(folder)


@pytest.fixture
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL stating an expected result over the tables of ``sf_dir``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in Path(sf_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()
