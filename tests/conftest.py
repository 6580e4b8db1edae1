"""Shared fixtures: one local session for the whole run and DuckDB views over the input tables.

The folder holding the ``sf0.001`` / ``sf0.01`` / ``sf0.1`` and ``odd`` table folders is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from riverbed.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app_name="riverbed-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        base = tempfile.mkdtemp(prefix="riverbed-tests-")
        s.conf.set("spark.checkpoint.dir", base)
        s.sparkContext.setCheckpointDir(base)
    yield s


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's shared folder for one test."""
    from riverbed.session import work_path
    return work_path(spark, "test")


_duck: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of data folder ``name`` as a view."""
    if name not in _duck:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for p in glob.glob(os.path.join(data_dir(name), "*.parquet")):
            con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
        _duck[name] = con
    return _duck[name]
