"""Shared fixtures: one local SparkSession and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable; tests that need the tables are skipped when it is not set.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from docshift.session import build_session

    session = build_session("local[8]", app_name="docshift-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docshift-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def canonical(value):
    """A comparable form of a result value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, float):
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2 ** 53 else ("int", value)
    if isinstance(value, (bytes, bytearray)):
        return ("bytes", bytes(value).hex())
    if hasattr(value, "asDict"):
        return tuple(sorted((k, canonical(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(canonical(v) for v in value))
    return value


def canonical_rows(rows, columns):
    out = [tuple(canonical(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)


@pytest.fixture(scope="session")
def duck():
    """A DuckDB connection factory with every table of a folder registered as a view."""
    import duckdb

    def connect(folder: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                view = name[:-len(".parquet")]
                con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/{name}')")
        return con

    return connect
