"""Shared fixtures: one local Spark session, DuckDB over the same Parquet files,
and an order-insensitive comparison of result sets."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "regions", "countries", "locations", "departments", "jobs", "employees",
    "employee_changes", "order_lines", "landing_lines",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabulae-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabulae-test-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _split(row: tuple) -> tuple[tuple, tuple]:
    """(exact part, float part) of a row; floats are compared with a tolerance."""
    exact, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            exact.append("<float>" if not math.isnan(v) else "NaN")
            floats.append(v if not math.isnan(v) else 0.0)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Same multiset of rows; floats equal within a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    groups: dict = {}
    for r in actual:
        k, f = _split(r)
        groups.setdefault(k, [[], []])[0].append(f)
    for r in expected:
        k, f = _split(r)
        groups.setdefault(k, [[], []])[1].append(f)
    for key, (got, want) in groups.items():
        assert len(got) == len(want), f"row {key}: {len(got)} found, {len(want)} expected"
        for a, b in zip(sorted(got), sorted(want)):
            for x, y in zip(a, b):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"row {key}: {a} != {b}"
