"""Shared fixtures: one local Spark session, the test table folders and a
DuckDB connection with the tables as views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

TABLES = ("landing_objects", "order_rows", "upload_events")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.retainedJobs", "50")
        .config("spark.ui.retainedStages", "50")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}/derby")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(
        "CREATE VIEW upload_events_ordered AS SELECT * FROM "
        f"read_parquet('{folder}/upload_events.parquet', file_row_number = true)"
    )
    return con


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((1, repr(v)))
    return out


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, columns=None):
    """Compare two row collections as multisets, floats within 1e-9."""
    left = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y), f"column counts differ at row {i}"
        bad = [j for j, (a, b) in enumerate(zip(x, y)) if not _same(a, b)]
        assert not bad, f"row {i} differs in {[columns[j] if columns else j for j in bad]}: {x} != {y}"
