"""Shared fixtures: one local Spark session, data folders and a DuckDB comparison helper."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from custflow.session import local_session

PROJECT_TABLES = ["invoice_lines", "feature_snapshot", "clv_snapshot", "churn_snapshot", "value_params", "churn_weights"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="custflow-tests-")
    session = local_session(cores=8, shuffle_partitions=8, app="custflow-tests",
                            warehouse_dir=os.path.join(scratch, "warehouse"))
    session.sparkContext.setLogLevel("ERROR")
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


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of_spark(df, digits=10):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, digits=10):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(df, con, sql, digits=7, ordered=False, rel=1e-9):
    """The frame's rows equal the SQL result as a bag; floats agree to ``rel`` relative."""
    expected_cols = [c.lower() for c in con.sql(sql).columns]
    assert [c.lower() for c in df.columns] == expected_cols
    if ordered:
        got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
        want = [tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()]
    else:
        got = rows_of_spark(df, digits)
        want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
