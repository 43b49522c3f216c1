"""Shared fixtures: one local Spark session, DuckDB views, result comparison.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from fieldwork.session import build_session

TABLES = ["jobs", "time_segments", "job_revisions", "equipment_types"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="fieldwork-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[*]",
        app_name="fieldwork-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.driver.memory": "8g",
            "fieldwork.tableDir": os.path.join(scratch, "tables"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their checkpoint folder; a cluster names its own.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_for(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(data_dir("odd"))


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (AttributeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(left, right, rel_tol=1e-9, abs_tol=1e-9):
    """Compare two lists of tuples as multisets, floats within tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"

    def sort_key(row):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)

    ls = sorted(left, key=sort_key)
    rs = sorted(right, key=sort_key)
    for a, b in zip(ls, rs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and math.isnan(x):
                x = None
            if isinstance(y, float) and math.isnan(y):
                y = None
            if x is None or y is None:
                assert x is None and y is None, f"{a} != {b}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"


def compare_with_sql(spark_df, con, sql, rel_tol=1e-9, abs_tol=1e-9):
    columns = spark_df.columns
    assert_same_rows(rows_of_spark(spark_df, columns), rows_of_duck(con, sql, columns), rel_tol, abs_tol)
