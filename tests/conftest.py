"""Shared fixtures: one local Spark session, the data folders and a DuckDB helper."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tessera.session import build_session

TABLES = ("links", "edge_lines", "adjacency_lines", "matrix_cells", "points", "centroid_sets")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[*]", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df) -> list[tuple]:
    """Collected rows as plain tuples, sorted with NULLs first."""
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, str(type(v)), v if v is not None else 0) for v in r))


def sql_rows(con, sql: str) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
    return sorted(rows, key=lambda r: tuple((v is not None, str(type(v)), v if v is not None else 0) for v in r))


def lines_frame(spark, lines: list[str], path: str = "/in/part-0.txt"):
    """A line table built from literal lines of one file."""
    return spark.createDataFrame([(path, i + 1, s) for i, s in enumerate(lines)],
                                 "path string, line_no bigint, line string")
