"""Shared fixtures: one local Spark session, the test tables and a DuckDB checker."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from skyweave.sources.tables import TABLES


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyweave-test-"))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


@pytest.fixture(scope="session")
def sf001(data_dir):
    return table_dir(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return table_dir(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return table_dir(data_dir, "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(6)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(a: pd.DataFrame, b: pd.DataFrame, tol: float = 1e-6) -> None:
    """Equal as bags of rows: same columns, floats within a relative tolerance."""
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b), (len(a), len(b))
    na, nb = _norm(a), _norm(b)
    for c in a.columns:
        x, y = na[c], nb[c]
        both_null = x.isna() & y.isna()
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            diff = ((x.astype(float) - y.astype(float)).abs() > tol * (1 + y.astype(float).abs())) & ~both_null
        else:
            diff = ~((x.astype(object) == y.astype(object)) | both_null)
        assert not diff.any(), (c, na[diff].head(3).to_dict("records"), nb[diff].head(3).to_dict("records"))


@pytest.fixture(scope="session")
def check_sql():
    """``check(sdf, sql, root)``: the Spark result equals DuckDB's on ``root``."""
    cons: dict[str, duckdb.DuckDBPyConnection] = {}

    def check(sdf, sql: str, root: str) -> pd.DataFrame:
        con = cons.setdefault(root, duck(root))
        got = sdf.toPandas()
        want = con.execute(sql).df()
        assert_same_rows(got, want)
        return got

    return check
