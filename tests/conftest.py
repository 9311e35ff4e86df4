"""Shared fixtures: one local Spark session and helpers that compare results with DuckDB."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = ("access_log", "ratings", "movies")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the Parquet tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        # A DATE read through pandas arrives as midnight; compare dates and midnights alike.
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    """Rows of ``pdf`` as comparable tuples, sorted, with floats rounded and NULLs unified."""
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NA or v is pd.NaT:
                v = None
            elif isinstance(v, float) and math.isnan(v):
                v = None
            elif isinstance(v, float) and v == int(v) and abs(v) < 2**53:
                v = float(v)
            row.append(_norm(v, digits))
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df: DataFrame, digits: int = 6) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(_numeric(pdf), list(pdf.columns), digits)


def _numeric(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        if pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype(object)
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].astype(object)
    return out


def assert_same_rows(df: DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    """Assert ``df`` holds the same multiset of rows as ``expected`` (column names must match)."""
    cols, got = spark_rows(df, digits)
    assert cols == list(expected.columns), f"columns {cols} != {list(expected.columns)}"
    exp_pdf = _numeric(expected)
    want = rows_of(exp_pdf, cols, digits)
    got = [tuple(_intlike(x) for x in r) for r in got]
    want = [tuple(_intlike(x) for x in r) for r in want]
    got.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    want.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"


def _intlike(x):
    if isinstance(x, float) and x == int(x) and abs(x) < 2**53:
        return int(x)
    if isinstance(x, bool):
        return int(x)
    return x
