"""Shared fixtures: a local Spark session, the test-data folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("vendas_brutas", "vendas_loja_mes", "clima_praia", "clima_consulta")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]").appName("vitrine-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(root: str, name: str) -> str:
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test data folder {name}")
    return path


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
        # A date read back as a timestamp is midnight; compare both as the date.
        return value.date().isoformat() if value.time() == dt.time() else value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0):
        return tuple(_normal(v) for v in list(value))
    if hasattr(value, "item"):
        return _normal(value.item())
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, floats compared with a tolerance."""
    assert list(got.columns) == list(expected.columns)
    a = sorted(rows_of(got), key=lambda r: tuple((x is None, str(x)) for x in r))
    b = sorted(rows_of(expected), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for left, right in zip(a, b, strict=True):
        differ = [(col, x, y) for col, x, y in zip(got.columns, left, right, strict=True)
                  if not _close(x, y, rel, abs_)]
        assert not differ, differ
