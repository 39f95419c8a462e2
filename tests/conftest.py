import math
import os
import tempfile
from datetime import datetime

import duckdb
import pytest

from sensorflow.session import build_session

TABLES = ("sensors", "measurements", "messages", "requests")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "sensorflow-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorflow-tests-"))
    yield session


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        return ("t", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def normalise(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str):
    return duck(tables_dir).execute(sql).fetchall()


def assert_same_rows(got, want):
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    if g != w:
        diff = [(a, b) for a, b in zip(g, w) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
