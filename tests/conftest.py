import math
import os
import tempfile

import duckdb
import pytest

from flightdeck.session import build_session

TABLES = ("ontime_monthly", "ontime_legacy", "airport_lookup", "model_scores", "train_log")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        master="local[4]",
        app_name="flightdeck-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False):
    """The Spark result equals the DuckDB reference query, column by column,
    with doubles compared to 6 decimals."""
    got_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, want = duck(data_dir, sql)
    want_rows = [tuple(_norm(v) for v in r) for r in want]
    assert list(df.columns) == cols, (df.columns, cols)
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        want_rows = sorted(want_rows, key=_key)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        assert g == w, (g, w)
