"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from marketlens.session import build_session

TABLES = ["offers", "titles", "title_vectors", "title_pairs", "telemetry", "risk_scores", "cohort_domains"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", shuffle_partitions=8)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """sf0.01, and the small copy with nulls, repeated rows and repeated keys when it is present."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                        rel: float = 1e-7, ignore: tuple[str, ...] = ()) -> None:
    """Rows of two frames are equal after sorting by ``key`` (or all columns), floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = [c for c in actual.columns if c not in ignore]
    actual, expected = actual[cols], expected[cols]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    sort_cols = key or cols

    def ordered(pdf):
        rows = _rows(pdf)
        idx = [cols.index(c) for c in sort_cols]
        return sorted(rows, key=lambda r: tuple((r[i] is None, str(r[i]) if not isinstance(r[i], (int, float)) or isinstance(r[i], bool) else r[i]) for i in idx))

    a_rows, e_rows = ordered(actual), ordered(expected)
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel), f"column {c}: {x!r} != {y!r}\nactual row {ra}\nexpected row {re_}"


def spark_vs_sql(df, con, sql: str, key: list[str] | None = None, rel: float = 1e-7,
                 ignore: tuple[str, ...] = ()) -> None:
    actual = df.toPandas()
    expected = con.execute(sql).df()
    assert_frames_match(actual, expected, key, rel, ignore)
