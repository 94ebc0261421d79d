"""Shared fixtures: one local Spark session, data folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from traitlens.session import build_session

PROJECT_TABLES = [
    "transcript_lines",
    "load_batches",
    "vlog_gender",
    "impression_scores",
    "av_features",
    "stop_words",
    "emotion_lexicon",
    "polarity_lexicon",
    "score_lexicon",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="traitlens-tests",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g"},
    )
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="traitlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the project tables of ``source_dir`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return out


def _is_null(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9):
    """Rows equal as sets by ``key``; floats within relative/absolute ``tol``, NaN equals null."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _normalise(actual).sort_values(key).reset_index(drop=True)
    e = _normalise(expected).sort_values(key).reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            xn, yn = _is_null(x), _is_null(y)
            if xn or yn:
                assert xn and yn, f"{c} row {i}: {x!r} vs {y!r} ({a.loc[i, key].tolist()})"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol), (
                    f"{c} row {i}: {x!r} vs {y!r} ({a.loc[i, key].tolist()})"
                )
            else:
                assert x == y, f"{c} row {i}: {x!r} vs {y!r} ({a.loc[i, key].tolist()})"


def to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
