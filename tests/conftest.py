import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["watchlist", "bars", "corp_actions", "series_obs", "upload_lines", "load_requests", "forecast_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test data folder {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _as_tuple(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    return tuple(None if (x is None or (isinstance(x, float) and np.isnan(x))) else x for x in list(v))


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        first = next((v for v in s if v is not None and not (isinstance(v, float) and np.isnan(v))), None)
        if isinstance(first, (list, tuple, np.ndarray)):
            out[c] = s.map(_as_tuple)
            continue
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], pd.Timestamp):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def to_pandas(spark_df) -> pd.DataFrame:
    return spark_df.toPandas()


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rtol=1e-9, atol=1e-9):
    """Same rows (as multisets, ordered by ``key`` then all columns) and close values."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    order = list(key) + [c for c in a.columns if c not in key]
    a = a.sort_values(order, na_position="last", kind="stable").reset_index(drop=True)
    e = e.sort_values(order, na_position="last", kind="stable").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) \
                and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
            same = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.nonzero(~same)[0]
            assert not len(bad), f"column {c}: {len(bad)} rows differ, first {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q and not (p is None and q is None)]
            if bad and pd.api.types.is_bool_dtype(x) or bad and isinstance(next((v for v in xs if v is not None), None), (bool, np.bool_)):
                bad = [i for i in bad if bool(xs[i]) != bool(ys[i])]
            assert not bad, f"column {c}: {len(bad)} rows differ, first {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
