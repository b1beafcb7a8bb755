"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import decimal
import math
import os
import tracemalloc

import duckdb
import pandas as pd
import pytest

TABLES = [
    "invoice_lines",
    "invoice_text",
    "rfm_snapshot",
    "model_runs",
    "seed_agreement",
    "segment_points",
    "segment_labels",
]


def data_root() -> str:
    """The folder of test tables; a test that needs it is skipped where none is named."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
        return tuple(v) if isinstance(v, list) else _norm(v)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float)
                 else (False, "num", round(v, 6)) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "year") and hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-6, cols=None):
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    cols = cols or list(got.columns)
    assert list(want.columns)[: len(cols)] == cols or set(cols) <= set(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    )
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs:\n spark {a}\n duckdb {b}"


def largest_memory(step, *given) -> int:
    """Most bytes that Python and NumPy held at once while ``step`` ran."""
    step(*given)
    tracemalloc.start()
    step(*given)
    largest = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return largest
