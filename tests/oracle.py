"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("genotype_calls", "array_runs", "sample_sheet", "manifest_lines")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v))
                 for v in row)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"oracle lacks {missing}"
    g = sorted(rows_of(got, cols), key=_key)
    w = sorted(rows_of(want, cols), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {a} / {b}"
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, f"{c}: {x} vs {y}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                        f"{c}: {x} vs {y} in {a} / {b}"
            else:
                assert x == y or (_norm(x) == _norm(y)), f"{c}: {x!r} vs {y!r} in {a} / {b}"
