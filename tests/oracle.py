"""Compare a Spark job with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["tag_samples", "tag_payloads", "tank_catalog", "tank_config", "tank_factors", "tag_sites"]


def data_dir() -> str:
    """The folder holding the table sets."""
    return os.environ["TEST_DATA_DIR"]


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.sql(sql).df()


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").map(lambda v: None if pd.isna(v) else v.to_pydatetime())
        elif series.dtype == object and series.map(lambda v: hasattr(v, "year") and hasattr(v, "hour")).any():
            out[col] = series.map(lambda v: None if v is None or pd.isna(v) else pd.Timestamp(v).to_pydatetime())
        elif series.dtype == object and series.map(lambda v: hasattr(v, "year")).any():
            out[col] = series.map(lambda v: None if v is None or v is pd.NaT else pd.Timestamp(v).to_pydatetime())
    return out


def compare(spark_df, root: str, sql: str, keys: list[str], rel: float = 1e-7) -> tuple[int, list[str]]:
    """Return (row count, list of differences); empty list means equal."""
    got = _normalise(spark_frame(spark_df))
    want = _normalise(duck_frame(root, sql))
    problems: list[str] = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        want = want[[c for c in got.columns if c in want.columns]]
        got = got[list(want.columns)]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs duckdb {len(want)}")
    def keyed(frame):
        if frame.empty:
            return frame.assign(_k=pd.Series(dtype=str)).set_index("_k")
        k = frame[keys].astype(str).agg("|".join, axis=1)
        return frame.assign(_k=k).set_index("_k")
    g, w = keyed(got), keyed(want)
    if g.index.duplicated().any():
        problems.append(f"spark has duplicate keys: {g.index[g.index.duplicated()][:3].tolist()}")
    if w.index.duplicated().any():
        problems.append(f"duckdb has duplicate keys: {w.index[w.index.duplicated()][:3].tolist()}")
    g = g[~g.index.duplicated()]
    w = w[~w.index.duplicated()]
    only_g = g.index.difference(w.index)
    only_w = w.index.difference(g.index)
    if len(only_g):
        problems.append(f"{len(only_g)} keys only in spark, e.g. {only_g[:3].tolist()}")
    if len(only_w):
        problems.append(f"{len(only_w)} keys only in duckdb, e.g. {only_w[:3].tolist()}")
    common = g.index.intersection(w.index)
    for col in got.columns:
        a, b = g.loc[common, col], w.loc[common, col]
        if pd.api.types.is_numeric_dtype(a) or pd.api.types.is_numeric_dtype(b):
            fa = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            fb = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            both_nan = np.isnan(fa) & np.isnan(fb)
            close = np.isclose(fa, fb, rtol=rel, atol=1e-9) | both_nan
            bad = ~close
        else:
            na = a.isna().to_numpy() & b.isna().to_numpy()
            bad = ~(na | (a.astype(str).to_numpy() == b.astype(str).to_numpy()))
        if bad.any():
            idx = np.flatnonzero(bad)[:3]
            samples = [(common[i], a.iloc[i], b.iloc[i]) for i in idx]
            problems.append(f"column {col}: {int(bad.sum())} differ, e.g. {samples}")
    return len(got), problems
