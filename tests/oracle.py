"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["positions", "timesteps", "road_nodes", "road_edges", "planned_routes", "planned_vehicles",
          "count_records", "count_stations", "rate_groups", "weekday_profile", "bus_lines", "bus_stops"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, np.generic):
        return v.item()
    return v


def _prepare(frame: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(frame)))
    for c in cols:
        s = frame[c].reset_index(drop=True)
        if pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
        else:
            values = [_plain(v) for v in s]
            if all(v is None or isinstance(v, (int, float, bool)) for v in values):
                out[c] = pd.Series([np.nan if v is None else float(v) for v in values], dtype="float64")
            else:
                out[c] = pd.Series([None if v is None else str(v) for v in values], dtype="object")
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, cols: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    g, w = _prepare(got, cols), _prepare(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    keys = []
    for c in cols:
        if g[c].dtype == "float64":
            for f in (g, w):
                f[f"_k_{c}"] = f[c].round(6).fillna(-1e300)
        else:
            for f in (g, w):
                f[f"_k_{c}"] = f[c].fillna("\x00")
        keys.append(f"_k_{c}")
    g = g.sort_values(keys, kind="mergesort").reset_index(drop=True)
    w = w.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in cols:
        if g[c].dtype == "float64":
            ok = np.isclose(g[c].to_numpy(), w[c].to_numpy(), rtol=rel, atol=abs_tol, equal_nan=True)
        else:
            ok = (g[c].fillna("\x00") == w[c].fillna("\x00")).to_numpy()
        if not ok.all():
            i = int(np.argmin(ok))
            raise AssertionError(f"column {c} differs at sorted row {i}: "
                                 f"{g.loc[i, cols].to_dict()} != {w.loc[i, cols].to_dict()}")


def assert_matches(df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9,
                   columns: list[str] | None = None) -> None:
    """Assert the DataFrame equals the SQL result as a bag of rows."""
    want = duckdb_frame(sql, data_dir)
    cols = columns or list(want.columns)
    got = df.select(*cols).toPandas()
    assert_frames_match(got, want, cols, rel, abs_tol)
