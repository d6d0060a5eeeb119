"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sep_prices", "crsp_daily", "sf1_fundamentals", "ticker_listing", "nasdaq_listing", "coin_prices",
          "coin_metrics", "index_quotes", "exchange_holidays",
          "treasury_curves", "etf_prices", "backtest_positions")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _text(col: pd.Series) -> pd.Series:
    if str(col.dtype).startswith("datetime64"):
        if getattr(col.dt, "tz", None) is not None:
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        col = col.dt.strftime("%Y-%m-%d %H:%M:%S")
    out = col.astype(str).replace({"NaT": "None", "nan": "None", "<NA>": "None"})
    return out.str.replace(" 00:00:00$", "", regex=True)


def mismatch(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when equal as multisets (floats within a relative tolerance)."""
    if list(actual.columns) != list(expected.columns):
        return f"columns {list(actual.columns)} != {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"rows {len(actual)} != {len(expected)}"
    a, b = actual.copy(), expected.copy()
    floats = [c for c in a.columns if np.issubdtype(a[c].dtype, np.floating)]
    keys = [c for c in a.columns if c not in floats]
    for c in keys:
        a[c], b[c] = _text(a[c]), _text(b[c])
    for c in floats:
        b[c] = pd.to_numeric(b[c], errors="coerce")
    a = a.sort_values(keys + floats).reset_index(drop=True)
    b = b.sort_values(keys + floats).reset_index(drop=True)
    for c in keys:
        if not (a[c] == b[c]).all():
            i = int(np.where(a[c] != b[c])[0][0])
            return f"{c}: {a.iloc[i].to_dict()} != {b.iloc[i].to_dict()}"
    for c in floats:
        x, y = a[c].to_numpy(float), b[c].to_numpy(float)
        ok = (np.isnan(x) & np.isnan(y)) | (np.abs(x - y) <= tol * np.maximum(1.0, np.abs(y)))
        if not ok.all():
            i = int(np.where(~ok)[0][0])
            return f"{c}: {a.iloc[i].to_dict()} != {b.iloc[i].to_dict()}"
    return None
