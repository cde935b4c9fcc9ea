"""Helpers to compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "shop_orders", "shop_customers", "order_items", "products", "category_translation",
    "sellers", "order_reviews", "order_payments", "geolocation", "risk_requests",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype("int64").where(out[c].notna(), None)
        elif pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype("float64")
        elif pd.api.types.is_numeric_dtype(out[c]):
            out[c] = out[c].astype("float64")
    return out


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-9) -> None:
    """Equal row multisets: same columns (by name), floats within ``rel``; order ignored unless no keys."""
    assert list(spark_df.columns) == list(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    assert len(spark_df) == len(ref_df), (len(spark_df), len(ref_df))
    a, b = _normalise(spark_df), _normalise(ref_df)
    sort_cols = keys or list(a.columns)
    a = a.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype="float64")
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype="float64")
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=1e-9)
            bad = ~(both_nan | close)
            assert not bad.any(), f"column {c}: {a.loc[bad, sort_cols + [c]].head()} vs {b.loc[bad, sort_cols + [c]].head()}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not diff, f"column {c}: first differences at rows {diff[:5]}: {[xs[i] for i in diff[:5]]} vs {[ys[i] for i in diff[:5]]}"
