"""Shared helpers: compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["release_pages", "album_details", "album_track_pages", "landed_lines", "track_staging", "track_dim"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _value(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return tuple(v)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object)
    out = [tuple(_value(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=repr)


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return rows(df.select(*cols).toPandas())
