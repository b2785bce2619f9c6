"""Helpers comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["taxi_trips", "taxi_zones", "zone_aliases", "weather_responses", "road_nodes",
          "road_ways", "place_names", "route_requests", "new_trips"]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        if f == 0:
            return 0.0
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return float(f"{f:.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time()).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x if not (isinstance(x, float) and math.isnan(x)) else None, digits)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits: int = 9):
    pdf = df.toPandas()
    return list(pdf.columns), pdf


def compare(spark_df, con, sql: str, digits: int = 9):
    """(ok, message): multiset equality of rows, floats to ``digits`` digits."""
    spdf = spark_df.toPandas()
    ref = con.execute(sql).df()
    cols = list(spdf.columns)
    if sorted(cols) != sorted(ref.columns):
        return False, f"columns differ: spark={cols} sql={list(ref.columns)}"
    a, b = rows_of(spdf, cols, digits), rows_of(ref, cols, digits)
    if len(a) != len(b):
        return False, f"row counts differ: spark={len(a)} sql={len(b)}"
    if a != b:
        diffs = [(x, y) for x, y in zip(a, b) if x != y][:3]
        return False, f"rows differ, e.g. {diffs}"
    return True, f"{len(a)} rows equal"
