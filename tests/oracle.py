"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["ad_ref_list", "c_elementvalue", "c_activity", "c_bpartner", "m_product", "c_period",
          "fact_acct", "c_invoice", "c_allocationline", "m_matchinv", "c_bankstatementline", "checkup_line"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    out = con.execute(f"SELECT {cols} FROM ({sql})").fetchall() if rel is not None else []
    return sorted((tuple(_norm(v) for v in r) for r in out), key=_key)


def assert_same(df, con, sql, limit_report: int = 5):
    cols = df.columns
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:limit_report]
        missing = [r for r in want if r not in gs][:limit_report]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\n"
                             f"unexpected: {extra}\nmissing: {missing}")
