"""Compare a Spark result with a DuckDB statement over the same staged tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

STAGED = ("site_actions", "signups", "page_categories", "feed_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in STAGED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(dicts, cols, digits):
    return Counter(tuple(_norm(d[c], digits) for c in cols) for d in dicts)


def diff(spark_df, folder: str, sql: str, digits: int = 6, ignore: tuple[str, ...] = ()):
    """(rows only in Spark, rows only in SQL) over the SQL statement's columns."""
    cols, rows = duckdb_rows(folder, sql)
    keep = [c for c in cols if c not in ignore]
    want = _bag([dict(zip(cols, r)) for r in rows], keep, digits)
    got = _bag([r.asDict() for r in spark_df.select(*keep).collect()], keep, digits)
    return got - want, want - got
