"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("conviction_records", "victim_records", "intake_lines", "census_extract", "cohort_requests")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def multiset(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5):
    cols, drows = duck_rows(folder, sql)
    want = Counter(tuple(_norm(v) for v in r) for r in drows)
    got = multiset([r.asDict() for r in spark_df.collect()], cols)
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return cols, missing, extra, sum(want.values()), sum(got.values())
