"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["case_reports", "case_pages", "api_responses", "case_snapshots", "dag_runs", "task_runs"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, folder: str) -> tuple[bool, str]:
    """True when the DataFrame and the SQL give the same columns and rows (as multisets)."""
    cols, expected = duckdb_rows(sql, folder)
    got = df.collect()
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = multiset(got), multiset(expected)
    if a == b:
        return True, f"{len(got)} rows"
    missing = list((b - a).elements())[:3]
    extra = list((a - b).elements())[:3]
    return False, f"spark {len(got)} rows vs sql {len(expected)}; missing {missing}; extra {extra}"
