"""Compare a Spark job with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

import shelfline

TABLES = ["sources", "category_mapping", "captures", "raw_items", "links", "listing_pages"]


def sql_text(name: str) -> str:
    """The reference SQL stored as ``<name>.sql`` beside the job's code."""
    hits = list(Path(shelfline.__file__).parent.rglob(f"{name}.sql"))
    assert len(hits) == 1, f"expected one {name}.sql, found {hits}"
    return hits[0].read_text()


def run_sql(sql: str, root: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    missing = [c for c in columns if c not in rel.columns]
    assert not missing, f"SQL lacks columns {missing}"
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.sql(f"SELECT {cols} FROM ({sql})").fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float | decimal.Decimal):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, 6)
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(df: DataFrame, sql: str, root: str) -> int:
    """Both sides as multisets of normalized rows; returns the row count."""
    cols = df.columns
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in run_sql(sql, root, cols))
    only_got = list((got - want).elements())[:5]
    only_want = list((want - got).elements())[:5]
    assert not only_got and not only_want, f"Spark only: {only_got}\nSQL only: {only_want}"
    return sum(got.values())
