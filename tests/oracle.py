"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "guest_profiles", "guest_master", "profile_lines", "keyed_changes", "cell_store",
    "region_splits", "key_sequences",
]


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return "0x" + bytes(v).hex().upper()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()], list(df.columns)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], list(rel.columns)


def compare(df, con, sql) -> str | None:
    """None when equal as multisets with equal column names, else a short description."""
    s_rows, s_cols = spark_rows(df)
    d_rows, d_cols = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return (
        f"rows differ: spark {len(s_rows)} duck {len(d_rows)}; "
        f"only spark {only_s!r:.600}; only duck {only_d!r:.600}"
    )
