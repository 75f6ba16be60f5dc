"""Compare a Spark job with SQL stating its result, run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

FEEDS = ["header_feed", "uncle_feed", "tx_feed", "receipt_feed", "log_feed", "state_diffs",
         "storage_diffs", "raw_blobs", "object_writes", "reindex_requests", "removal_probes", "ingest_metrics", "data_sources",
         "resync_requests"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, root: str, sql: str, columns: list[str] | None = None) -> None:
    """Assert that the job's rows equal the SQL's rows as multisets."""
    cols, expected = duck(root, sql)
    columns = columns or cols
    assert list(df.columns) == columns or set(columns) <= set(df.columns), (df.columns, columns)
    got = [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    exp = [tuple(norm(r[i]) for i in idx) for r in expected]
    gc, ec = Counter(got), Counter(exp)
    missing = list((ec - gc).elements())[:5]
    extra = list((gc - ec).elements())[:5]
    assert gc == ec, f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}"
