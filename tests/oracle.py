"""Compare a Spark job's rows with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("ha_nodes", "job_status_log", "jobgraph_log", "checkpoint_log", "state_blobs",
          "counter_calls", "counter_commits", "session_beats", "leader_watch", "fenced_writes",
          "kv_listing", "checkpoint_metadata")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", round(f, 6))
    if v is None:
        return ("null", "")
    return ("s", str(v))


def spark_rows(df) -> list[tuple]:
    pdf_rows = df.collect()
    return sorted(tuple(_norm(x) for x in r) for r in pdf_rows)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}; has {got}")
    rows = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets; otherwise a short description of the difference."""
    a = spark_rows(spark_df)
    b = duck_rows(con, sql, spark_df.columns)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark {len(a)} rows, sql {len(b)} rows\n  spark only: {only_a}\n"
            f"  sql only: {only_b}")
