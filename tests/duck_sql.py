"""Compare a DataFrame with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "rides", "app_opens", "credit_portfolio", "loans", "loan_feed", "ride_feed",
    "ticket_lines", "store_receipts", "schools",
]


def connect(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return (0,)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (1, "ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, bool):
        return (1, "b", v)
    if isinstance(v, (int, float)) or hasattr(v, "as_integer_ratio"):
        f = float(v)
        return (1, "nan") if math.isnan(f) else (1, "n", float(f"{f:.9g}"))
    return (1, "v", v)


def rows_key(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_matches(df, con, sql, ordered: bool = False):
    """Same column names and the same multiset of rows (in order too when ``ordered``)."""
    res = con.sql(sql)
    want = res.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in res.columns]
    assert len(got) == len(want)
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in want]
    else:
        assert rows_key(got) == rows_key(want)
