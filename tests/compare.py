"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "fact_revenue", "dim_customer", "dim_product", "dim_calendar", "non_recurring_revenue", "sql_files",
    "block_meta", "block_vectors", "name_vectors", "ask_log", "chat_turns",
)


def duckdb_rows(sql: str, base: str, views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    """Columns and rows of a query; ``views`` puts other statements in the place of tables."""
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    for name, statement in (views or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS {statement.format(table=f'read_parquet({os.path.join(base, name + '.parquet')!r})')}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(df, sql: str, base: str, *, float_tol: float = 1e-6, views: dict[str, str] | None = None) -> int:
    """Assert the DataFrame and the query return the same multiset of rows (column order by name)."""
    cols, expected = duckdb_rows(sql, base, views)
    lower = [c.lower() for c in cols]
    assert [c.lower() for c in df.columns] == lower, (df.columns, cols)
    got = normalise(tuple(r) for r in df.collect())
    exp = normalise(expected)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)) + 0.011, (g, e)
            else:
                assert a == b, (g, e)
    return len(got)
