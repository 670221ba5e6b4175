"""Compare a DataFrame with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime
import math
from pathlib import Path

import duckdb


def duckdb_rows(table_dir: Path, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(Path(table_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def as_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, table_dir: Path, sql: str) -> None:
    """Multiset equality of the DataFrame's rows and the SQL result (floats to 9 places)."""
    got = as_bag(df.collect())
    want = as_bag(duckdb_rows(table_dir, sql))
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    assert got == want, f"missing {missing} extra {extra}"
