"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

VIEWS = ["animes", "profiles", "reviews", "review_feed", "events"]


def duck(source_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=_key)


def assert_same(spark_df, source_dir, sql: str, check_names: bool = True) -> int:
    """Asserts equal column names and equal row multisets; returns the row count."""
    names, expected = duck(source_dir, sql)
    if check_names:
        assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\nduckdb: {w}"
    return len(got)
