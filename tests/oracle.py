"""Run reference SQL in DuckDB over the Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), norm_rows(tuple(r) for r in df.collect())


def assert_same(df, source: str, sql: str, ordered_by: tuple[str, ...] = ()) -> None:
    """Spark result equals the SQL result as a multiset; the ``ordered_by``
    columns must also come in the same sequence on both sides."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(source, sql)
    d_rows = norm_rows(d_rows)
    assert s_cols == d_cols, (s_cols, d_cols)
    missing = Counter(d_rows) - Counter(s_rows)
    extra = Counter(s_rows) - Counter(d_rows)
    assert not missing and not extra, (
        f"{len(s_rows)} vs {len(d_rows)} rows; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )
    if ordered_by:
        idx = [s_cols.index(c) for c in ordered_by]
        s_keys = [tuple(r[i] for i in idx) for r in s_rows]
        d_keys = [tuple(r[i] for i in idx) for r in d_rows]
        assert s_keys == d_keys, "sort order differs"
