"""Order-free comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["quote_requests", "quote_responses", "price_bars"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    return value


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = rows_of(expected.fetchall())
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of(spark_df.collect())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
