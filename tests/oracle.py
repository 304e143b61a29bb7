"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["stg_customers", "stg_products", "stg_transactions", "stg_transaction_items", "bulk_order_items", "order_events",
          "step_runs", "report_outputs", "load_counts"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(normal(x) for x in v))
    return ("s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(normal(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(normal(x) for x in r) for r in con.execute(sql).fetchall()]


def key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql)
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != SQL {w}"
