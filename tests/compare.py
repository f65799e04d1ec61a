"""Comparison of Spark results with DuckDB reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["purchases", "menu", "members", "customer_orders", "runner_orders",
              "runners", "runner_areas", "visit_items", "pizza_names", "pizza_recipes", "pizza_toppings"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every raw table of ``root`` registered as a view."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """Compare a Spark result with the reference SQL as multisets of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(root, sql)
    if s_cols != d_cols:
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    if a == b:
        return True, f"{len(a)} rows match"
    extra = [r for r in a if r not in set(b)][:5]
    missing = [r for r in b if r not in set(a)][:5]
    return False, (f"spark {len(a)} rows, sql {len(b)} rows; "
                   f"only in spark {extra}; only in sql {missing}")
