"""Compare Spark results with reference SQL run by DuckDB over the same extracts."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

from ledgerloom.operators.reference_sql import reference_sql

RAW_TABLES = (
    "res_company",
    "account_account",
    "res_partner",
    "product_product",
    "sale_order",
    "sale_order_line",
    "stock_move",
    "account_move",
    "account_move_line",
    "purchase_order",
    "purchase_order_line",
    "stock_location",
    "open_payment_line",
)


def duckdb_rows(source_dir: str, name: str, sql: str | None = None):
    con = duckdb.connect()
    for table in RAW_TABLES:
        path = Path(source_dir) / f"{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql or reference_sql(name))
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, int):
        return Decimal(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, source_dir: str, name: str, ignore=("loaded_at",), sql: str | None = None):
    columns, expected = duckdb_rows(source_dir, name, sql)
    keep = [c for c in spark_df.columns if c not in ignore]
    assert keep == list(columns), f"{name}: columns differ\n spark {keep}\n sql   {list(columns)}"
    got = normalized(spark_df.select(*keep).collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows\n"
        f" missing e.g. {list(missing)[:3]}\n extra e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
