"""Helpers for comparing Spark results with DuckDB statements of the same query."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import duckdb


def duck(sql: str, folder: Path, tables=("bronze_transactions", "instrument_rules")) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
