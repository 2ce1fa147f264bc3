"""Comparison of a Spark result with the rows an SQL statement gives in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["claim_train", "claim_score", "claim_lines", "trial_ledger", "trial_logs"]


def duckdb_result(folder: str, sql: str) -> tuple[list[tuple], list[tuple[str, str]]]:
    """(rows, [(column, type)]) of a statement over the tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(zip(rel.columns, [str(t) for t in rel.types]))
    return [tuple(r) for r in rel.fetchall()], cols


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    return duckdb_result(folder, sql)[0]


SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
             "date": "DATE", "timestamp": "TIMESTAMP WITH TIME ZONE", "boolean": "BOOLEAN"}


def sql_type(spark_type: str) -> str:
    """The SQL engine's name for a Spark simple type string (arrays end in [])."""
    if spark_type.startswith("array<"):
        return sql_type(spark_type[6:-1]) + "[]"
    return SQL_TYPES.get(spark_type, spark_type)


def _norm(v, digits: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalized(rows, digits: int = 7) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows, digits: int = 7):
    a = normalized([tuple(r) for r in spark_rows], digits)
    b = normalized(sql_rows, digits)
    if a != b:
        only_a = list((a - b).items())[:3]
        only_b = list((b - a).items())[:3]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(b.values())} expected; only in result: "
            f"{str(only_a)[:800]}; only expected: {str(only_b)[:800]}")
