"""Comparing query results as multisets of rows, with a float tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

SURVEY_TABLES = ("responses_2015", "responses_2023", "route_network", "data_dictionary")
REL_TOL = 1e-9
ABS_TOL = 1e-9


def _plain(value):
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, "NaN") if math.isnan(value) else (1, f"{value:.4g}")
    if isinstance(value, tuple):
        return (2, tuple(_sort_key(v) for v in value))
    return (3, str(value))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(rows: Iterable[Sequence]) -> list[tuple]:
    plain = [tuple(_plain(v) for v in row) for row in rows]
    return sorted(plain, key=lambda r: tuple(_sort_key(v) for v in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    return rows_of(df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in SURVEY_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, rows_of(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert _close(a, e), f"row {a} differs from expected {e}"
