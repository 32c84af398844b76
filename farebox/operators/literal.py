"""Small literal tables, planned entirely inside the JVM.

``spark.createDataFrame`` on a Python list ships pickled rows through a
Python RDD, so every query that scans it starts Python workers.  A literal
table written as one SQL ``VALUES`` clause becomes a local relation that
Catalyst plans (and broadcasts) like any other, with a single call to build.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.missing import sql_name, sql_string


def sql_literal(value: object) -> str:
    """``value`` as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{value!r}D"
    return sql_string(str(value))


def literal_table(
    spark: SparkSession,
    rows: Iterable[Sequence[object]],
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """A DataFrame of ``rows`` with ``columns`` given as ``(name, sql_type)``."""
    names = [f"c{i}" for i in range(len(columns))]
    cast = ", ".join(
        f"CAST({n} AS {t}) AS {sql_name(name)}" for n, (name, t) in zip(names, columns)
    )
    body = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    if not body:
        nulls = "(" + ", ".join("NULL" for _ in columns) + ")"
        return spark.sql(f"SELECT {cast} FROM VALUES {nulls} AS t({', '.join(names)}) WHERE FALSE")
    return spark.sql(f"SELECT {cast} FROM VALUES {body} AS t({', '.join(names)})")
