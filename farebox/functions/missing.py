"""The missing-value rule applied to every cell of a response sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the survey exports use for "no answer".  A cell equal to one
# of these, exactly (case and white space matter), is read as missing.  This is
# the default missing-value list of the common spreadsheet readers.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """``name`` as a quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_if_missing(cell: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """``cell`` unchanged, or null when it is null or one of ``tokens``.

    No trimming happens: ``' NA'`` and ``'na'`` stay text, while a real answer
    ``None`` is lost, exactly as the spreadsheet readers behave.  Given a
    column name, the rule is built as one SQL expression (one call into the
    JVM instead of one per token); Catalyst turns the list into a hash set.
    """
    if isinstance(cell, str):
        listed = ", ".join(sql_string(t) for t in tokens)
        name = sql_name(cell)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(~cell.isin(*tokens), cell)
