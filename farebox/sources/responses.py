"""Loading a response sheet: every cell as text, missing-value text as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.missing import MISSING_TOKENS, null_if_missing
from farebox.plans.waves import WaveSpec


def response_schema(spec: WaveSpec) -> StructType:
    """All columns of a wave's response sheet, as nullable strings."""
    return StructType([StructField(c, StringType(), True) for c in spec.columns])


def check_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    """Fail before any row is read if a required column is absent."""
    present = set(df.columns)
    absent = [c for c in required if c not in present]
    if absent:
        raise ValueError(f"{what} lacks required columns: {', '.join(absent)}")


def load_responses(
    raw: DataFrame,
    spec: WaveSpec,
    tokens: Sequence[str] = MISSING_TOKENS,
    required: Sequence[str] = (),
) -> DataFrame:
    """One row per sheet row, the wave's columns as text, missing text as null.

    Repeated rows and repeated IDs are kept.  Columns of the sheet that the
    wave does not declare are dropped; declared optional columns that are
    absent come back as null.  ``required`` adds columns to the wave's own
    required list.
    """
    check_columns(raw, tuple(spec.required_columns) + tuple(required), f"{spec.year} responses")
    types = dict(raw.dtypes)
    cols = []
    for name in spec.columns:
        if name not in types:
            cols.append(F.lit(None).cast("string").alias(name))
        elif types[name] == "string":
            cols.append(null_if_missing(name, tokens).alias(name))
        else:
            cols.append(null_if_missing(F.col(name).cast("string"), tokens).alias(name))
    return raw.select(*cols)
