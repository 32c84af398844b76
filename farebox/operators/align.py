"""Aligning tables that were saved separately, one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unique_by(df: DataFrame, key: str, side: str) -> DataFrame:
    """``df`` grouped by ``key``; a key on several rows fails the job.

    Grouping hash-partitions both sides by the key, so the join that follows
    needs no further shuffle.  The check is a filter over the grouped rows,
    which stays in the plan whatever columns later steps use.
    """
    message = F.concat(F.lit(f"{key} "), F.col(key).cast("string"), F.lit(f" is on several rows of the {side} table"))
    values = [F.first(c).alias(c) for c in df.columns if c != key]
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"), *values)
    single = F.when(F.col("__rows") > 1, F.raise_error(message)).otherwise(F.lit(True))
    return grouped.where(single).drop("__rows")


def align_on_key(left: DataFrame, right: DataFrame, key: str = "ID") -> DataFrame:
    """Put two tables side by side by ``key`` (a full outer join).

    Keys present on one side only keep nulls for the other side's columns.
    A key repeated on either side fails the job instead of multiplying rows,
    since rows of separately saved tables cannot be matched by position.
    """
    a = _unique_by(left, key, "left")
    b = _unique_by(right, key, "right").withColumnRenamed(key, f"__right_{key}")
    joined = a.join(b, F.col(key) == F.col(f"__right_{key}"), "full")
    return joined.select(
        F.coalesce(F.col(key), F.col(f"__right_{key}")).alias(key),
        *[c for c in joined.columns if c not in (key, f"__right_{key}")],
    )


def _placed(table: DataFrame, key: str, side: str) -> DataFrame:
    """A table read from Parquet with the part file and position of each row."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    columns = [F.col(c).alias(f"__{side}_{c}" if c == key else c) for c in table.columns]
    return table.select(part.alias("__part"), F.col("_metadata.row_index").alias("__row"), F.lit(True).alias(f"__in_{side}"), *columns)


def align_by_position(left: DataFrame, right: DataFrame, key: str = "ID") -> DataFrame:
    """Put two saved tables side by side row by row, where ``key`` repeats and can't match them.

    Both must be read from Parquet folders whose parts were written from the
    same rows in the same order, as topic tables of one saved wave are: the
    n-th row of a part then belongs to the n-th row of the same part.  A row
    without a counterpart, or with one of another key, fails the job.  Rows
    are matched by their own position, so a repeated key costs no more than
    any other.
    """
    places = ["__part", "__row"]
    joined = _placed(left, key, "left").join(_placed(right, key, "right"), places, "full")
    a, b = F.col(f"__left_{key}"), F.col(f"__right_{key}")
    # Each side's marker is null only where the whole row is missing.
    both = joined.withColumn("__apart", ~a.eqNullSafe(b) | F.col("__in_left").isNull() | F.col("__in_right").isNull())
    message = F.concat(F.lit("the tables' rows don't correspond at row "), "__row", F.lit(" of part "), "__part")
    checked = both.where(F.when(F.col("__apart"), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(a.alias(key), *[c for c in (*left.columns, *right.columns) if c != key])
