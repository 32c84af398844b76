"""Setting aside response rows that later steps can't use, with the reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.parse import decimal_number, first_timestamp, integer_text
from farebox.operators.quality import row_digest
from farebox.plans.waves import WaveSpec

#: Surplus copies of one row that are written out together; more are dealt to several tasks.
STRETCH = 100_000


def unreadable(spec: WaveSpec) -> dict[str, Column]:
    """Per kind of answer, whether the row's text makes the wave's topic tables fail."""
    return {
        "route": spec.parse_route(F.col(spec.route_column)).bad,
        "date": first_timestamp(F.col(spec.date_column), spec.date_formats, spec.strict_dates, spec.date_column).bad,
        "birth year": integer_text(spec.birth_year_column, spec.birth_year_column).bad,
        "weight": decimal_number(spec.unlinked_column, spec.unlinked_column).bad
        | decimal_number(spec.linked_column, spec.linked_column).bad,
    }


def repeated_id_rows(loaded: DataFrame) -> DataFrame:
    """``(ID, differs)`` for every ID, null included, on two rows or more.

    ``differs`` tells whether these rows differ in any column.  Only an ID and
    two digests per ID and task are shuffled.
    """
    digest = row_digest(loaded.columns)
    grouped = loaded.select("ID", digest.alias("digest")).groupBy("ID").agg(
        F.count(F.lit(1)).alias("rows"), (F.min("digest") != F.max("digest")).alias("differs")
    )
    return grouped.where("rows > 1").select("ID", "differs")


def with_reasons(loaded: DataFrame, spec: WaveSpec, repeated: DataFrame) -> DataFrame:
    """Every row of ``loaded`` with ``reasons`` for setting it aside, none for rows to accept.

    Reasons, in this order: ``missing ID``; ``route``, ``date``, ``birth
    year`` and ``weight`` where that answer can't be read; ``shared ID`` where
    another row has the ID but differs; ``copy`` on every row but one among
    equal rows.  ``repeated`` is the result of :func:`repeated_id_rows`.

    Equal rows can't be told apart, so they are counted rather than ranked:
    one of them is kept and the others are written out from the count.  A row
    repeated very often is thus added up within each task and has no task of
    its own.  Rows whose ID occurs once aren't shuffled while the repeated IDs
    are few.
    """
    columns = loaded.columns
    marks = repeated.select(F.col("ID").alias("__id"), F.col("differs").alias("__differs"))
    marked = loaded.join(marks, F.col("ID").eqNullSafe(F.col("__id")), "left").drop("__id")
    single = marked.where("__differs IS NULL").withColumn("__copy", F.lit(0).cast("long"))
    counted = marked.where("__differs IS NOT NULL").groupBy(*columns, "__differs").agg(F.count(F.lit(1)).alias("__rows"))
    stretches = counted.withColumn("__first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__rows") - 1, F.lit(STRETCH).cast("long"))))
    several = stretches.repartition("ID", "__first").withColumn(
        "__copy", F.explode(F.sequence("__first", F.least(F.col("__first") + STRETCH, "__rows") - 1))
    ).drop("__rows", "__first")
    reasons = {
        "missing ID": F.col("ID").isNull(),
        **unreadable(spec),
        "shared ID": F.col("ID").isNotNull() & F.col("__differs"),
        "copy": F.col("__copy") > 0,
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(reason)) for reason, applies in reasons.items()]))
    return single.unionByName(several).select(*columns, found.alias("reasons"))
