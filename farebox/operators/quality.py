"""Data-quality checks: where survey answers are lost, repeated or ambiguous.

Every check aggregates before it joins: response rows are reduced to one row
per distinct value (route, answer text, code, ID) with a partial aggregation,
and only those small results meet the dimension tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _encoded(value: Column) -> list[Column]:
    """Length-prefixed text of one field: ``<length>:<text>``, ``-1:`` for null."""
    text = value.cast("string")
    return [F.coalesce(F.length(text).cast("string"), F.lit("-1")), F.lit(":"), F.coalesce(text, F.lit(""))]


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of an exact encoding of ``columns``, null equal to null; different rows never encode alike."""
    return F.unhex(F.sha2(F.concat(*[part for c in columns for part in _encoded(F.col(c))]), 256))


def repeated_ids(loaded: DataFrame, wave: int, id_col: str = "ID") -> DataFrame:
    """``(wave, ID, rows, distinct_rows)`` for IDs on two or more rows.

    ``distinct_rows`` counts different rows among them over all columns, null
    equal to null.  Rows are compared through a SHA-256 digest of an exact
    encoding (each field as ``<length>:<text>``, length ``-1`` for null, so
    no two different rows encode alike); only the ID and a 32-byte digest are
    shuffled, not whole answers, and the encoding stays in generated code.
    The first aggregation is partial, so an ID or a row repeated very often
    costs no more than any other.
    """
    per_row = loaded.groupBy(F.col(id_col).alias("ID"), row_digest(loaded.columns).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_id = per_row.groupBy("ID").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("rows") >= 2).select(
        F.lit(wave).cast("int").alias("wave"), "ID", "rows", "distinct_rows"
    )


def route_counts(routes_of_responses: DataFrame) -> DataFrame:
    """``(route, responses)`` from a one-column DataFrame of parsed routes."""
    return routes_of_responses.groupBy("route").agg(F.count(F.lit(1)).alias("responses"))


def dimension_conflicts(
    routes: DataFrame,
    usage: Mapping[str, DataFrame],
    mode_levels: Sequence[str],
) -> DataFrame:
    """Routes with several dimension rows, their modes and how often they are used.

    ``usage`` maps an output column name to a ``(route, responses)`` count
    per route (see :func:`route_counts`).  ``modes`` lists the distinct
    non-null modes in level order.
    """
    conflicts = routes.groupBy("route").agg(
        F.count(F.lit(1)).alias("dimension_rows"),
        F.collect_set("mode").alias("mode_set"),
    ).where(F.col("dimension_rows") >= 2)
    ordered = F.filter(
        F.array(*[F.lit(m) for m in mode_levels]), lambda m: F.array_contains(F.col("mode_set"), m)
    )
    out = conflicts.select("route", "dimension_rows", ordered.alias("modes"))
    for name, counts in usage.items():
        side = counts.select(F.col("route").alias(f"__r_{name}"), F.col("responses").alias(name))
        out = out.join(side, F.col("route") == F.col(f"__r_{name}"), "left").drop(f"__r_{name}")
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out


def unmatched_routes(
    rows: DataFrame,
    routes: DataFrame,
    wave: int,
    weight_col: str = "unlinked_weight",
) -> DataFrame:
    """Routes named by responses that get no mode from the dimension.

    ``rows`` has ``route`` and the weight.  ``reason`` is ``absent`` (no
    dimension row) or ``no mode`` (only null-mode rows).
    """
    used = rows.groupBy("route").agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.sum(weight_col), F.lit(0.0)).alias("unlinked_weight"),
    )
    dim = routes.groupBy(F.col("route").alias("__route")).agg(
        F.count(F.lit(1)).alias("__rows"), F.count("mode").alias("__with_mode")
    )
    joined = used.join(dim, F.col("route") == F.col("__route"), "left")
    reason = (
        F.when(F.col("__rows").isNull(), F.lit("absent"))
        .when(F.col("__with_mode") == 0, F.lit("no mode"))
    )
    return joined.select(
        F.lit(wave).cast("int").alias("wave"),
        "route",
        reason.alias("reason"),
        "responses",
        F.col("unlinked_weight").cast("double"),
    ).where(F.col("reason").isNotNull())


def unlisted_answers(
    loaded: DataFrame,
    wave: int,
    columns_levels: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Non-null answers that equal no declared level, per column and exact text.

    Each row is expanded into one ``(column, answer)`` entry per checked
    column, then counted with a partial aggregation.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(name).alias("answer"),
                F.col(name).isin(*levels).alias("listed"),
            )
            for name, levels in columns_levels.items()
        ]
    )
    stacked = loaded.select(F.explode(entries).alias("e")).select("e.*")
    return (
        stacked.where(F.col("answer").isNotNull() & ~F.col("listed"))
        .groupBy("column", "answer")
        .agg(F.count(F.lit(1)).alias("responses"))
        .select(F.lit(wave).cast("int").alias("wave"), "column", "answer", "responses")
    )


def unknown_codes(
    loaded: DataFrame,
    codebook: DataFrame,
    coded_columns: Mapping[str, str],
) -> DataFrame:
    """Coded answers that no codebook value of their variable decodes.

    ``coded_columns`` maps the answer column to its dictionary variable.
    """
    entries = F.array(
        *[
            F.struct(F.lit(variable).alias("variable"), F.col(col).alias("code"))
            for col, variable in coded_columns.items()
        ]
    )
    counted = (
        loaded.select(F.explode(entries).alias("e"))
        .select("e.*")
        .where(F.col("code").isNotNull())
        .groupBy("variable", "code")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    known = codebook.where(F.col("variable").isin(*coded_columns.values())).select(
        F.col("variable").alias("__variable"), F.col("value").alias("__value")
    ).distinct()
    cond = (F.col("variable") == F.col("__variable")) & (F.col("code") == F.col("__value"))
    return counted.join(known, cond, "left_anti")


def completeness(
    rows: DataFrame,
    wave: int,
    columns: Sequence[str],
    weight_col: str = "unlinked_weight",
) -> DataFrame:
    """Per column: rows, filled rows and their share, weight on filled rows and its share.

    One global aggregation computes every column's figures in a single pass;
    the one-row result is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(weight_col).alias("all_weight")]
    for i, c in enumerate(columns):
        aggs += [
            F.count(F.col(c)).alias(f"filled_{i}"),
            F.sum(F.when(F.col(c).isNotNull(), F.col(weight_col))).alias(f"weight_{i}"),
        ]
    totals = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"filled_{i}").alias("filled"),
                F.coalesce(F.col(f"weight_{i}"), F.lit(0.0)).alias("filled_unlinked_weight"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return totals.select("rows", "all_weight", F.explode(entries).alias("e")).select(
        F.lit(wave).cast("int").alias("wave"),
        F.col("e.column").alias("column"),
        "rows",
        F.col("e.filled").alias("filled"),
        F.try_divide(F.col("e.filled"), F.col("rows")).alias("filled_share"),
        F.col("e.filled_unlinked_weight").alias("filled_unlinked_weight"),
        F.try_divide(F.col("e.filled_unlinked_weight"), F.col("all_weight")).alias("filled_unlinked_share"),
    )


def codebook_conflicts(codebook: DataFrame) -> DataFrame:
    """Values or labels listed twice within one (non-null) dictionary variable."""
    entries = F.array(
        F.struct(F.lit("value").alias("kind"), F.col("value").alias("text")),
        F.struct(F.lit("label").alias("kind"), F.col("label").alias("text")),
    )
    return (
        codebook.where(F.col("variable").isNotNull())
        .select("variable", "sheet_row", F.explode(entries).alias("e"))
        .select("variable", "sheet_row", "e.kind", "e.text")
        .groupBy("variable", "kind", "text")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("sheet_row").alias("first_sheet_row"))
        .where(F.col("rows") >= 2)
    )


