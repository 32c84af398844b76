"""Weighted frequency tables with "Total valid" and "Total" footer rows.

One grouped aggregation reads the input once: per key value it counts rows,
complete rows and sums each weight.  Spark computes it as a partial
aggregation on every partition before the shuffle, so only one small row per
key value and partition crosses the network, however large or skewed the
input is.  Everything after that works on a few dozen rows per page: zero
seeds, a window per page for the totals, and an ``explode`` that turns the
null-key row into the two footer rows.

Populations, per row kind:

============  ==========================  ===============================
row           count                       share
============  ==========================  ===============================
level         rows (weight) with the key  ÷ rows (weight) with any key
Total valid   rows complete in every      ÷ all rows;
              ``complete_over`` column;   weight with a key ÷ all weight
              weight on rows with a key
Total         all rows; all weight        null
============  ==========================  ===============================

A zero denominator gives null.  Weight sums skip nulls and are 0 when there
is nothing to add.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.missing import sql_string
from farebox.operators.literal import literal_table

DEFAULT_WEIGHTS: tuple[str, ...] = ("unlinked_weight", "linked_weight")
TOTAL_VALID = "Total valid"
TOTAL = "Total"

Levels = Sequence[str] | DataFrame | None


def all_present(columns: Sequence[str]) -> Column:
    """True where every column is non-null.

    Built on ``greatest``, which evaluates all of its inputs, rather than an
    ``AND`` chain that stops at the first null; every column's own checks
    therefore run on every row.
    """
    if not columns:
        return F.lit(True)
    if len(columns) == 1:
        return F.col(columns[0]).isNotNull()
    return F.greatest(*[F.col(c).isNull().cast("int") for c in columns]) == 0


def key_aggregates(
    rows: DataFrame,
    key: str,
    weights: Sequence[str] = DEFAULT_WEIGHTS,
    complete_over: Sequence[str] = (),
) -> DataFrame:
    """Per key value (null included): rows, complete rows and weight sums.

    This is the only step that reads the input; the result has one row per
    distinct key value.  It is also the running state of the streaming report.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(all_present(complete_over)).alias("complete_rows"),
    ]
    aggs += [F.coalesce(F.sum(F.col(w).cast("double")), F.lit(0.0)).alias(f"sum_{i}") for i, w in enumerate(weights)]
    return rows.groupBy(F.col(key).alias("key")).agg(*aggs)


@dataclass(frozen=True)
class Page:
    """One frequency table finished from shared key aggregates.

    ``levels`` is the ordered list of labels, a ``(label, ordinal)``
    DataFrame, or ``None`` for "every occurring key value, ascending".
    ``key_required`` says whether the key is one of the columns a valid row
    needs, so that key values outside the levels also make a row invalid.
    """

    name: str
    levels: Levels
    include_empty: bool = False
    key_required: bool = True


def _row_sql(ordinal: str, label: str, count: str, share: str, parts, weights) -> str:
    """One output row as a SQL ``named_struct`` over the finished columns."""
    fields = [
        f"'ordinal', CAST({ordinal} AS INT)",
        f"'label', CAST({label} AS STRING)",
        f"'unweighted_count', CAST({count} AS BIGINT)",
        f"'unweighted_percent', CAST({share} AS DOUBLE)",
    ]
    for w, (value, value_share) in zip(weights, parts):
        fields += [
            f"{sql_string(w + '_count')}, CAST({value} AS DOUBLE)",
            f"{sql_string(w + '_percent')}, CAST({value_share} AS DOUBLE)",
        ]
    return "named_struct(" + ", ".join(fields) + ")"


def finish_pages(
    aggregates: DataFrame,
    pages: Sequence[Page],
    weights: Sequence[str] = DEFAULT_WEIGHTS,
    order: bool = True,
) -> DataFrame:
    """Frequency tables of several pages from one set of key aggregates.

    ``aggregates`` has a ``report`` column naming the page, then the output
    of :func:`key_aggregates`.  The aggregated rows are mapped to level
    ordinals (a broadcast join with the pages' levels) and joined by zero
    seeds: one per declared level and one for each page's null key, so that
    every level and both footers have a row to come from even when nothing
    occurs.  A window per page gives the totals; a second window, per level,
    adds up that level's rows in the same partitions, so it needs no further
    shuffle.  Each seed then emits its level row, and the null seed emits the
    page's two footer rows.  Key values outside the levels count as null
    keys.  Output: ``report`` followed by the frequency columns.
    """
    spark = aggregates.sparkSession
    sums = [f"sum_{i}" for i in range(len(weights))]
    measures = ["rows", "complete_rows", *sums]
    ranked_pages = [p.name for p in pages if p.levels is None]
    listed = [p for p in pages if p.levels is not None and not isinstance(p.levels, DataFrame)]
    framed = [p for p in pages if isinstance(p.levels, DataFrame)]
    level_columns = [("report", "string"), ("label", "string"), ("ordinal", "int")]

    level_parts = []
    if listed:
        level_parts.append(
            literal_table(
                spark,
                [(p.name, label, i + 1) for p in listed for i, label in enumerate(p.levels)],
                level_columns,
            )
        )
    for p in framed:
        level_parts.append(
            p.levels.select(
                F.lit(p.name).alias("report"), F.col("label").cast("string"), F.col("ordinal").cast("int")
            )
        )
    rows = aggregates
    if ranked_pages:
        ranked = Window.partitionBy("report", F.col("key").isNull()).orderBy("key")
        rows = rows.withColumn(
            "__rank",
            F.when(
                F.col("report").isin(*ranked_pages) & F.col("key").isNotNull(), F.dense_rank().over(ranked)
            ).cast("int"),
        )
    else:
        rows = rows.withColumn("__rank", F.lit(None).cast("int"))

    if level_parts:
        level_df = level_parts[0]
        for part in level_parts[1:]:
            level_df = level_df.unionByName(part)
        level_df = level_df if framed else F.broadcast(level_df)
        side = level_df.select(
            F.col("report").alias("__report"), F.col("label").alias("__label"), F.col("ordinal").alias("__ordinal")
        )
        cond = (F.col("report") == F.col("__report")) & (F.col("key").cast("string") == F.col("__label"))
        rows = rows.join(side, cond, "left")
        ordinal = F.coalesce(F.col("__rank"), F.col("__ordinal"))
        label = F.when(F.col("__rank").isNotNull(), F.col("key").cast("string")).otherwise(F.col("__label"))
    else:
        ordinal = F.col("__rank")
        label = F.when(F.col("__rank").isNotNull(), F.col("key").cast("string"))

    required = [p.name for p in pages if p.key_required]
    complete = F.when(
        ordinal.isNull() & F.col("report").isin(*required), F.lit(0).cast("bigint")
    ).otherwise(F.col("complete_rows")) if required else F.col("complete_rows")
    mapped = rows.select(
        "report",
        ordinal.alias("ordinal"),
        label.alias("label"),
        "rows",
        complete.alias("complete_rows"),
        *sums,
        (F.col("__rank").isNotNull()).alias("emits"),
    )

    seed_columns = (
        [("report", "string"), ("ordinal", "int"), ("label", "string"), ("rows", "bigint"), ("complete_rows", "bigint")]
        + [(s, "double") for s in sums]
        + [("emits", "boolean")]
    )
    combined = mapped.unionByName(
        literal_table(spark, [(p.name, None, None, 0, 0) + (0.0,) * len(sums) + (True,) for p in pages], seed_columns)
    )
    if level_parts:
        combined = combined.unionByName(
            level_df.select(
                "report",
                "ordinal",
                "label",
                F.lit(0).cast("bigint").alias("rows"),
                F.lit(0).cast("bigint").alias("complete_rows"),
                *[F.lit(0.0).alias(s) for s in sums],
                F.lit(True).alias("emits"),
            )
        )

    # The finishing projections are written as SQL expressions: each is one
    # call into the JVM however many columns it builds.
    page = "OVER (PARTITION BY report)"
    totals = [
        f"sum(rows) {page} AS all_rows",
        f"sum(CASE WHEN ordinal IS NOT NULL THEN rows END) {page} AS key_rows",
        f"sum(complete_rows) {page} AS all_complete",
        f"max(ordinal) {page} AS n_levels",
    ]
    for s in sums:
        totals += [
            f"sum({s}) {page} AS all_{s}",
            f"sum(CASE WHEN ordinal IS NOT NULL THEN {s} END) {page} AS key_{s}",
        ]
    with_totals = combined.selectExpr("*", *totals)
    level = "OVER (PARTITION BY report, ordinal, label)"
    carried = [c for c in with_totals.columns if c.startswith(("all_", "key_")) or c == "n_levels"]
    per = with_totals.selectExpr(
        "report", "ordinal", "label", "emits", *[f"sum({m}) {level} AS {m}" for m in measures], *carried
    )

    level_row = _row_sql(
        "ordinal",
        "label",
        "rows",
        "try_divide(rows, key_rows)",
        [(s, f"try_divide({s}, key_{s})") for s in sums],
        weights,
    )
    valid_row = _row_sql(
        "coalesce(n_levels, 0) + 1",
        sql_string(TOTAL_VALID),
        "all_complete",
        "try_divide(all_complete, all_rows)",
        [(f"coalesce(key_{s}, 0D)", f"try_divide(coalesce(key_{s}, 0D), all_{s})") for s in sums],
        weights,
    )
    total_row = _row_sql(
        "coalesce(n_levels, 0) + 2",
        sql_string(TOTAL),
        "all_rows",
        "NULL",
        [(f"all_{s}", "NULL") for s in sums],
        weights,
    )
    show_empty = [p.name for p in pages if p.include_empty]
    shown = "rows > 0"
    if show_empty:
        shown += " OR report IN (" + ", ".join(sql_string(n) for n in show_empty) + ")"
    out = per.where(f"emits AND (ordinal IS NULL OR {shown})").selectExpr(
        "report",
        f"explode(CASE WHEN ordinal IS NOT NULL THEN array({level_row}) "
        f"ELSE array({valid_row}, {total_row}) END) AS r",
    ).select("report", "r.*")
    if not order:
        return out
    # One page's rows already share a partition, so they need no range exchange.
    return out.coalesce(1).sortWithinPartitions("ordinal") if len(pages) == 1 else out.orderBy("report", "ordinal")


def finish_frequency(
    aggregates: DataFrame,
    levels: Levels,
    weights: Sequence[str] = DEFAULT_WEIGHTS,
    include_empty: bool = False,
    order: bool = True,
    key_required: bool = True,
) -> DataFrame:
    """One frequency table from :func:`key_aggregates` output (see :func:`finish_pages`)."""
    tagged = aggregates.select(F.lit("").alias("report"), "*")
    page = Page("", levels, include_empty, key_required)
    return finish_pages(tagged, [page], weights, order).drop("report")


def frequency_table(
    rows: DataFrame,
    key: str,
    levels: Levels,
    weights: Sequence[str] = DEFAULT_WEIGHTS,
    complete_over: Sequence[str] = (),
    include_empty: bool = False,
    order: bool = True,
) -> DataFrame:
    """Count and share per level, unweighted and under each weight, plus footers.

    Columns: ``ordinal``, ``label``, ``unweighted_count``,
    ``unweighted_percent`` and ``<weight>_count``, ``<weight>_percent`` for
    each weight.  Level rows have their level's position as ordinal; the
    footers follow as ``n + 1`` (Total valid) and ``n + 2`` (Total).
    ``complete_over`` lists the columns a row needs to be "valid"; pass the
    topic's columns and the weights.
    """
    return finish_frequency(
        key_aggregates(rows, key, weights, complete_over),
        levels,
        weights,
        include_empty=include_empty,
        order=order,
        key_required=key in complete_over,
    )
