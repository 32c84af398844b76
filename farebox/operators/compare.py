"""Side-by-side comparison of two waves' frequency tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.literal import literal_table

_SHARES = (
    ("share", "unweighted_percent", "unweighted_count"),
    ("unlinked_share", "unlinked_weight_percent", "unlinked_weight_count"),
    ("linked_share", "linked_weight_percent", "linked_weight_count"),
)


#: Standard errors on either side of a change that hold it in 95 of 100 surveys.
INTERVAL = 1.96


def change_precision(
    earlier: DataFrame,
    later: DataFrame,
    levels: Mapping[str, Sequence[str]],
    weight: str,
    squares: str,
) -> DataFrame:
    """How sure the change of each level's weighted share is between two waves.

    Both inputs are packs of report pages, ``levels`` names the pages to
    compare and their levels, and ``squares`` is the page's sum of squared
    ``weight``.  A share ``p`` varies by the sum of ``w² (y - p)²`` over the
    rows with an answer, divided by the square of their weight, where ``y`` is
    1 on the level's rows and 0 on others.  That follows from sums of weights
    and of their squares alone, so one scan of each wave is enough.

    Output: ``report, ordinal, label, linked_change, standard_error, low, high``;
    all measures are null if a wave has no weight with an answer.
    """
    joined = literal_table(
        earlier.sparkSession,
        [(report, i + 1, label) for report, labels in levels.items() for i, label in enumerate(labels)],
        [("report", "string"), ("ordinal", "int"), ("label", "string")],
    )
    page = Window.partitionBy("report")
    shares, variances = [], []
    for tag, pack in enumerate((earlier, later)):
        side = pack.where(~F.col("label").isin("Total valid", "Total")).select(
            F.col("report").alias(f"report_{tag}"), F.col("label").alias(f"label_{tag}"),
            F.col(f"{weight}_count").alias(f"weight_{tag}"), F.col(f"{squares}_count").alias(f"squares_{tag}"),
        )
        joined = joined.join(side, (F.col("report") == F.col(f"report_{tag}")) & (F.col("label") == F.col(f"label_{tag}")), "left")
        own, own_squares = F.coalesce(f"weight_{tag}", F.lit(0.0)), F.coalesce(f"squares_{tag}", F.lit(0.0))
        total, all_squares = F.sum(own).over(page), F.sum(own_squares).over(page)
        share = F.try_divide(own, total)
        spread = (1 - share) * (1 - share) * own_squares + share * share * (all_squares - own_squares)
        shares.append(share)
        variances.append(F.try_divide(spread, total * total))
    measured = joined.select(
        "report", "ordinal", "label", (shares[1] - shares[0]).alias("linked_change"), F.sqrt(variances[0] + variances[1]).alias("standard_error")
    )
    return measured.select(
        "*",
        (F.col("linked_change") - INTERVAL * F.col("standard_error")).alias("low"),
        (F.col("linked_change") + INTERVAL * F.col("standard_error")).alias("high"),
    )


def _level_rows(report: DataFrame, tag: str) -> DataFrame:
    rows = report.where(~F.col("label").isin("Total valid", "Total"))
    cols = [F.col("label").alias(f"label_{tag}"), F.lit(True).alias(f"present_{tag}")]
    for _, pct, cnt in _SHARES:
        cols += [F.col(pct).alias(f"{pct}_{tag}"), F.col(cnt).alias(f"{cnt}_{tag}")]
    return rows.select(*cols)


def compare_waves(
    earlier: DataFrame,
    later: DataFrame,
    levels: Sequence[str],
    later_names: Mapping[str, str] | None = None,
    tags: tuple[str, str] = ("2015", "2023"),
) -> DataFrame:
    """One row per declared level with both waves' shares and the linked change.

    A level absent from a wave's table gets share 0 where that wave's
    denominator (rows or weight with a key, i.e. the sum of its level rows)
    is non-zero, else null.  ``linked_change`` is later minus earlier.
    ``later_names`` gives the later wave's name of each level where only
    some levels are compared; the others still count in the denominators.
    """
    spark = earlier.sparkSession
    base = literal_table(
        spark, [(i + 1, label) for i, label in enumerate(levels)], [("ordinal", "int"), ("label", "string")]
    )
    joined = base
    # The reports' level rows are small but only known after their
    # aggregations run, so the join is left to adaptive execution, which
    # broadcasts them from their measured size.
    for tag, report in zip(tags, (earlier, later)):
        side = _level_rows(report, tag)
        name = F.col("label")
        if later_names and tag == tags[1]:
            name = F.create_map(*[F.lit(text) for pair in later_names.items() for text in pair])[name]
        joined = joined.join(side, name == F.col(f"label_{tag}"), "full" if later_names else "left")
    everything = Window.partitionBy()
    out = [F.col("ordinal"), F.col("label")]
    shares = {}
    for name, pct, cnt in _SHARES:
        for tag in tags:
            denominator = F.sum(F.col(f"{cnt}_{tag}")).over(everything)
            share = F.when(
                F.col(f"present_{tag}").isNotNull(), F.col(f"{pct}_{tag}")
            ).otherwise(F.when(F.coalesce(denominator, F.lit(0)) != 0, F.lit(0.0)))
            shares[(name, tag)] = share.cast("double")
            out.append(shares[(name, tag)].alias(f"{name}_{tag}"))
    out.append((shares[("linked_share", tags[1])] - shares[("linked_share", tags[0])]).alias("linked_change"))
    return joined.select(*out).where("ordinal IS NOT NULL").orderBy("ordinal")
