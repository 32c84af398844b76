"""Chart data: the share series of a frequency table as a long table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.frequency import DEFAULT_WEIGHTS
from farebox.plans.waves import CHART_SERIES


def chart_series(
    report: DataFrame,
    weights: Sequence[str] = DEFAULT_WEIGHTS,
    series_names: Sequence[str] = CHART_SERIES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(ordinal, label, series, share)``: one row per level row and series.

    Footer rows are left out; shares are the report's fractions, null where
    the report has null.  ``keep`` names columns to carry along, such as those
    that tell several reports apart.
    """
    share_cols = ["unweighted_percent"] + [f"{w}_percent" for w in weights]
    if len(share_cols) != len(series_names):
        raise ValueError("chart_series needs one series name per share column")
    levels = report.where(~F.col("label").isin("Total valid", "Total"))
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("series"), F.col(c).cast("double").alias("share"))
            for name, c in zip(series_names, share_cols)
        ]
    )
    return levels.select(*keep, "ordinal", "label", F.explode(pairs).alias("s")).select(
        *keep, "ordinal", "label", "s.series", "s.share"
    )
