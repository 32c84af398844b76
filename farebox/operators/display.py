"""Display form of a frequency table: every number as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.display import format_count, format_percent


def format_report(report: DataFrame) -> DataFrame:
    """Counts as ``1,234`` and shares as ``12.34%``; null stays null.

    Both round half to even on the exact double value.
    """
    cols = []
    for name in report.columns:
        if name.endswith("_count"):
            cols.append(format_count(F.col(name)).alias(name))
        elif name.endswith("_percent"):
            cols.append(format_percent(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return report.select(*cols)
