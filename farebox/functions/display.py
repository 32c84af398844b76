"""Display formatting of report numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(value: Column) -> Column:
    """Whole number with thousands separators, ties to even: 1234.5 → ``1,234``."""
    return F.format_number(value, 0)


def format_percent(fraction: Column) -> Column:
    """Fraction as a percent with two decimals, ties to even: 0.5 → ``50.00%``."""
    return F.concat(F.format_number(fraction * F.lit(100.0), 2), F.lit("%"))
