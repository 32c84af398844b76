"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from farebox.functions.missing import MISSING_TOKENS, null_if_missing
from farebox.functions.parse import (
    Checked,
    decimal_number,
    first_timestamp,
    guarded,
    integer_text,
    require,
    route_after_prefix,
    route_before_suffix,
    route_from_token,
    whole_number,
)
from farebox.functions.categories import (
    as_category,
    band_by_upper_bounds,
    cut_right_closed,
    map_values,
)
from farebox.functions.display import format_count, format_percent

__all__ = [
    "MISSING_TOKENS",
    "null_if_missing",
    "Checked",
    "decimal_number",
    "first_timestamp",
    "guarded",
    "integer_text",
    "require",
    "route_after_prefix",
    "route_before_suffix",
    "route_from_token",
    "whole_number",
    "as_category",
    "band_by_upper_bounds",
    "cut_right_closed",
    "map_values",
    "format_count",
    "format_percent",
]
