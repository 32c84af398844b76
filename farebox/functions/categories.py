"""Closed vocabularies, many-to-one recodes and numeric bands."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_category(value: Column, levels: Sequence[str]) -> Column:
    """``value`` when it equals one of ``levels`` exactly, else null."""
    return F.when(value.isin(*levels), value)


def map_values(
    value: Column,
    mapping: Mapping[object, str | None],
    key_type: str = "string",
) -> Column:
    """Dictionary recode; keys not listed (and null) give null.

    The mapping becomes one literal map that Catalyst folds into a constant;
    ``value`` is cast to ``key_type`` before the lookup.
    """
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k).cast(key_type), F.lit(v).cast("string")]
    return F.try_element_at(F.create_map(*pairs), value.cast(key_type))


def band_by_upper_bounds(
    value: Column,
    upper_bounds: Sequence[float],
    labels: Sequence[str],
    missing_values: Sequence[float] = (0,),
) -> Column:
    """Band with exclusive upper bounds; the last label takes everything above.

    ``labels`` has one more entry than ``upper_bounds``.  Null and any of
    ``missing_values`` give null; values below the first bound, negative ones
    included, get the first label.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("band_by_upper_bounds needs one label more than bounds")
    expr = F.when(value.isNull() | value.isin(*missing_values), F.lit(None).cast("string"))
    for bound, label in zip(upper_bounds, labels):
        expr = expr.when(value < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def cut_right_closed(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` labelled ``labels[i]``.

    Values at or below the first edge, and null, give null.  An infinite last
    edge leaves the top bin open.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("cut_right_closed needs one label fewer than edges")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = value > F.lit(lo)
        if not math.isinf(hi):
            cond = cond & (value <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
