"""Frequency tables: the worked example, empty input, and a brute-force check."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.frequency import frequency_table

WEIGHTS = ("unlinked", "linked")
SCHEMA = "key string, other string, unlinked double, linked double"


def _table(spark, rows, levels=("B", "A", "C", "D"), include_empty=False, partitions=None):
    df = spark.createDataFrame(rows, SCHEMA)
    if partitions:
        df = df.repartition(partitions)
    out = frequency_table(
        df, "key", list(levels) if levels is not None else None, WEIGHTS,
        ("key", "other", "unlinked", "linked"), include_empty=include_empty,
    )
    return {r["label"]: tuple(r) for r in out.collect()}


WORKED = [
    ("A", "x", 2.0, 1.0),
    ("A", None, 4.0, 2.0),
    ("B", "x", 2.0, None),
    (None, "x", 8.0, 5.0),
    ("B", "x", None, 1.0),
    ("C", "x", None, None),
]


def test_worked_example(spark):
    t = _table(spark, WORKED)
    assert t["B"] == (1, "B", 2, 0.4, 2.0, 0.25, 1.0, 0.25)
    assert t["A"] == (2, "A", 2, 0.4, 6.0, 0.75, 3.0, 0.75)
    assert t["C"] == (3, "C", 1, 0.2, 0.0, 0.0, 0.0, 0.0)
    assert "D" not in t
    assert t["Total valid"][:3] == (5, "Total valid", 1)
    assert math.isclose(t["Total valid"][3], 1 / 6)
    assert t["Total valid"][4:6] == (8.0, 0.5)
    assert t["Total valid"][6] == 4.0 and math.isclose(t["Total valid"][7], 4 / 9)
    assert t["Total"] == (6, "Total", 6, None, 16.0, None, 9.0, None)


def test_worked_example_with_empty_levels(spark):
    t = _table(spark, WORKED, include_empty=True)
    assert t["D"] == (4, "D", 0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert t["Total valid"][0] == 5 and t["Total"][0] == 6


def test_empty_input_gives_footers_only(spark):
    t = _table(spark, [])
    assert set(t) == {"Total valid", "Total"}
    assert t["Total"] == (6, "Total", 0, None, 0.0, None, 0.0, None)
    assert t["Total valid"] == (5, "Total valid", 0, None, 0.0, None, 0.0, None)


def test_empty_levels_have_null_share_when_nothing_has_a_key(spark):
    t = _table(spark, [(None, "x", 1.0, 1.0)], include_empty=True)
    assert t["B"] == (1, "B", 0, None, 0.0, None, 0.0, None)


def test_occurring_values_ascending_when_no_levels(spark):
    t = _table(spark, [("b", "x", 1.0, 1.0), ("a", "x", 1.0, 1.0), (None, "x", 1.0, 1.0)], levels=None)
    assert t["a"][0] == 1 and t["b"][0] == 2
    assert t["Total valid"][0] == 3 and t["Total"][0] == 4


def _brute_force(rows, levels):
    keyed = [r for r in rows if r[0] in levels]
    n_key = len(keyed)
    out = {}
    sums = {w: sum(r[i] for r in keyed if r[i] is not None) for i, w in ((2, "u"), (3, "l"))}
    for pos, level in enumerate(levels, start=1):
        mine = [r for r in keyed if r[0] == level]
        if not mine:
            continue
        u = sum(r[2] for r in mine if r[2] is not None)
        li = sum(r[3] for r in mine if r[3] is not None)
        out[level] = (
            pos, level, len(mine), len(mine) / n_key,
            u, u / sums["u"] if sums["u"] else None,
            li, li / sums["l"] if sums["l"] else None,
        )
    valid = sum(1 for r in rows if all(v is not None for v in r) and r[0] in levels)
    all_u = sum(r[2] for r in rows if r[2] is not None)
    all_l = sum(r[3] for r in rows if r[3] is not None)
    n = len(levels)
    out["Total valid"] = (
        n + 1, "Total valid", valid, valid / len(rows) if rows else None,
        sums["u"], sums["u"] / all_u if all_u else None,
        sums["l"], sums["l"] / all_l if all_l else None,
    )
    out["Total"] = (n + 2, "Total", len(rows), None, all_u, None, all_l, None)
    return out


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


# Weights are multiples of 1/16, so every sum is exact in any order.
row = st.tuples(
    st.sampled_from(["A", "B", "C", "Z", None]),
    st.sampled_from(["x", None]),
    st.one_of(st.none(), st.integers(0, 64).map(lambda i: i / 16)),
    st.one_of(st.none(), st.integers(0, 64).map(lambda i: i / 16)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=40), partitions=st.sampled_from([None, 1, 3, 7]))
def test_matches_brute_force_whatever_the_partitioning(spark, rows, partitions):
    levels = ("B", "A", "C")
    got = _table(spark, rows, levels=levels, partitions=partitions)
    want = _brute_force(rows, levels)
    assert set(got) == set(want)
    level_total = sum(v[2] for k, v in got.items() if k not in ("Total valid", "Total"))
    assert got["Total valid"][2] <= level_total <= got["Total"][2]
    for label, expected in want.items():
        assert all(_same(a, b) for a, b in zip(got[label], expected)), (label, got[label], expected)
