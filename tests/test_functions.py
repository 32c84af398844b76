"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.functions import (
    MISSING_TOKENS,
    decimal_number,
    first_timestamp,
    format_count,
    format_percent,
    integer_text,
    null_if_missing,
    route_after_prefix,
    route_before_suffix,
    route_from_token,
    whole_number,
)
from farebox.functions.categories import band_by_upper_bounds, cut_right_closed, map_values
from farebox.plans.waves import (
    AGE_BAND_UPPER_BOUNDS,
    AGE_BANDS,
    LIFE_STAGE_UPPER_BOUNDS,
    LIFE_STAGES,
    LINE_COLOUR_ROUTES,
    SCRIPT_AGE_BANDS,
    SCRIPT_AGE_EDGES,
    SCRIPT_LIFE_STAGE_EDGES,
)


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def _one(spark, values, expr):
    return [r[0] for r in _texts(spark, values).select(expr).collect()]


def _fails(spark, values, expr):
    with pytest.raises(Exception):
        _texts(spark, values).select(expr).collect()


def test_missing_tokens_become_null_and_near_misses_stay(spark):
    kept = [" NA", "na", "None ", "Walk", "0"]
    out = _one(spark, list(MISSING_TOKENS) + kept + [None], null_if_missing("t"))
    assert out == [None] * len(MISSING_TOKENS) + kept + [None]


def test_missing_rule_on_a_column_expression(spark):
    assert _one(spark, ["NULL", "x"], null_if_missing(F.col("t"))) == [None, "x"]


def test_route_before_suffix(spark):
    assert _one(spark, ["510101", "7101", "280101"], route_before_suffix("t").column()) == [510, 7, 280]
    _fails(spark, ["101"], route_before_suffix("t").column())
    _fails(spark, ["ab1101"], route_before_suffix("t").column())


def test_route_after_prefix(spark):
    assert _one(spark, ["1007N", "1999N", "2038E"], route_after_prefix("t").column()) == [7, 999, 38]
    _fails(spark, [None], route_after_prefix("t").column())
    _fails(spark, ["1a2bN"], route_after_prefix("t").column())


def test_route_from_token(spark):
    parse = route_from_token("t", LINE_COLOUR_ROUTES).column()
    assert _one(spark, ["AG_1_Green_01", "AG_1_999_00", "TR_1_Blue_00", "NX_0_Orange_02"], parse) == [
        530,
        999,
        510,
        520,
    ]
    for bad in ["AG_1_blue_00", "AG_1", None, "AG_1__00"]:
        _fails(spark, [bad], parse)


def test_decimal_number(spark):
    parse = decimal_number("t", "w").column()
    assert _one(spark, ["12.5", "0", "NaN", None, "6.25"], parse) == [12.5, 0.0, None, None, 6.25]
    _fails(spark, ["twelve"], parse)


def test_integer_and_whole_number(spark):
    assert _one(spark, ["1985", None], integer_text("t", "born").column()) == [1985, None]
    _fails(spark, ["1985.0"], integer_text("t", "born").column())
    assert _one(spark, ["1985", "1985.0", None], whole_number("t", "born").column()) == [1985, 1985, None]
    _fails(spark, ["1985.5"], whole_number("t", "born").column())
    _fails(spark, ["abc"], whole_number("t", "born").column())


def test_dates_lenient_and_strict(spark):
    formats = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy")
    lenient = F.year(first_timestamp("t", formats, False, "DATE").column())
    values = ["2015-03-05 00:00:00", "2015-03-05", "4/3/2015", "02/30/2015", "2015-13-45", "junk", None]
    assert _one(spark, values, lenient) == [2015, 2015, 2015, None, None, None, None]
    strict = first_timestamp("t", formats[:2], True, "DATE_COMPLETED").column()
    assert _one(spark, ["2023-04-18 00:00:00", None], F.year(strict)) == [2023, None]
    _fails(spark, ["junk"], strict)
    _fails(spark, ["4/3/2023"], strict)


def _ages(spark, ages, expr_of):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    return [r[0] for r in df.select(expr_of(F.col("age"))).collect()]


def test_wave_age_bands_treat_zero_as_unknown_and_negatives_as_youngest(spark):
    ages = [None, 0, -1, 4, 5, 15, 16, 17, 18, 24, 25, 64, 65, 84, 85, 120]
    bands = _ages(spark, ages, lambda a: band_by_upper_bounds(a, AGE_BAND_UPPER_BOUNDS, AGE_BANDS))
    assert bands == [
        None, None, "Under 5", "Under 5", "5-15", "5-15", "16-17", "16-17", "18-24", "18-24",
        "25-34", "55-64", "65-74", "75-84", "85 or Older", "85 or Older",
    ]
    stages = _ages(spark, ages, lambda a: band_by_upper_bounds(a, LIFE_STAGE_UPPER_BOUNDS, LIFE_STAGES))
    assert stages == [
        None, None, "Youth", "Youth", "Youth", "Youth", "Youth", "Youth", "Adult", "Adult",
        "Adult", "Adult", "Senior", "Senior", "Senior", "Senior",
    ]


def test_script_bins_are_right_closed_and_keep_their_labels(spark):
    ages = [None, -1, 0, 1, 4, 5, 17, 18, 19, 24, 34, 35, 84, 85]
    bands = _ages(spark, ages, lambda a: cut_right_closed(a, SCRIPT_AGE_EDGES, SCRIPT_AGE_BANDS))
    assert bands == [
        None, None, None, "Under 5", "Under 5", "5-15", "16-17", "17-18", "25-34", "25-34",
        "25-34", "35-44", "75-84", "85 or Older",
    ]
    stages = _ages(spark, [0, 18, 19, 64, 65], lambda a: cut_right_closed(a, SCRIPT_LIFE_STAGE_EDGES, LIFE_STAGES))
    assert stages == [None, "Youth", "Adult", "Adult", "Senior"]


def test_map_values_unlisted_gives_null(spark):
    out = _one(spark, ["a", "b", "c", None], map_values(F.col("t"), {"a": "x", "b": None}))
    assert out == ["x", None, None, None]


def test_display_formats_round_half_to_even(spark):
    df = spark.createDataFrame([(1234.5, 0.5), (2.5, 0.0), (None, None), (-1234.4, 0.12345)], "c double, p double")
    rows = df.select(format_count(F.col("c")), format_percent(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [("1,234", "50.00%"), ("2", "0.00%"), (None, None), ("-1,234", "12.35%")]


@pytest.mark.parametrize("text", ["1.5d", "0x1p3", "inf", "-Infinity", "1f", "1_000", ""])
def test_texts_that_only_look_like_numbers_fail(spark, text):
    row = spark.createDataFrame([(text,)], "t string")
    for parser in (decimal_number, whole_number):
        with pytest.raises(Exception, match="number"):
            row.select(parser("t", "value").column()).collect()


def test_a_typed_year_fails_and_exponents_are_read(spark):
    with pytest.raises(Exception, match="whole number"):
        spark.createDataFrame([("1985d",)], "t string").select(whole_number("t", "year").column()).collect()
    rows = spark.createDataFrame([("1.5e1",), (" .5",), ("NaN",), (None,)], "t string").select(decimal_number("t", "w").column()).collect()
    assert [r[0] for r in rows] == [15.0, 0.5, None, None]


def test_dates_need_as_many_digits_as_their_format(spark):
    rows = spark.createDataFrame([("003/0005/2015",), ("+12015-03-05",), ("3/5/2015",), ("2015-03-05",)], "t string")
    formats = ("yyyy-MM-dd", "M/d/yyyy")
    read = [r[0] for r in rows.select(first_timestamp("t", formats, False, "date").value).collect()]
    assert read[:2] == [None, None] and read[2] == read[3] is not None
    with pytest.raises(Exception, match="not a date"):
        rows.select(first_timestamp("t", formats, True, "date").column()).collect()
