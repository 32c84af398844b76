"""Topic tables and reports on small response sheets built in the tests.

All responses and network rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from farebox.operators.lookup import routes_dimension
from farebox.plans.reports import wave_report
from farebox.plans.topics import access_egress_table, age_table, transit_mode_table, weights_table
from farebox.plans.waves import WAVE_2015, WAVE_2023, WaveSpec
from farebox.sources.responses import load_responses


def _network(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, "Route_Name string, Mode bigint, Route_Desc string")


def _responses(spark, spec: WaveSpec, rows: list[dict]) -> DataFrame:
    full = [tuple(r.get(c) for c in spec.columns) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in spec.columns))


NETWORK = [
    ("7101", 6, None),
    ("7202", 7, None),
    ("9101", 9, None),
    ("9201", 10, None),
    ("280101", 8, None),
    ("3101", 11, None),
    ("510101", 5, None),
]


def test_routes_dimension_collapses_codes_before_dedup_and_appends_supplement(spark):
    dim = routes_dimension(_network(spark, NETWORK)).collect()
    pairs = sorted((r["route"], r["mode"] or "") for r in dim)
    assert pairs.count((7, "Rapid")) == 1
    assert (9, "Express") in pairs and (9, "Local") in pairs
    assert pairs.count((280, "Express")) == 2
    assert (3, "") in pairs
    assert len(dim) == 6 + 7


def test_routes_dimension_rejects_a_name_without_route(spark):
    with pytest.raises(Exception):
        routes_dimension(_network(spark, [("101", 10, None)])).collect()


def test_transit_mode_2015_defaults_to_local_and_fans_out(spark):
    raw = _responses(spark, WAVE_2015, [
        {"ID": "1", "ROUTE_SURVEYED_CODE": "1999N"},
        {"ID": "2", "ROUTE_SURVEYED_CODE": "1007N"},
        {"ID": "3", "ROUTE_SURVEYED_CODE": "1009S"},
        {"ID": "4", "ROUTE_SURVEYED_CODE": "1003E"},
    ])
    routes = routes_dimension(_network(spark, NETWORK))
    rows = sorted(tuple(r) for r in transit_mode_table(load_responses(raw, WAVE_2015), routes, WAVE_2015).collect())
    assert rows == [
        ("1", 999, "Local"),
        ("2", 7, "Rapid"),
        ("3", 9, "Express"),
        ("3", 9, "Local"),
        ("4", 3, "Local"),
    ]


def test_transit_mode_2023_has_no_default(spark):
    raw = _responses(spark, WAVE_2023, [
        {"ID": "1", "ROUTE_DIRECTION_CODE": "AG_1_999_00"},
        {"ID": "2", "ROUTE_DIRECTION_CODE": "AG_1_Blue_01"},
    ])
    routes = routes_dimension(_network(spark, NETWORK))
    rows = sorted(tuple(r) for r in transit_mode_table(load_responses(raw, WAVE_2023), routes, WAVE_2023).collect())
    assert rows == [("1", 999, None), ("2", 510, "LRT")]


def test_transit_mode_report_fails_on_a_used_ambiguous_route_only(spark):
    routes = routes_dimension(_network(spark, NETWORK))
    used = _responses(spark, WAVE_2015, [{"ID": "1", "ROUTE_SURVEYED_CODE": "1009N", "UNLINKED_WEIGHT_FACTOR": "1"}])
    with pytest.raises(Exception, match="routes dimension"):
        wave_report(load_responses(used, WAVE_2015), WAVE_2015, "transit_mode", routes).collect()
    unused = _responses(spark, WAVE_2015, [{"ID": "1", "ROUTE_SURVEYED_CODE": "1007N", "UNLINKED_WEIGHT_FACTOR": "1"}])
    report = wave_report(load_responses(unused, WAVE_2015), WAVE_2015, "transit_mode", routes).collect()
    assert {r["label"]: r["unweighted_count"] for r in report} == {"Rapid": 1, "Total valid": 0, "Total": 1}


def test_access_egress_levels_are_exact(spark):
    raw = _responses(spark, WAVE_2023, [
        {"ID": "1", "ORIGIN_TRANSPORT": "Other", "DESTIN_TRANSPORT": "Refused/No Answer"},
        {"ID": "2", "ORIGIN_TRANSPORT": "Refused/No Answer", "DESTIN_TRANSPORT": "Walk "},
        {"ID": "3", "ORIGIN_TRANSPORT": "E-Bike (shared)", "DESTIN_TRANSPORT": "walk"},
    ])
    rows = sorted(tuple(r) for r in access_egress_table(load_responses(raw, WAVE_2023), WAVE_2023).collect())
    assert rows == [
        ("1", "Other", "Refused/No Answer", None),
        ("2", None, None, None),
        ("3", "E-Bike (shared)", None, "Micromobility to transit"),
    ]
    raw15 = _responses(spark, WAVE_2015, [{"ID": "1", "ACCESS_MODE": "walked"}, {"ID": "2", "ACCESS_MODE": "Walked"}])
    rows15 = sorted(tuple(r) for r in access_egress_table(load_responses(raw15, WAVE_2015), WAVE_2015).collect())
    assert rows15 == [("1", None, None, None), ("2", "Walked", None, "Walk to transit")]


def test_age_dates_per_wave(spark):
    raw15 = _responses(spark, WAVE_2015, [
        {"ID": "1", "DATE": "junk", "YEAR_OF_BIRTH": "1980"},
        {"ID": "2", "DATE": "3/5/2015", "YEAR_OF_BIRTH": "1997"},
        {"ID": "3", "DATE": "2015-03-05 00:00:00", "YEAR_OF_BIRTH": "2015"},
        {"ID": "4", "DATE": "2015-03-05", "YEAR_OF_BIRTH": "2016"},
    ])
    rows = sorted(tuple(r) for r in age_table(load_responses(raw15, WAVE_2015), WAVE_2015).collect())
    assert rows == [
        ("1", None, None, None),
        ("2", 18, "18-24", "Adult"),
        ("3", 0, None, None),
        ("4", -1, "Under 5", "Youth"),
    ]
    raw23 = _responses(spark, WAVE_2023, [{"ID": "1", "DATE_COMPLETED": "junk", "YEAR_BORN": "1980"}])
    with pytest.raises(Exception, match="not a date"):
        age_table(load_responses(raw23, WAVE_2023), WAVE_2023).collect()


def test_year_of_birth_check_runs_even_without_a_date(spark):
    raw = _responses(spark, WAVE_2015, [{"ID": "1", "DATE": None, "YEAR_OF_BIRTH": "19x5"}])
    with pytest.raises(Exception, match="not an integer"):
        age_table(load_responses(raw, WAVE_2015), WAVE_2015).collect()


def test_weights_keep_zero_and_drop_nan(spark):
    raw = _responses(spark, WAVE_2023, [
        {"ID": "1", "UNLINKED_WGHT_FCTR": "0", "LINKED_WGHT_FCTR": "NaN"},
        {"ID": "2", "UNLINKED_WGHT_FCTR": "12.5", "LINKED_WGHT_FCTR": "6.25"},
    ])
    rows = sorted(tuple(r) for r in weights_table(load_responses(raw, WAVE_2023), WAVE_2023).collect())
    assert rows == [("1", 0.0, None), ("2", 12.5, 6.25)]


def test_loading_fails_early_on_a_missing_column(spark):
    raw = _responses(spark, WAVE_2023, [{"ID": "1"}]).drop("YEAR_BORN")
    with pytest.raises(ValueError, match="YEAR_BORN"):
        load_responses(raw, WAVE_2023)


def test_categorical_columns_carry_their_level_order_through_parquet(spark, data_dir, scratch):
    from farebox.plans.topics import category_levels
    from farebox.plans.waves import ACCESS_LEVELS_2015, AGE_BANDS
    from farebox.sources.tables import SurveyFolder

    loaded = load_responses(SurveyFolder(spark, str(data_dir / "sf0.001")).responses(2015), WAVE_2015)
    age_table(loaded, WAVE_2015).write.parquet(f"{scratch}/age")
    access_egress_table(loaded, WAVE_2015).write.parquet(f"{scratch}/access")
    assert category_levels(spark.read.parquet(f"{scratch}/age"), "age_category") == list(AGE_BANDS)
    assert category_levels(spark.read.parquet(f"{scratch}/access"), "access_mode") == list(ACCESS_LEVELS_2015)
    assert category_levels(spark.read.parquet(f"{scratch}/age"), "age") is None
