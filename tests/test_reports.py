"""Reports built from other reports agree with them exactly."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farebox.plans import catalog
from tests.compare import assert_same_rows, spark_rows

PACK_PAGES = {
    "age": "report_age_{}",
    "transit_mode": "report_transit_mode_{}",
    "access": "report_access_{}",
    "access_abm": "report_access_abm_{}",
}


@pytest.mark.parametrize("year", [2015, 2023])
def test_report_pack_pages_equal_the_single_reports(spark, data_dir, year):
    folder = str(data_dir / "sf0.01")
    pack = getattr(catalog, f"report_pack_{year}")(spark, folder)
    for tag, name in PACK_PAGES.items():
        page = pack.where(F.col("report") == tag).drop("report")
        single = getattr(catalog, name.format(year))(spark, folder)
        assert_same_rows(spark_rows(page), spark_rows(single))


def test_chart_is_the_level_rows_of_its_report(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    report = {r["label"]: r for r in catalog.report_access_abm_2015(spark, folder).collect()}
    chart = catalog.chart_access_abm_2015(spark, folder).collect()
    assert len(chart) == 3 * (len(report) - 2)
    by_series = {}
    for r in chart:
        column = {"Unweighted": "unweighted_percent", "Weighted (Unlinked)": "unlinked_weight_percent",
                  "Weighted (Linked)": "linked_weight_percent"}[r["series"]]
        assert r["share"] == report[r["label"]][column]
        by_series.setdefault(r["series"], 0.0)
        by_series[r["series"]] += r["share"] or 0.0
    assert all(math.isclose(v, 1.0) for v in by_series.values())


def test_formatted_report_prints_every_row(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    report = {r["label"]: r for r in catalog.report_transit_mode_2023(spark, folder).collect()}
    shown = {r["label"]: r for r in catalog.formatted_transit_mode_2023(spark, folder).collect()}
    assert set(shown) == set(report)
    assert shown["Total"]["unweighted_percent"] is None
    assert shown["Total"]["unweighted_count"] == f"{report['Total']['unweighted_count']:,}"
    local = report["Local"]["unlinked_weight_percent"]
    assert shown["Local"]["unlinked_weight_percent"] == f"{local:.2%}"


def test_compare_waves_fills_absent_levels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = {r["label"]: r for r in catalog.compare_access_abm_waves(spark, folder).collect()}
    assert len(rows) == 6
    micro = rows["Micromobility to transit"]
    assert micro["share_2015"] == 0.0
    assert micro["linked_change"] == pytest.approx(micro["linked_share_2023"] - micro["linked_share_2015"])


def test_route_report_ranks_routes_by_number(spark, data_dir):
    rows = catalog.report_route_2023(spark, str(data_dir / "sf0.01")).collect()
    levels = [r for r in rows if r["label"] not in ("Total valid", "Total")]
    numbers = [int(r["label"]) for r in sorted(levels, key=lambda r: r["ordinal"])]
    assert numbers == sorted(numbers)
    assert [r["ordinal"] for r in sorted(levels, key=lambda r: r["ordinal"])] == list(range(1, len(levels) + 1))
    footer = {r["label"]: r["ordinal"] for r in rows if r["label"] in ("Total valid", "Total")}
    assert footer == {"Total valid": len(levels) + 1, "Total": len(levels) + 2}


@pytest.mark.parametrize("name", ["report_transit_mode_2023", "report_route_2015", "report_income_2023"])
def test_reports_do_not_depend_on_shuffle_partitions(spark, data_dir, name):
    folder = str(data_dir / "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(spark_rows(getattr(catalog, name)(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1])
