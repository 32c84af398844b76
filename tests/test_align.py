"""Aligning separately saved tables, and the route sources, on rows built here."""

from __future__ import annotations

import pytest

from farebox.operators.align import align_on_key
from farebox.operators.lookup import attach_mode, routes_dimension, routes_for_display
from farebox.plans.catalog import compare_egress_waves, compare_route_waves, report_egress_2023
from farebox.plans.waves import SHARED_EGRESS_LEVELS
from farebox.sources.tables import SurveyFolder, read_route_network


def test_align_on_key_is_a_full_outer_join(spark):
    age = spark.createDataFrame([("1", 30), ("2", 40)], "ID string, age int")
    weights = spark.createDataFrame([("2", 1.5), ("3", 2.0)], "ID string, w double")
    rows = sorted(tuple(r) for r in align_on_key(age, weights).collect())
    assert rows == [("1", 30, None), ("2", 40, 1.5), ("3", None, 2.0)]


def test_align_on_key_rejects_repeated_keys(spark):
    age = spark.createDataFrame([("1", 30), ("1", 30)], "ID string, age int")
    weights = spark.createDataFrame([("1", 1.5)], "ID string, w double")
    with pytest.raises(Exception, match="several rows"):
        align_on_key(age, weights).collect()


def test_align_on_key_shuffles_each_side_once(spark):
    a = spark.range(100).selectExpr("cast(id as string) as ID", "id as x")
    b = spark.range(100).selectExpr("cast(id as string) as ID", "id * 2 as y")
    df = align_on_key(a, b)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning") == 2


def test_csv_network_gives_the_same_dimension(spark, data_dir, scratch):
    network = SurveyFolder(spark, str(data_dir / "sf0.001")).network()
    network.write.option("header", True).csv(f"{scratch}/network.csv")
    from_csv = routes_dimension(read_route_network(spark, f"{scratch}/network.csv"))
    from_parquet = routes_dimension(network)
    assert sorted(map(tuple, from_csv.collect()), key=str) == sorted(map(tuple, from_parquet.collect()), key=str)


def test_display_order_puts_supplement_last_in_listed_order(spark, data_dir):
    rows = routes_for_display(SurveyFolder(spark, str(data_dir / "sf0.001")).network()).collect()
    tail = [(r["route"], r["mode"]) for r in rows[-7:]]
    assert tail == [(651, "Local"), (652, "Local"), (280, "Express"), (888, "Local"),
                    (891, "Local"), (892, "Local"), (950, "Express")]
    head = [r["route"] for r in rows[:-7]]
    assert head == sorted(head)


def test_lookup_keeps_the_row_count_when_routes_are_unique(spark):
    dim = spark.createDataFrame([(1, "Local"), (2, "LRT")], "route bigint, mode string")
    rows = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "route bigint")
    out = attach_mode(rows, dim, reject_ambiguous=True)
    assert out.count() == 5
    assert sorted((r["route"] or 0, r["transit_mode"] or "") for r in out.collect()) == [
        (0, ""), (1, "Local"), (1, "Local"), (2, "LRT"), (3, "")
    ]


def test_catalog_reads_a_csv_network_when_no_parquet_copy_exists(spark, data_dir, scratch):
    from farebox.plans import catalog
    from tests.compare import assert_same_rows, spark_rows

    source = SurveyFolder(spark, str(data_dir / "sf0.001"))
    source.responses(2023).write.parquet(f"{scratch}/responses_2023.parquet")
    source.network().write.option("header", True).csv(f"{scratch}/route_network.csv")
    from_csv = catalog.report_transit_mode_2023(spark, scratch)
    from_parquet = catalog.report_transit_mode_2023(spark, str(data_dir / "sf0.001"))
    assert_same_rows(spark_rows(from_csv), spark_rows(from_parquet))


def test_routes_of_one_wave_keep_nulls_for_the_other(spark, data_dir):
    rows = compare_route_waves(spark, str(data_dir / "sf0.001")).collect()
    folder = SurveyFolder(spark, str(data_dir / "sf0.001"))
    for year in (2015, 2023):
        named = [r[f"responses_{year}"] for r in rows if r[f"responses_{year}"] is not None]
        assert sum(named) == folder.responses(year).count() and len(named) < len(rows)
    for r in rows:
        assert (r["boardings_2015"] is None) == (r["responses_2015"] is None)
        assert (r["boardings_change"] is None) == (r["responses_2015"] is None or r["responses_2023"] is None)


def test_egress_comparison_has_the_shared_levels(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    later = {r["label"]: r["unweighted_percent"] for r in report_egress_2023(spark, folder).collect()}
    rows = compare_egress_waves(spark, folder).collect()
    assert [r["label"] for r in rows] == list(SHARED_EGRESS_LEVELS)
    assert [r["share_2023"] for r in rows] == [later.get(name, 0.0) for name in SHARED_EGRESS_LEVELS.values()]
