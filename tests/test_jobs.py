"""Staging once, publishing runs and the wave save job, in fresh folders."""

from __future__ import annotations

import os

import pytest

from farebox.operators.align import align_by_position
from farebox.operators.frequency import DEFAULT_WEIGHTS, frequency_table
from farebox.plans import catalog
from farebox.plans.jobs import WAVE_TABLES, publish_waves, published_pages, save_wave, saved_wave_tables
from farebox.plans.waves import AGE_BANDS, WAVE_2015
from farebox.sources import publish
from farebox.sources.publish import elected, is_complete, new_run_path, run_folders
from farebox.sources.staging import stage_once
from farebox.sources.tables import SurveyFolder
from tests.compare import assert_same_rows, spark_rows


def test_stage_once_never_refreshes(spark, scratch):
    location = f"{scratch}/staged"
    first = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", None)], "ID string, v string")
    staged = stage_once(first, location)
    assert sorted(map(tuple, staged.collect()), key=str) == sorted([("1", "a"), ("1", "a"), ("2", None)], key=str)
    changed = spark.createDataFrame([("3", "c")], "ID string, v string")
    again = stage_once(changed, location)
    assert sorted(map(tuple, again.collect()), key=str) == sorted([("1", "a"), ("1", "a"), ("2", None)], key=str)
    assert len(run_folders(spark, location)) == 1


def test_an_interrupted_stage_is_ignored_and_redone(spark, scratch):
    location = f"{scratch}/staged"
    broken = new_run_path(location)
    os.makedirs(broken)
    with open(f"{broken}/part-00000.parquet", "wb") as f:
        f.write(b"not a finished file")
    rows = spark.createDataFrame([("9", "z")], "ID string, v string")
    assert [tuple(r) for r in stage_once(rows, location).collect()] == [("9", "z")]
    assert os.path.exists(f"{broken}/part-00000.parquet")


def test_save_wave_writes_six_tables_and_a_newer_run_replaces_them(spark, data_dir, scratch):
    tables = SurveyFolder(spark, str(data_dir / "sf0.001"))
    out = f"{scratch}/wave"
    returned = save_wave(tables.responses(2015), tables.network(), WAVE_2015, out)
    saved = saved_wave_tables(spark, out)
    assert set(saved) == set(WAVE_TABLES)
    n = tables.responses(2015).count()
    assert saved["results"].count() == n
    assert saved["transit_mode"].count() == returned.count()
    for name in ("access_egress_mode", "age", "weights"):
        assert saved[name].count() == n
    assert saved["weights"].columns == ["ID", "unlinked_weight", "linked_weight"]
    first = [run for run in run_folders(spark, out) if is_complete(spark, run, "_COMPLETE")]
    save_wave(tables.responses(2015), tables.network(), WAVE_2015, out)
    runs = [run for run in run_folders(spark, out) if is_complete(spark, run, "_COMPLETE")]
    assert len(runs) == 2 and runs[0] == first[0]


def test_an_election_stopped_half_way_leaves_the_next_run_free(spark, scratch, monkeypatch):
    location = f"{scratch}/staged"
    rows = spark.createDataFrame([("1", "a")], "ID string, v string")
    written = publish.write_text

    def stop_after_writing(*args):
        written(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(publish, "write_text", stop_after_writing)
    with pytest.raises(KeyboardInterrupt):
        stage_once(rows, location)
    monkeypatch.undo()
    assert elected(spark, location) is None
    assert [tuple(r) for r in stage_once(rows, location).collect()] == [("1", "a")]
    # A later candidate doesn't take the place of the one elected.
    winner = elected(spark, location)
    publish.elect(spark, run_folders(spark, location)[0])
    assert elected(spark, location) == winner


def test_published_pages_come_from_one_snapshot(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    tables = SurveyFolder(spark, folder)
    returned = publish_waves({year: tables.responses(year) for year in (2015, 2023)}, tables.network(), scratch)
    pages = published_pages(spark, scratch)
    assert_same_rows(spark_rows(pages["reports"]), spark_rows(returned))
    for name, kind in (("formatted", "display"), ("chart", "charts")):
        for year in (2015, 2023):
            for report in ("age", "transit_mode", "access", "access_abm"):
                page = pages[kind].where(f"wave = {year} AND report = '{report}'").drop("wave", "report")
                expected = getattr(catalog, f"{name}_{report}_{year}")(spark, folder)
                assert page.columns == expected.columns
                assert_same_rows(spark_rows(page), spark_rows(expected))
    # A publication that was stopped isn't read.
    returned.write.parquet(f"{new_run_path(f'{scratch}/pages')}/reports")
    assert published_pages(spark, scratch)["reports"].count() == returned.count()


def test_saved_topics_stand_beside_their_weights_though_ids_repeat(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.01")
    tables = SurveyFolder(spark, folder)
    save_wave(tables.responses(2015).repartition(5), tables.network(), WAVE_2015, scratch)
    saved = saved_wave_tables(spark, scratch)
    rows = align_by_position(saved["age"], saved["weights"])
    assert rows.select("ID").distinct().count() < rows.count()
    report = frequency_table(rows, "age_category", AGE_BANDS, complete_over=("age", "age_category", "age_yas", *DEFAULT_WEIGHTS))
    assert_same_rows(spark_rows(report), spark_rows(catalog.report_age_2015(spark, folder)))
    saved["weights"].repartition(3).write.parquet(f"{scratch}/shuffled")
    with pytest.raises(Exception, match="don't correspond"):
        align_by_position(saved["age"], spark.read.parquet(f"{scratch}/shuffled")).collect()
