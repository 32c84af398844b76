"""Screening responses before they are saved; the rows are made up here."""

from __future__ import annotations

from collections import Counter

import pytest

from farebox.operators import screening
from farebox.operators.screening import repeated_id_rows, with_reasons
from farebox.plans.catalog import screen_responses
from farebox.plans.jobs import accepted_responses, save_wave, screen_waves
from farebox.plans.waves import WAVE_2023, WAVES
from farebox.sources.publish import source_tag, work_location
from farebox.sources.responses import load_responses, response_schema
from farebox.sources.tables import SurveyFolder


def _row(ID="1", route="TR_1_8_00", date="2023-03-01 10:00:00", born="1980", unlinked="2.5", linked="1", comment=None):
    cells = {
        "ID": ID, "ROUTE_DIRECTION_CODE": route, "DATE_COMPLETED": date, "YEAR_BORN": born,
        "UNLINKED_WGHT_FCTR": unlinked, "LINKED_WGHT_FCTR": linked, "COMMENTS": comment,
    }
    return tuple(cells.get(c) for c in WAVE_2023.columns)


ROWS = [
    (_row("fine"), [[]]),
    (_row("bad", route="TR_1", date="soon", born="1980.5", linked="much"), [["route", "date", "birth year", "weight"]]),
    (_row("blank", date=None, born=None, unlinked=None, linked="NaN"), [[]]),
    (_row(None), [["missing ID"], ["missing ID", "copy"]]),
    (_row(None, comment="other"), [["missing ID"]]),
    (_row("twice"), [[], ["copy"]]),
    (_row("shared"), [["shared ID"], ["shared ID", "copy"], ["shared ID", "copy"]]),
    (_row("shared", comment=""), [["shared ID"]]),
]


def _responses(spark, rows):
    return spark.createDataFrame([row for row, reasons in rows for _ in reasons], response_schema(WAVE_2023)).repartition(5)


def test_every_row_gets_its_reasons(spark):
    rows = _responses(spark, ROWS)
    found = with_reasons(rows, WAVE_2023, repeated_id_rows(rows)).collect()
    assert Counter((tuple(r)[:-1], tuple(r.reasons)) for r in found) == Counter((row, tuple(own)) for row, reasons in ROWS for own in reasons)


def test_copies_of_one_row_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(screening, "STRETCH", 10)
    rows = _responses(spark, [(_row("often"), [[]] * 1234), (_row("once"), [[]])])
    found = with_reasons(rows, WAVE_2023, repeated_id_rows(rows))
    assert Counter((r.ID, *r.reasons) for r in found.collect()) == {("often",): 1, ("often", "copy"): 1233, ("once",): 1}
    assert len({r.part for r in found.selectExpr("spark_partition_id() AS part").collect()}) > 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_and_set_aside_rows_are_the_whole_table(spark, data_dir, scratch, folder):
    tables = SurveyFolder(spark, str(data_dir / folder))
    aside = screen_waves({year: tables.responses(year) for year in WAVES}, scratch)
    for year, spec in WAVES.items():
        accepted, whole = accepted_responses(spark, scratch, year), load_responses(tables.responses(year), spec)
        assert accepted.columns == whole.columns and accepted.exceptAll(whole).isEmpty()
        assert accepted.count() + aside.where(f"wave = {year}").count() == whole.count()
        assert accepted.select("ID").distinct().count() == accepted.count()
        # None of the accepted answers makes the topic tables fail.
        save_wave(accepted, tables.network(), spec, f"{scratch}/saved-{year}")


def test_screening_writes_under_the_shared_folder(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    screen_responses(spark, folder)
    assert accepted_responses(spark, work_location(spark, "screened", source_tag(folder)), 2015).count() > 0
