"""Reading ``.xlsx`` workbooks: shared and inline strings, numbers, dates.

The workbook is assembled here from its XML parts; its contents are made up.
"""

from __future__ import annotations

import io
import sys
import zipfile

import pytest
from pyspark.sql import functions as F

from farebox.sources.workbook import read_sheet, read_workbooks, sheet_columns, sheet_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write(path):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            '<sheet name="OD_RESULTS" sheetId="1" r:id="rId1"/>'
            '<sheet name="data dictionary" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>",
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}"><si><t>ID</t></si><si><t>YEAR_BORN</t></si><si><t>DATE_COMPLETED</t></si>'
            '<si><t>COMMENTS</t></si><si><r><t>Rich </t></r><r><t>text</t></r></si><si><t xml:space="preserve"> NA</t></si></sst>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        z.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
            '<row r="2"><c r="A2"><v>2001</v></c><c r="B2"><v>1985.0</v></c>'
            '<c r="C2" s="1"><v>45034.5</v></c><c r="D2" t="s"><v>4</v></c></row>'
            '<row r="4"><c r="A4" t="inlineStr"><is><t>2002</t></is></c><c r="B4"><v>58.4742</v></c>'
            '<c r="C4" s="2"><v>45034</v></c><c r="D4" t="s"><v>5</v></c></row>'
            "</sheetData></worksheet>",
        )
        z.writestr(
            "xl/worksheets/sheet2.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData>'
            '<row r="1"><c r="A1" t="inlineStr"><is><t>FIELD_NAME</t></is></c>'
            '<c r="B1" t="inlineStr"><is><t>CODE_VALUES</t></is></c></row>'
            '<row r="2"><c r="A2" t="inlineStr"><is><t>INCOME</t></is></c>'
            '<c r="B2" t="inlineStr"><is><t>1 = Low</t></is></c></row>'
            "</sheetData></worksheet>",
        )


def test_workbook_cells_render_as_text(spark, scratch):
    _write(f"{scratch}/survey.xlsx")
    rows = read_workbooks(spark, scratch)
    responses = sheet_table(
        rows.where(F.col("sheet") == "OD_RESULTS"), ["ID", "YEAR_BORN", "DATE_COMPLETED", "COMMENTS"], keep=["sheet_row"]
    ).orderBy("sheet_row").collect()
    assert [tuple(r) for r in responses] == [
        (2, "2001", "1985", "2023-04-18 12:00:00", "Rich text"),
        (4, "2002", "58.4742", "2023-04-18 00:00:00", " NA"),
    ]
    dictionary = sheet_table(rows.where(F.col("sheet") == "data dictionary"), ["FIELD_NAME", "CODE_VALUES"]).collect()
    assert [tuple(r) for r in dictionary] == [("INCOME", "1 = Low")]


def test_only_requested_sheets_are_read(spark, scratch):
    _write(f"{scratch}/survey.xlsx")
    rows = read_workbooks(spark, scratch, sheets=["data dictionary"]).collect()
    assert [(r["sheet"], r["sheet_row"]) for r in rows] == [("data dictionary", 2)]


def test_a_sheet_reads_as_a_table_of_its_declared_columns(spark, scratch):
    _write(f"{scratch}/survey.xlsx")
    rows = read_sheet(spark, scratch, "OD_RESULTS", ["COMMENTS", "ID", "LANGUAGE"], required=["ID"])
    assert rows.columns == ["COMMENTS", "ID", "LANGUAGE"]
    assert [tuple(r) for r in rows.collect()] == [("Rich text", "2001", None), (" NA", "2002", None)]


def test_a_missing_sheet_or_required_column_fails(spark, scratch):
    _write(f"{scratch}/survey.xlsx")
    with pytest.raises(Exception, match="no sheet RESULTS"):
        read_sheet(spark, scratch, "RESULTS", ["ID"]).collect()
    with pytest.raises(Exception, match="lacks required columns: LANGUAGE"):
        read_sheet(spark, scratch, "OD_RESULTS", ["ID"], required=["ID", "LANGUAGE"]).collect()


def _sheet(*rows):
    """A workbook of one sheet ``S`` with ``rows`` of XML."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData>{"".join(rows)}</x:sheetData></x:worksheet>')
    return content.getvalue()


def _text_cells(*texts):
    return "<x:row>" + "".join(f'<x:c t="inlineStr"><x:is><x:t>{t}</x:t></x:is></x:c>' for t in texts) + "</x:row>"


def test_inline_text_keeps_its_runs_and_leaves_out_how_it_is_pronounced():
    content = _sheet(
        _text_cells("ID", "NOTE", "STOP"),
        '<x:row>\n <x:c t="inlineStr"><x:is><x:r><x:t> a &amp;</x:t></x:r>\n<x:r><x:t> b </x:t></x:r></x:is></x:c>'
        '<x:c/><x:c t="inlineStr"><x:is><x:t>駅</x:t><x:rPh sb="0" eb="1"><x:t>えき</x:t></x:rPh></x:is></x:c></x:row>',
        "<x:row/>",
        # The second column isn't asked for, so its broken number does no harm.
        '<x:row><x:c r="C4" t="str"><x:f>A1</x:f><x:v>last</x:v></x:c><x:c r="B4"><x:v>none</x:v></x:c></x:row>',
    )
    (batch,) = sheet_columns("made-up.xlsx", content, "S", ["ID", "STOP"])
    assert [tuple(row.values()) for row in batch.to_pylist()] == [(" a & b ", "駅"), (None, None), (None, "last")]


def test_a_sheet_longer_than_one_piece_and_batch_keeps_every_row():
    ids = [f"{i:07d}" for i in range(5_000)]
    batches = list(sheet_columns("made-up.xlsx", _sheet(_text_cells("ID"), *map(_text_cells, ids)), "S", ["ID"], batch_rows=999))
    assert [text for batch in batches for text in batch.column(0).to_pylist()] == ids
    assert max(batch.num_rows for batch in batches) == 999


def test_decoding_a_cell_takes_few_steps():
    """Workbooks hold billions of cells, so the calls made for each decide how long an ingest takes."""
    names = [f"Q{i}" for i in range(20)]
    content = _sheet(*[_text_cells(*names)] * 501)
    calls = 0

    def count(frame, event, argument):
        nonlocal calls
        calls += event == "call"

    before = sys.getprofile()
    sys.setprofile(count)
    try:
        rows = sum(batch.num_rows for batch in sheet_columns("made-up.xlsx", content, "S", names))
    finally:
        sys.setprofile(before)
    assert rows == 500
    assert calls / (rows * len(names)) < 5
