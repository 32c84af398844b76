"""Bulk ingest of survey workbooks (``.xlsx``) as Spark rows.

Spark has no spreadsheet source, so workbooks are read as binary files and
decoded on the executors: ``binaryFile`` lists and reads the files (one row
per file, spread over tasks) and ``mapInPandas`` turns each file into sheet
rows, emitted in bounded batches.  A workbook is a zip archive and cannot be
split, so the parallelism is one task per file; a folder of many workbooks
spreads over the whole cluster.  The file source packs files into tasks up
to ``spark.sql.files.maxPartitionBytes``, which bounds the bytes one task
holds at a time, and decoded rows leave the task in batches of
``batch_rows``.

Output rows: ``(workbook, sheet, sheet_row, cells)`` where ``workbook`` is the
file's full path and ``sheet_row`` is
the row number in the sheet (the header is row 1) and ``cells`` maps each
header to the cell's text; a column without a header is named after its
place.  A requested sheet that a workbook lacks fails the job.  Empty cells are absent from the map.  Numbers
are rendered as text the way spreadsheet readers render them (whole numbers
without ``.0``), date-formatted numbers as ``YYYY-MM-DD HH:MM:SS``.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Callable, Container, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import batched
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The decoder runs in executor Python workers; ship this module's code with
# the job so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_ROWS_SCHEMA = "workbook string, sheet string, sheet_row bigint, cells map<string,string>"

# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_DATE_CODE = re.compile(r"[dmyhs]")
# Bytes of a sheet that are parsed at a time.
_PIECE = 1 << 16


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text_of(element) -> str:
    """Concatenated ``<t>`` texts of a string item, phonetic runs left out."""
    parts = []
    for child in element:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            parts += [t.text or "" for t in child if _local(t.tag) == "t"]
    return "".join(parts)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


class _Known(dict):
    """Results of ``find``, which is called once for each key."""

    def __init__(self, find: Callable[[str], object]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str):
        value = self[key] = self.find(key)
        return value


class _Workbook:
    """The parts of one workbook archive that decoding cells needs."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        book = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        self.date1904 = any(
            _local(e.tag) == "workbookPr" and e.get("date1904") in ("1", "true") for e in book.iter()
        )
        rels = ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter() if _local(r.tag) == "Relationship"}
        self.sheets: list[tuple[str, str]] = []
        for e in book.iter():
            if _local(e.tag) == "sheet":
                rid = next(v for k, v in e.attrib.items() if _local(k) == "id")
                target = targets[rid].lstrip("/")
                self.sheets.append((e.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
        self.strings: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(self.zip.read("xl/sharedStrings.xml"))
            self.strings = [_text_of(si) for si in sst if _local(si.tag) == "si"]
        self.date_styles: set[int] = set()
        if "xl/styles.xml" in names:
            styles = ElementTree.fromstring(self.zip.read("xl/styles.xml"))
            custom = {}
            for e in styles.iter():
                if _local(e.tag) == "numFmt":
                    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", e.get("formatCode", "").lower())
                    custom[int(e.get("numFmtId"))] = bool(_DATE_CODE.search(code))
            for section in styles:
                if _local(section.tag) == "cellXfs":
                    for i, xf in enumerate(x for x in section if _local(x.tag) == "xf"):
                        fid = int(xf.get("numFmtId", "0"))
                        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                            self.date_styles.add(i)

    def serial_date(self, serial: float) -> str:
        if self.date1904:
            base = datetime(1904, 1, 1)
        else:
            # Serial 60 is the spreadsheet's non-existent 1900-02-29.
            base = datetime(1899, 12, 30) if serial >= 61 else datetime(1899, 12, 31)
        moment = base + timedelta(days=serial)
        moment = moment.replace(microsecond=0) + timedelta(seconds=round(moment.microsecond / 1e6))
        return moment.strftime("%Y-%m-%d %H:%M:%S")

    def cell_text(self, kind: str, style: str, value: str) -> str:
        """The text of a cell whose value isn't written inline, by its type and style."""
        if kind == "s":
            return self.strings[int(value)]
        if kind in ("str", "e"):
            return value
        if kind == "b":
            return "True" if value.strip() == "1" else "False"
        if kind == "d":
            return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S")
        number = float(value)
        if int(style) in self.date_styles:
            return self.serial_date(number)
        if number.is_integer() and abs(number) < 1e16:
            return str(int(number))
        return repr(number)

    def target(self, sheet: str) -> str | None:
        """Where the archive keeps a sheet, if it has it."""
        return dict(self.sheets).get(sheet)

    def rows(
        self, target: str, choose: Callable[[dict[int, str]], Container[int]] | None = None
    ) -> Iterator[tuple[int, dict[int, str]]]:
        """``(sheet_row, {column index: text})`` for each row.

        ``choose`` gets the first row and names the columns to decode in all others.
        The parser calls back for each element as it passes, so no tree of the
        sheet is built; a row is complete once the next one starts.
        """
        tags = _Known(lambda tag: tag.rpartition(":")[2])
        columns = _Known(_column_index)
        parser = expat.ParserCreate()
        rows: list[tuple[int, dict[int, str]]] = []
        cells: dict[int, str] = {}
        text: list[str] = []
        number, position, kind, style = 0, -1, "n", "0"
        wanted: Container[int] | None = None
        # The element that holds the current cell's text, if that is decoded.
        holder: str | None = None

        def start(tag: str, attributes: dict[str, str]) -> None:
            nonlocal cells, number, position, kind, style, wanted, holder
            tag = tags[tag]
            if tag == holder:
                text.clear()
                parser.EndElementHandler = end
            elif tag == "c":
                ref = attributes.get("r")
                position = columns[ref.rstrip("0123456789")] if ref else position + 1
                kind = attributes.get("t", "n")
                if wanted is not None and position not in wanted:
                    holder = None
                elif kind == "inlineStr":
                    holder = "t"
                else:
                    holder, style = "v", attributes.get("s", "0")
            elif tag == "row":
                if number and wanted is None and choose is not None:
                    wanted = choose(cells)
                number, position, holder, cells = int(attributes.get("r", number + 1)), -1, None, {}
                rows.append((number, cells))
            elif tag == "rPh":
                # How to pronounce the text before it; not part of the text.
                holder = None

        def end(_: str) -> None:
            parser.EndElementHandler = None
            value = "".join(text)
            if value and kind != "inlineStr":
                value = self.cell_text(kind, style, value)
            if value:
                # Rich text comes in several runs.
                cells[position] = cells[position] + value if position in cells else value

        parser.buffer_text = True
        parser.StartElementHandler = start
        parser.CharacterDataHandler = text.append
        with self.zip.open(target) as stream:
            while piece := stream.read(_PIECE):
                parser.Parse(piece)
                yield from rows[:-1]
                del rows[:-1]
        parser.Parse(b"", True)
        yield from rows


def _column_names(cells: dict[int, str]) -> dict[int, str]:
    """A name of its own for each headed column; a repeated header gets ``.1``, ``.2`` and so on."""
    names: dict[int, str] = {}
    for i, text in sorted(cells.items()):
        name, repeats = text, 0
        while name in names.values():
            repeats += 1
            name = f"{text}.{repeats}"
        names[i] = name
    return names


def workbook_rows(
    name: str,
    content: bytes,
    sheets: Sequence[str] | None = None,
    batch_rows: int = 10_000,
) -> Iterator[pd.DataFrame]:
    """Decode one workbook into batches of ``CELL_ROWS_SCHEMA`` rows."""
    book = _Workbook(content)
    absent = set(sheets or ()) - {sheet for sheet, _ in book.sheets}
    if absent:
        raise ValueError(f"{name} has no sheet {', '.join(sorted(absent))}")
    for sheet, target in book.sheets:
        if sheets is not None and sheet not in sheets:
            continue
        header: dict[int, str] | None = None
        batch: list[tuple] = []
        for number, cells in book.rows(target):
            if header is None:
                header = _column_names(cells)
                continue
            batch.append((name, sheet, number, {header.get(i, f"column {i + 1}"): v for i, v in cells.items()}))
            if len(batch) >= batch_rows:
                yield pd.DataFrame(batch, columns=["workbook", "sheet", "sheet_row", "cells"])
                batch = []
        if batch:
            yield pd.DataFrame(batch, columns=["workbook", "sheet", "sheet_row", "cells"])


def _workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )


def read_workbooks(
    spark: SparkSession,
    folder: str,
    sheets: Sequence[str] | None = None,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Every row of every sheet (or of ``sheets``) of the ``.xlsx`` files in ``folder``."""
    files = _workbook_files(spark, folder)
    wanted = list(sheets) if sheets is not None else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files_batch in batches:
            for path, content in zip(files_batch["path"], files_batch["content"]):
                yield from workbook_rows(path, content, wanted, batch_rows)

    return files.mapInPandas(decode, CELL_ROWS_SCHEMA)


def sheet_columns(
    name: str, content: bytes, sheet: str, columns: Sequence[str], required: Sequence[str] = (), batch_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """A sheet's rows as text, one field for each of ``columns``; other columns aren't decoded."""
    book = _Workbook(content)
    target = book.target(sheet)
    if target is None:
        raise ValueError(f"{name} has no sheet {sheet}")

    def asked(header: dict[int, str]) -> set[int]:
        return {place for place, c in _column_names(header).items() if c in columns}

    rows = book.rows(target, asked)
    _, header = next(rows, (1, {}))
    places = {c: place for place, c in _column_names(header).items()}
    order = [places.get(c) for c in columns]
    absent = [c for c in required if c not in places]
    if absent:
        raise ValueError(f"sheet {sheet} of {name} lacks required columns: {', '.join(absent)}")
    for batch in batched(rows, batch_rows):
        texts = [pa.array([cells.get(place) for _, cells in batch], pa.string()) for place in order]
        yield pa.record_batch(texts, list(columns))


def read_sheet(
    spark: SparkSession, folder: str, sheet: str, columns: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """One sheet of every ``.xlsx`` file in ``folder`` as a table of text ``columns``.

    Cells keep their text exactly; blank ones, and columns that a workbook
    lacks, are null.  A workbook without the sheet, or whose header lacks a
    ``required`` column, fails the job.
    """
    wanted, needed = list(columns), list(required)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for path, content in zip(files.column(0), files.column(1)):
                yield from sheet_columns(path.as_py(), content.as_py(), sheet, wanted, needed)

    schema = StructType([StructField(c, StringType()) for c in wanted])
    return _workbook_files(spark, folder).mapInArrow(decode, schema)


def sheet_table(rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Project sheet rows onto declared columns (absent cells become null)."""
    cols: list[Column | str] = list(keep)
    cols += [F.col("cells").getItem(c).alias(c) for c in columns]
    return rows.select(*cols)
