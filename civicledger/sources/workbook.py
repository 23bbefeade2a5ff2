"""Yearly position files: spreadsheet workbooks and exported records.

Both carry each year's own headers ('Job  Number', 'JOB NUMBER'; 'Program ID',
'Service ID'), in varying order. A record's cells are looked up by the standard
name of their header, so the years end up in one table with declared types.

A workbook is a zip archive of XML files, in which cells name most texts by number.
Python reads the wanted sheet row by row and looks the texts up, so a task holds the
texts of one workbook and some of its rows; Spark names, types and counts the records.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.sources.tables import table_path

#: Headers that do not give the standard name by themselves, folded.
HEADER_NAMES = {"si_id_name": "si_name", "service_id": "program_id", "service_name": "program_name",
                "salary": "annual_salary"}
POSITION_COLUMNS = {"agency_id": "bigint", "agency_name": "string", "program_id": "bigint", "program_name": "string",
                    "fund_id": "bigint", "job_number": "string", "funding": "string", "si_name": "string"}
PAY_COLUMNS = {"annual_salary": "decimal(18,2)", "start_date": "date"}

#: Records that a workbook hands on at a time.
RECORDS = 1000
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def standard_name(header: Column) -> Column:
    """The standard column name of a header as spelled in some year's file."""
    folded = F.btrim(F.regexp_replace(F.lower(header), "[^0-9a-z]+", "_"), F.lit("_"))
    return reduce(lambda name, pair: F.when(folded == pair[0], pair[1]).otherwise(name), HEADER_NAMES.items(), folded)


def typed(cell: Column, kind: str) -> Column:
    """A cell's text as a value; empty text and text of another type are NULL."""
    cell = F.when(cell != "", cell)
    if kind == "date":
        # Workbooks count days from the end of 1899.
        return F.date_add(F.lit("1899-12-30").cast("date"), cell.try_cast("double").try_cast("int"))
    return cell.try_cast("decimal(22,2)").try_cast(kind) if kind == "bigint" else cell.try_cast(kind)


def position_records(records: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """``keys`` and the declared columns of records given as ``headers`` and ``cells``.

    A column whose header is absent, or whose cell the record lacks, is NULL. Of two
    headers with one standard name, the first counts.
    """
    named = records.withColumn("headers", F.transform("headers", standard_name))
    return named.select(*keys, *[
        typed(F.get("cells", F.array_position("headers", F.lit(name)).cast("int") - 1), kind).alias(name)
        for name, kind in columns.items()])


class WorkbookError(ValueError):
    """Why a workbook gives no records: ``unreadable`` or ``no_such_sheet``."""


class Workbook:
    """The wanted sheet of a workbook, the first if none is named."""

    SHARED = "xl/sharedStrings.xml"

    def __init__(self, content: bytes, sheet_name: str | None):
        try:
            self.archive = zipfile.ZipFile(io.BytesIO(content))
            sheets = {s.get("name"): s.get(RELATION) for s in ElementTree.fromstring(
                self.archive.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet")}
            wanted = sheets.get(sheet_name) if sheet_name is not None else next(iter(sheets.values()), None)
            if wanted is None:
                raise WorkbookError("no_such_sheet")
            targets = {r.get("Id"): r.get("Target")
                       for r in ElementTree.fromstring(self.archive.read("xl/_rels/workbook.xml.rels"))}
            target = targets[wanted]
            self.sheet = target[1:] if target.startswith("/") else f"xl/{target}"
            # Both files are read to their ends first, so that a damaged workbook gives no records at all.
            for name in {self.sheet, self.SHARED} & {self.sheet, *self.archive.namelist()}:
                with self.archive.open(name) as file:
                    expat.ParserCreate().ParseFile(file)
        except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, expat.ExpatError, ElementTree.ParseError) as error:
            raise WorkbookError("unreadable") from error

    def elements(self, name: str, parent: str, child: str) -> Iterator[ElementTree.Element]:
        """The children of an element, one at a time; those before it are gone."""
        with self.archive.open(name) as file:
            for event, element in ElementTree.iterparse(file, ("start", "end")):
                tag = element.tag.rpartition("}")[2]
                if event == "start" and tag == parent:
                    holder = element
                elif event == "end" and tag == child:
                    yield element
                    holder.clear()

    def records(self) -> Iterator[tuple[int, list[str | None], list[str | None]]]:
        """Number, headers and cells of every row with a value, below the row of headers."""
        texts = [] if self.SHARED not in self.archive.namelist() else [
            plain_text(e) for e in self.elements(self.SHARED, "sst", "si")]

        def value(cell: ElementTree.Element) -> str | None:
            kind = cell.get("t")
            if kind == "inlineStr":
                inline = cell.find("{*}is")
                return None if inline is None else plain_text(inline)
            text = cell.findtext("{*}v")
            if kind != "s" or text is None:
                return text
            return texts[int(text)] if text.isdecimal() and int(text) < len(texts) else None

        headers = None
        for i, row in enumerate(self.elements(self.sheet, "sheetData", "row"), 1):
            cells: dict[str, str | None] = {}
            for j, cell in enumerate(row):
                # The column's letters; files may leave them out and give every cell instead.
                cells.setdefault((cell.get("r") or "").rstrip("0123456789") or str(j), value(cell))
            if headers is None:
                headers = cells
            elif any(cells.get(place) for place in headers):
                yield int(row.get("r") or i), list(headers.values()), [cells.get(place) for place in headers]


def plain_text(element: ElementTree.Element) -> str:
    """Plain text, or the joined pieces of formatted text."""
    plain = element.findtext("{*}t")
    return plain if plain is not None else "".join(t.text or "" for t in element.findall("{*}r/{*}t"))


def opened_workbooks(workbooks: DataFrame, records: bool = True) -> DataFrame:
    """The records of every readable workbook, with their ``headers`` and ``cells``, and
    one row with the ``problem`` of each other one. Without ``records``, problems only."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = pd.DataFrame({"workbook_id": [row.workbook_id], "fy": pd.array([row.fy], "Int32"),
                                      "file_name": [row.file_name]})
                try:
                    book = Workbook(row.content or b"", None if pd.isna(row.sheet_name) else row.sheet_name)
                except WorkbookError as error:
                    yield found.assign(sheet_row=pd.array([None], "Int32"), headers=None, cells=None, problem=str(error))
                    continue
                for piece in batched(book.records() if records else (), RECORDS):
                    yield found.merge(pd.DataFrame(piece, columns=["sheet_row", "headers", "cells"]), "cross").assign(problem=None)

    return workbooks.select("workbook_id", "fy", "file_name", "sheet_name", "content").mapInPandas(
        run, "workbook_id long, fy int, file_name string, sheet_row int, headers array<string>, cells array<string>, "
             "problem string")


def workbook_positions(opened: DataFrame) -> DataFrame:
    """The positions among ``opened_workbooks`` rows, under the standard column names."""
    return position_records(opened.filter("problem IS NULL"), ["workbook_id", "fy", "sheet_row"],
                            POSITION_COLUMNS | PAY_COLUMNS)


def workbook_problems(opened: DataFrame) -> DataFrame:
    """The workbooks among ``opened_workbooks`` rows that gave no records, with the reason."""
    return opened.filter("problem IS NOT NULL").select("workbook_id", "fy", "file_name", "problem")


def scan_workbooks(workbooks: DataFrame) -> DataFrame:
    """The positions in the wanted sheet of every readable workbook, one row per sheet row.

    The sheet's first row holds the headers. Rows without a value under a header are left
    out. ``rejected_workbooks`` lists the workbooks that cannot be read.
    """
    return workbook_positions(opened_workbooks(workbooks))


def rejected_workbooks(workbooks: DataFrame) -> DataFrame:
    """Workbooks that cannot be read or lack the named sheet, to be asked for again."""
    return workbook_problems(opened_workbooks(workbooks, records=False))


def scan_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_workbooks(spark.read.parquet(table_path(data_dir, "position_workbooks")))


def rejected_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_workbooks(spark.read.parquet(table_path(data_dir, "position_workbooks")))


def exported_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exported position records under the standard column names."""
    exports = spark.read.parquet(table_path(data_dir, "roster_exports"))
    return position_records(exports, ["export_row_id", "fy"], POSITION_COLUMNS)
