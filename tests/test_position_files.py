"""Yearly position files: exported records and workbooks under standard column names."""

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicledger.config import FiscalCalendar
from civicledger.plans import position_files
from civicledger.sinks.publish import read_bundle_table
from civicledger.sources import workbook
from tests.compare import assert_same

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
KEYS = ["export_row_id", "fy"]


def archive(rows: str, shared: str) -> bytes:
    """A made-up workbook with a notes sheet before the positions."""
    files = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets><sheet name="Notes" r:id="a"/>'
                           '<sheet name="Jobs" r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="a" Target="worksheets/n.xml"/><Relationship Id="b" Target="/xl/worksheets/j.xml"/>'
            "</Relationships>",
        "xl/worksheets/n.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
        "xl/worksheets/j.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {MAIN}>{shared}</sst>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return out.getvalue()


def test_records_follow_their_own_headers(spark):
    # Made-up records: other order and spelling, a short record, empty and unreadable cells, no headers.
    rows = [(1, 2021, ["Notes", "Agency ID ", "Job  Number", "SI ID Name", ""], ["x", "12", "007", "Full", None]),
            (2, 2025, ["SERVICE ID", "Service Name", "agency id", "SI NAME"], ["3", " Roads ", "n/a"]),
            (3, 2025, None, None), (4, 2025, ["FUNDING", "Funding"], ["", "Funded"])]
    df = spark.createDataFrame(rows, "export_row_id long, fy int, headers array<string>, cells array<string>")
    got = {r.export_row_id: r for r in workbook.position_records(df, KEYS, workbook.POSITION_COLUMNS).collect()}
    assert (got[1].agency_id, got[1].job_number, got[1].si_name, got[1].program_id) == (12, "007", "Full", None)
    assert (got[2].agency_id, got[2].program_id, got[2].program_name, got[2].si_name) == (None, 3, " Roads ", None)
    assert set(got[3][2:]) == {None} and got[4].funding is None


def test_every_given_export_value_is_found(spark, sf_small):
    df = spark.read.parquet(os.path.join(sf_small, "roster_exports.parquet"))
    got = {r.export_row_id: r for r in workbook.exported_positions_job(spark, sf_small).collect()}
    rows = df.collect()
    assert len(rows) == len(got)
    for row in rows:
        cells = {" ".join(h.split()).lower(): c or None for h, c in zip(row.headers, row.cells) if h}
        assert got[row.export_row_id].job_number == cells.get("job number")
        program = cells.get("program id", cells.get("service id"))
        assert got[row.export_row_id].program_id == (program and int(program))


def test_workbook_cells(spark):
    # Shared, formatted and inline text, a formula, a text for a salary, a skipped cell, and an empty row.
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is>'
            '<t xml:space="preserve">Start  Date</t></is></c></row>'
            '<row r="2"><c r="A2"><f>1+1</f><v>41659.790000000001</v></c><c r="B2" t="s"><v>2</v></c>'
            '<c r="D2" s="1"><v>36526</v></c></row><row r="3"/>'
            '<row r="5"><c r="A5" t="inlineStr"><is><t>TBD</t></is></c><c r="B5" t="inlineStr"><is>'
            '<t xml:space="preserve"> a &amp; b </t></is></c></row>')
    shared = ('<si><t xml:space="preserve">SALARY</t></si><si><t>Agency Name</t></si>'
              "<si><r><t>Pub</t></r><r><rPr><b/></rPr><t>lic</t></r></si>")
    book = archive(rows, shared)
    books = spark.createDataFrame(
        [(1, 2024, "a", "Jobs", book), (2, 2024, "b", "Absent", book), (3, 2024, "c", None, book),
         (4, 2024, "d", None, book[:300]), (5, None, None, None, None)],
        "workbook_id long, fy int, file_name string, sheet_name string, content binary")
    got = {(r.workbook_id, r.sheet_row): r for r in workbook.scan_workbooks(books).collect()}
    assert set(got) == {(1, 2), (1, 5)}
    assert (got[1, 2].annual_salary, got[1, 2].agency_name) == (Decimal("41659.79"), "Public")
    assert got[1, 2].start_date == dt.date(2000, 1, 1)
    assert (got[1, 5].annual_salary, got[1, 5].agency_name, got[1, 5].start_date) == (None, " a & b ", None)
    bare = archive(rows.replace(' r="A', ' x="').replace(' r="B', ' x="').replace(' r="D', ' x="'), shared)
    unplaced = workbook.scan_workbooks(books.limit(1).withColumn("content", F.lit(bare)))
    assert [r.agency_name for r in unplaced.orderBy("sheet_row").collect()] == ["Public", " a & b "]
    assert {r.workbook_id: r.problem for r in workbook.rejected_workbooks(books).collect()} == {
        2: "no_such_sheet", 4: "unreadable", 5: "unreadable"}


def test_large_workbook(spark):
    """Texts are looked up by number, so time and memory follow the rows. All positions are made up."""
    def book(rows):
        cells = "".join(f'<row r="{i + 2}"><c r="A{i + 2}" t="s"><v>{i % 5000 + 2}</v></c><c r="B{i + 2}" t="s"><v>{i + 2}</v></c></row>'
                        for i in range(rows))
        return archive('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>' + cells,
                       "<si><t>Program Name</t></si><si><t>Job Number</t></si>"
                       + "".join(f"<si><t>{i:08d}</t></si>" for i in range(rows)))

    books = spark.createDataFrame([(1, 2024, "a", "Jobs", book(100_000)), (2, 2024, "b", "Jobs", book(10))],
                                  "workbook_id long, fy int, file_name string, sheet_name string, content binary")
    got = workbook.scan_workbooks(books)
    assert got.count() == 100_010
    assert got.filter("cast(job_number AS int) != sheet_row - 2 OR cast(program_name AS int) != (sheet_row - 2) % 5000").isEmpty()


def test_damaged_sheet_gives_no_records(spark):
    """XML that breaks off after some rows: the workbook is reported and none of its rows is used."""
    row = '<row r="{0}"><c r="A{0}" t="inlineStr"><is><t>Job Number</t></is></c></row>'
    broken = archive("".join(row.format(i) for i in range(1, 3000)) + "<row", "")
    books = spark.createDataFrame([(1, 2024, "a", "Jobs", broken)],
                                  "workbook_id long, fy int, file_name string, sheet_name string, content binary")
    assert workbook.scan_workbooks(books).isEmpty()
    assert [r.problem for r in workbook.rejected_workbooks(books).collect()] == ["unreadable"]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_header_report_against_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(position_files.header_report_job(spark, data), data, position_files.HEADER_REPORT_SQL)


def test_header_report_suggests_missing_columns(spark):
    # Made-up headers: misspelt, repeated, none at all, too far from any column.
    rows = [(1, 2024, ["Agency ID", "Jb Nubmer", "Fundng", "Fundng", None], ["1", "2", "", "x", "y"]),
            (2, 2024, ["Agency ID", "fund  i", "Remarks"], ["", None])]
    df = spark.createDataFrame(rows, "export_row_id long, fy int, headers array<string>, cells array<string>")
    got = position_files.header_report(df).collect()
    found = {r.header: (r.status, r.records, r.filled, r.suggestion) for r in got if r.status != "missing"}
    assert found == {"Agency ID": ("known", 2, 1, None), "Jb Nubmer": ("unknown", 1, 1, None), "Fundng": ("unknown", 1, 1, "funding"),
                     None: ("unknown", 1, 1, None), "fund  i": ("unknown", 1, 0, "fund_id"), "Remarks": ("unknown", 1, 0, None)}
    assert {r.column_name for r in got if r.status == "missing"} == set(workbook.POSITION_COLUMNS) - {"agency_id"}


def test_workbook_summary_against_plain_counts(spark, sf_small, scratch):
    out = position_files.position_workbook_summary_job(spark, sf_small, 2023, scratch)
    cal = FiscalCalendar(2023)
    counts = {}
    for r in workbook.scan_workbooks_job(spark, sf_small).collect():
        if (r.fy in cal.years and r.job_number is not None and r.si_name not in (None, "PPT (Perm PT)")
                and (r.fy == 2023 or r.funding == "Funded")):
            key = r.agency_id, r.agency_name, r.program_id, r.program_name
            column = f"{'general_fund' if r.fund_id == 1001 else 'other_funds'}_{r.fy}"
            counts.setdefault(key, dict.fromkeys(out.columns[4:], 0))[column] += 1
    assert {tuple(r)[:4]: dict(zip(out.columns[4:], tuple(r)[4:])) for r in out.collect()} == counts
    rejected = {r.workbook_id for r in read_bundle_table(spark, scratch, "rejected_workbooks").collect()}
    assert rejected == {r.workbook_id for r in workbook.rejected_workbooks_job(spark, sf_small).collect() if r.fy in cal.years}
