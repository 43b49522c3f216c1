"""Ingest of CSV files, workbooks and Parquet tables with a declared schema."""

from __future__ import annotations

import os
import tempfile
import zipfile
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from fieldwork.plans.loading import ingest_job_extract, ingest_time_segments, ingest_workbooks
from fieldwork.session import table_path
from fieldwork.sources.ingest import SchemaMismatch, _cells, decode_sheet, ingest, load_extract
from fieldwork.sources.tables import Tables, latest_version, write_tables_together

SEGMENT_HEADER = "recordedAt,jobID,timeTypeID,timeType,startTime,endTime,latitude,longitude,workerID"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_parquet_tables_round_trip(spark):
    d = data_dir("odd")
    t = Tables(spark, d)
    assert_same_rows(_rows(ingest_job_extract(spark, d)), _rows(t.jobs))
    assert_same_rows(_rows(ingest_time_segments(spark, d)), _rows(t.time_segments))


def test_csv_by_name_keeps_values(spark):
    folder = tempfile.mkdtemp(prefix="fieldwork-csv-")
    path = os.path.join(folder, "segments.csv")
    # Made-up segment rows; columns in a different order than the table.
    with open(path, "w") as f:
        f.write(SEGMENT_HEADER + "\n")
        f.write("2026-02-01 10:00:00.123456,7,3, Work ,2026-02-01 08:00:00,,NaN,,11\n")
        f.write("2026-02-01 10:00:00.123456,7,3, Work ,2026-02-01 08:00:00,,NaN,,11\n")
        f.write("2026-02-02 09:00:00,8,1,En Route,2026-02-02 07:00:00,2026-02-02 07:30:00.000001,40.1,-109.5,12\n")
    df = load_extract(spark, path, "time_segments", "csv")
    rows = sorted(_rows(df), key=lambda r: r[0])
    assert len(rows) == 3
    assert rows[0][2] == " Work " and rows[0][4] is None and rows[0][5] is None and rows[0][6] is None
    assert rows[2][4].microsecond == 1
    assert rows[0][8].microsecond == 123456


def test_csv_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="fieldwork-csv-")
    path = os.path.join(folder, "segments.csv")
    with open(path, "w") as f:
        f.write("jobID,timeTypeID\n1,3\n")
    with pytest.raises(SchemaMismatch):
        load_extract(spark, path, "time_segments", "csv")


def test_csv_bad_type_fails_and_commits_nothing(spark, scratch):
    folder = tempfile.mkdtemp(prefix="fieldwork-csv-")
    path = os.path.join(folder, "segments.csv")
    with open(path, "w") as f:
        f.write(SEGMENT_HEADER + "\n")
        f.write("2026-02-01 10:00:00,seven,3,Work,2026-02-01 08:00:00,,,,11\n")
    out = os.path.join(scratch, "bad-load")
    with pytest.raises(PySparkException):
        ingest(spark, path, "time_segments", out, "csv")
    assert latest_version(spark, out) is None


def _workbook(path, header, rows):
    """Write a minimal workbook: one sheet, inline strings and numbers."""
    def cell(ref, value):
        if isinstance(value, (int, float)):
            return f'<c r="{ref}"><v>{value}</v></c>'
        if value is None:
            return ""
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'

    letters = "ABCDEFGHIJKLMNOP"
    body = []
    for i, r in enumerate([header] + rows, start=1):
        body.append(f'<row r="{i}">' + "".join(cell(f"{letters[j]}{i}", v) for j, v in enumerate(r)) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} {rel_ns}><sheets><sheet name="time and latlong" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")


def test_workbooks_decode_in_tasks(spark):
    folder = tempfile.mkdtemp(prefix="fieldwork-xlsx-")
    header = SEGMENT_HEADER.split(",")
    # Made-up rows; the second has a skipped endTime cell and a date serial.
    _workbook(
        os.path.join(folder, "a.xlsx"),
        header,
        [["2026-03-01 10:00:00", 5, 3, "work", "2026-03-01 08:00:00", "2026-03-01 09:00:00", 40.5, -109.25, 9]],
    )
    _workbook(
        os.path.join(folder, "b.xlsx"),
        header,
        [["2026-03-02 10:00:00", 6, 4, "Haul", 46082.5, None, None, None, 10]],
    )
    assert list(decode_sheet(open(os.path.join(folder, "b.xlsx"), "rb").read()))[1][5] is None
    df = load_extract(spark, os.path.join(folder, "*.xlsx"), "time_segments", "xlsx", sheet="time and latlong")
    rows = {r["jobID"]: r for r in df.collect()}
    assert rows[5]["timeType"] == "work" and rows[5]["latitude"] == 40.5
    assert rows[6]["endTime"] is None and rows[6]["startTime"].isoformat() == "2026-03-01T12:00:00"
    assert df.where(F.col("jobID").isNull()).count() == 0


def test_failed_workbooks_leave_both_tables(spark):
    """Made-up workbooks whose only sheet is the time sheet: jobs can't load from it, so neither table changes."""
    folder = tempfile.mkdtemp(prefix="fieldwork-xlsx-")
    row = ["2026-03-01 10:00:00", 5, 3, "a_x0009_b", "2026-03-01 08:00:00", None, None, None, 1e17]
    _workbook(os.path.join(folder, "a.xlsx"), SEGMENT_HEADER.split(","), [row])
    found = load_extract(spark, folder, "time_segments", "xlsx", sheet="time and latlong").first()
    assert found.timeType == "a\tb" and found.workerID == 10**17
    before = latest_version(spark, table_path(spark, "ingested", "workbooks"))
    with pytest.raises(PySparkException, match="lacks required columns"):
        ingest_workbooks(spark, folder)
    with pytest.raises(PySparkException, match="no sheet named"):
        load_extract(spark, folder, "time_segments", "xlsx", sheet="absent").collect()
    assert latest_version(spark, table_path(spark, "ingested", "workbooks")) == before


def test_tables_written_together_commit_together(spark, scratch):
    place = os.path.join(scratch, "pair")
    first = write_tables_together({"a": spark.range(2), "b": spark.range(3)}, place)
    assert latest_version(spark, place) == first
    failing = spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("x"))
    with pytest.raises(PySparkException):
        write_tables_together({"a": spark.range(5), "b": failing}, place)
    assert latest_version(spark, place) == first and spark.read.parquet(f"{first}/a").count() == 2


def test_every_kind_of_cell_is_read():
    # A made-up row, with parts in unusual order, cells left out and a reading aid beside its text.
    row = ElementTree.fromstring(
        '<row xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><c t="s"><v>1</v></c><extLst/>'
        '<c t="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r><rPh><t>aid</t></rPh></is></c><c t="b"><f>A1</f><v>1</v></c>'
        '<c t="str"><v>a_x0009_b</v></c><c r="G1"><v>1.5E3</v></c><c r="H1"/></row>'
    )
    assert _cells(row, ["no", "yes"]) == ["yes", "two runs", "true", "a\tb", None, None, "1500", None]
