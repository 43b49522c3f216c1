"""Loading job extracts and time-tracking sheets with a declared schema.

Extracts arrive as CSV files with a header, as workbooks (``.xlsx``), or as
Parquet tables. Every format is first read as text columns (or, for
Parquet, as stored) and then converted **by column name** to the declared
schema with strict casts: a missing column or a value that does not fit its
type fails the load, and since tables are written as versions that commit
only when complete, a failed load leaves no table behind. Values are not
trimmed, case-folded or normalised; empty cells and NaN become null.

Workbooks are zip archives of XML parts. They are read with Spark's
``binaryFile`` source and decoded inside tasks by ``mapInPandas``, one
workbook per task, so many workbooks decode in parallel across the cluster.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.sources.tables import REQUIRED_NOT_NULL, SCHEMAS, write_and_reload

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_ROW, _CELL, _VALUE, _INLINE, _T = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "is", "t"))
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Day zero of workbook date serial numbers (1900 date system).
_SERIAL_EPOCH = datetime(1899, 12, 30)
_SERIAL = re.compile(r"-?\d+(\.\d+)?")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_ROWS_PER_BATCH = 10_000


class SchemaMismatch(ValueError):
    """An input lacks a declared column."""


def _check_names(columns: Sequence[str], wanted: Sequence[str], source: str) -> None:
    missing = [name for name in wanted if name not in columns]
    if missing:
        raise SchemaMismatch(f"{source} lacks required columns: {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns by name and cast them strictly.

    A present value that does not convert (``'abc'`` as a number) raises
    instead of becoming null; NaN in floating columns becomes null; a column
    that must never be null fails the load when it holds a null.
    """
    _check_names(df.columns, schema.fieldNames(), source)
    required = set(REQUIRED_NOT_NULL.get(_schema_name(schema), []))
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(df.schema[field.name].dataType, T.StringType) and not isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(""), F.lit(None)).otherwise(c)
        if df.schema[field.name].dataType != field.dataType:
            # A present value that does not convert fails the load, whatever
            # the session's ANSI setting.
            converted = c.try_cast(field.dataType)
            bad = c.isNotNull() & converted.isNull()
            message = F.concat(F.lit(f"{source}: value does not fit {field.name}: "), c.cast("string"))
            c = F.when(bad, F.raise_error(message)).otherwise(converted)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c)
        if field.name in required:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"{source}: null in required column {field.name}"))
            ).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def _schema_name(schema: T.StructType) -> str:
    for name, s in SCHEMAS.items():
        if s == schema:
            return name
    return ""


def _csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The files under ``paths`` by their first line, found in one pass over all files."""
    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        "value",
    )
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    by_header: dict[str, list[str]] = {}
    for row in first.toLocalIterator():
        by_header.setdefault(row.header, []).append(row.file)
    return by_header


def read_csv_text(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None, multi_line: bool = True
) -> DataFrame:
    """CSV files with a header, every column as text, cells kept as written and empty ones null.

    Columns are matched by name, whatever their order in each file. With
    ``columns``, these are read and others ignored, and a file that lacks one
    fails the load; without, all files must have the same. Where no cell holds a
    line break, ``multi_line=False`` lets Spark split large files.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "FAILFAST")
    )
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = []
    for files in _csv_headers(spark, paths).values():
        part = reader.csv(files)
        if columns is not None:
            _check_names(part.columns, columns, files[0])
            part = part.select(*columns)
        parts.append(part)
    whole = reduce(DataFrame.unionByName, parts) if parts else reader.csv(paths)
    return whole.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in whole.columns))


# ---------------------------------------------------------------------------
# Workbooks


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _unescaped(text: str) -> str:
    """Workbooks write characters that XML can't hold as ``_xHHHH_``."""
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _text(el) -> str:
    """The text of a string, without the reading aids of phonetic runs."""
    if len(el) == 1 and el[0].tag == _T:
        return _unescaped(el[0].text or "")
    aids = {t for run in el.iter(f"{{{_NS['m']}}}rPh") for t in run}
    return _unescaped("".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t") if t not in aids))


def _sheet_part(archive: zipfile.ZipFile, sheet: str | None) -> str:
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise SchemaMismatch(f"workbook has no sheet named {sheet!r}")
    rel_id = chosen.get(f"{{{_REL_NS}}}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{_PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else posixpath.join("xl", target)
    raise SchemaMismatch(f"workbook sheet {chosen.get('name')!r} has no part")


def _number(text: str | None) -> str | None:
    """A number cell's digits, without the exponent or empty fraction that whole numbers may be stored with."""
    if text and "e" in text.lower():
        text = format(Decimal(text), "f")
    return text and text.removesuffix(".0")


def decode_sheet(content: bytes, sheet: str | None = None) -> Iterator[list[str | None]]:
    """Rows of one sheet as text cells; skipped cells are None.

    Shared strings, inline strings, booleans and numbers are read as the text
    the cell holds; numbers keep the digits stored in the file. Rows are parsed one
    by one, so a long sheet isn't held as a tree.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in archive.namelist():
            root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        with archive.open(_sheet_part(archive, sheet)) as part:
            for _, row in ElementTree.iterparse(part):
                if row.tag == _ROW:
                    yield _cells(row, shared)
                    row.clear()


def _cells(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    position = -1
    for c in row:
        if c.tag != _CELL:
            continue
        position += 1
        ref, kind, stored, inline = c.get("r"), c.get("t"), None, None
        # One look at each part: a search by path takes longer than all the rest.
        for part in c:
            if part.tag == _VALUE:
                stored = part.text
            elif part.tag == _INLINE:
                inline = part
        if kind == "s":
            value = None if stored is None else shared[int(stored)]
        elif kind == "inlineStr":
            value = None if inline is None else _text(inline)
        elif kind == "b":
            value = None if stored is None else ("true" if stored == "1" else "false")
        elif kind == "str":
            value = None if stored is None else _unescaped(stored)
        else:
            value = _number(stored)
        cells[_column_index(ref) if ref else position] = value
    return [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def _serial_to_iso(text: str) -> str:
    # A serial number is a binary fraction; its exact value is within a third of a microsecond.
    micros = round(Decimal(float(text)) * 86_400_000_000)
    return (_SERIAL_EPOCH + timedelta(microseconds=micros)).isoformat(sep=" ")


def read_workbooks_text(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, sheet: str | None = None
) -> DataFrame:
    """Workbook sheets as text columns named after the schema; ``sheet`` None is each first sheet.

    Each workbook is decoded in one task, and its rows leave the task in small
    batches. Timestamp cells stored as date serial numbers are turned into ISO
    text, so the strict cast reads them. Empty cells are null.
    """
    fields = [(f.name, isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))) for f in schema.fields]
    names = schema.fieldNames()
    out_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
    files = reader.load(paths if isinstance(paths, str) else list(paths)).select("path", "content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = decode_sheet(bytes(content), sheet)
                header = [h or "" for h in next(rows, [])]
                _check_names(header, names, path)
                places = [(name, header.index(name), is_time) for name, is_time in fields]
                while part := list(islice(rows, _ROWS_PER_BATCH)):
                    columns = {}
                    for name, i, is_time in places:
                        values = [row[i] or None if i < len(row) else None for row in part]
                        columns[name] = [_serial_to_iso(v) if v and _SERIAL.fullmatch(v) else v for v in values] if is_time else values
                    # A row without any value is formatting, not data.
                    yield pd.DataFrame(columns, dtype=object).dropna(how="all")

    return files.mapInPandas(decode, out_schema)


# ---------------------------------------------------------------------------
# Loads


def load_extract(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    fmt: str = "csv",
    sheet: str | None = None,
) -> DataFrame:
    """Read extract files of ``table`` in format ``csv``, ``xlsx`` or
    ``parquet`` and conform them to the declared schema (lazy)."""
    schema = SCHEMAS[table]
    if fmt == "csv":
        raw = read_csv_text(spark, paths, schema.fieldNames())
    elif fmt == "xlsx":
        raw = read_workbooks_text(spark, paths, schema, sheet)
    elif fmt == "parquet":
        raw = spark.read.parquet(paths if isinstance(paths, str) else list(paths))
    else:
        raise ValueError(f"unknown extract format: {fmt}")
    return conform(raw, schema, f"{table} extract")


def ingest(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    output: str,
    fmt: str = "csv",
    sheet: str | None = None,
) -> DataFrame:
    """Load extract files into a new version of the table at ``output``."""
    return write_and_reload(load_extract(spark, paths, table, fmt, sheet), output)
