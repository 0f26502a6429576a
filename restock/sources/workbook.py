"""Bulk ingestion of spreadsheet workbooks (.xlsx) into a grid table.

Each workbook is read by one task (`binaryFile`), one of its sheets decoded row by
row with the standard library (an .xlsx file is a zip of XML parts), and emitted as
rows of (report_id, row_no, c0 .. c{n-1}, more) with cell text.  Row numbers
are the sheet's own, so the order that gives the report its meaning survives.
Work is parallel across files; convert a folder once and query the table.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
ROWS_AT_ONCE = 10_000
DATE_TEXT = "%d/%m/%Y"
_REF = re.compile(r"([A-Z]+)(\d+)")


def grid_schema(n_cols: int) -> T.StructType:
    return T.StructType([T.StructField("report_id", T.StringType()), T.StructField("row_no", T.LongType())]
                        + [T.StructField(f"c{i}", T.StringType()) for i in range(n_cols)]
                        + [T.StructField("more", T.ArrayType(T.StringType()))])


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(z: zipfile.ZipFile, wb: ET.Element, name: str | None) -> str:
    """The part that holds the sheet called `name`, or the first sheet."""
    sheet = next((s for s in wb.findall("m:sheets/m:sheet", _NS) if name in (None, s.get("name"))), None)
    if sheet is None:
        raise ValueError(f"workbook has no sheet {name or ''}".rstrip())
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook does not tell where its sheet is")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _number_text(v: str) -> str:
    """Numbers as the sheet shows them in general format: 12.0 -> '12', 0.5 -> '0.5'."""
    f = float(v)
    return str(int(f)) if f.is_integer() and abs(f) < 1e15 else repr(f)


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell styles that show a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("m:numFmts/m:numFmt", _NS)}
    # Quoted text, colours and conditions in a format are no date parts.
    dates = {i for i, code in own.items() if re.search("[dy]", re.sub(r'"[^"]*"|\[[^]]*\]|\\.', "", code.lower()))}
    # 14 to 17 and 22 are the built-in date formats.
    dates |= {14, 15, 16, 17, 22} - own.keys()
    return {i for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def _cell(c: ET.Element, shared: list[str], dates: set[int], day_zero: dt.datetime) -> str | dt.datetime | None:
    kind, v = c.get("t"), c.find("m:v", _NS)
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t")) or None
    if v is None or not v.text:
        return None
    if kind == "s":
        return shared[int(v.text)] or None
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in ("str", "e"):
        return v.text
    if int(c.get("s", 0)) in dates:
        # Days are stored as fractions; whole milliseconds are what they stand for.
        return day_zero + dt.timedelta(milliseconds=round(float(v.text) * 86_400_000))
    return _number_text(v.text)


def sheet_cells(data: bytes, sheet: str | None = None) -> Iterator[tuple[int, list[str | dt.datetime | None]]]:
    """Row number and all cells of each row of a sheet (the first one by default), read row by row.

    Cells are text, but for dates; blank ones are None, and a row ends with its last cell.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    shared, dates, wb = _shared_strings(z), _date_styles(z), ET.fromstring(z.read("xl/workbook.xml"))
    settings = wb.find("m:workbookPr", _NS)
    late = settings is not None and settings.get("date1904") in ("1", "true")
    day_zero = dt.datetime(1904, 1, 1) if late else dt.datetime(1899, 12, 30)
    with z.open(_sheet_path(z, wb, sheet)) as part:
        for _, row in ET.iterparse(part):
            if row.tag != f"{{{_NS['m']}}}row":
                continue
            cells: list[str | dt.datetime | None] = []
            for c in row.findall("m:c", _NS):
                if m := _REF.fullmatch(c.get("r", "")):
                    j = _col_index(m.group(1))
                    cells += [None] * (j + 1 - len(cells))
                    cells[j] = _cell(c, shared, dates, day_zero)
            yield int(row.get("r")), cells
            row.clear()


def sheet_rows(data: bytes, sheet: str | None = None) -> Iterator[tuple[int, list[str | None]]]:
    """As `sheet_cells`, with dates as dd/mm/yyyy text."""
    for row_no, cells in sheet_cells(data, sheet):
        yield row_no, [c.strftime(DATE_TEXT) if isinstance(c, dt.datetime) else c for c in cells]


def decode_workbook(data: bytes, report_id: str, n_cols: int, sheet: str | None = None) -> Iterator[tuple]:
    """Rows of a sheet as (report_id, row_no, n_cols cells, list of the cells after them or None)."""
    for row_no, cells in sheet_rows(data, sheet):
        yield report_id, row_no, *(cells + [None] * n_cols)[:n_cols], cells[n_cols:] or None


def read_workbooks(spark: SparkSession, folder: str, n_cols: int = 11, glob: str = "*.xlsx",
                   sheet: str | None = None) -> DataFrame:
    """Grid table of one sheet of every workbook in `folder` (the first sheet by default).

    report_id is the file's path below `folder` without extension, so equal names in two
    subfolders stay apart.  Cells after the first `n_cols` are in the list `more`.
    """
    schema = grid_schema(n_cols)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    # Paths come back with a scheme, which `folder` may lack.
    root = re.sub(r"^[a-z0-9]+:/*", "/", folder).rstrip("/") + "/"

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = decode_workbook(bytes(content), (path.partition(root)[2] or path).rsplit(".", 1)[0], n_cols, sheet)
                while chunk := list(islice(rows, ROWS_AT_ONCE)):
                    yield pd.DataFrame(chunk, columns=schema.fieldNames())

    return files.mapInPandas(decode, schema)
