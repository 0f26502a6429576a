"""The plan from landed files: made-up workbooks and responses, some of them broken or in two places."""

import datetime as dt
import io
import json
import os
import shutil
import tempfile
import zipfile

import pytest

from restock import reports, schemas
from restock.plans.inputs import Inputs
from restock.plans.job import publish_landed
from restock.plans.landed import LandedInputs
from restock.sources.landed import files_in_folders
from restock.sources.window import ReportWindowError
from tests import builders
from tests.helpers import canon, data_dir

M = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
P = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
NOON, MIDNIGHT = dt.datetime(2021, 3, 31, 12), dt.datetime(2021, 3, 31)


def workbook(rows, first="Sheet1", second=None):
    """A workbook whose last sheet holds the rows; an empty sheet may stand before it."""
    def cell(column, row, value):
        at = f'r="{chr(65 + column)}{row}"'
        if isinstance(value, dt.datetime):
            return f'<c {at} s="1"><v>{(value - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)}</v></c>'
        if isinstance(value, (int, float)):
            return f"<c {at}><v>{value}</v></c>"
        return f'<c {at} t="inlineStr"><is><t>{value}</t></is></c>'

    body = "".join(f'<row r="{i}">' + "".join(cell(j, i, v) for j, v in enumerate(row) if v is not None) + "</row>"
                   for i, row in enumerate(rows, 1) if any(v is not None for v in row))
    sheets = [(first, "")] * bool(second) + [(second or first, body)]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f"<workbook {M} {R}><sheets>" + "".join(
            f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>' for i, (name, _) in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {P}>" + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet {M}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, (_, content) in enumerate(sheets):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {M}><sheetData>{content}</sheetData></worksheet>")
    return out.getvalue()


def sales(*lines, headers=("Item", "Quantity", "Invoice Date")):
    return workbook([headers, *lines])


WINDOW = workbook([["StartDate YYYY-MM-DD", "EndDate YYYY-MM-DD"], [dt.datetime(2021, 1, 1), MIDNIGHT]], "Read me", "Sheet1")
ITEMS = json.dumps({"Items": [builders.item("23-1", "Lamp", 7), builders.item("23-2", "Rug", 5)]}).encode()
ORDERS = json.dumps({"Items": [{"UID": "u", "Number": "77", "Lines": [
    {"RowID": 1, "Type": "Transaction", "BillQuantity": 9.0, "Item": {"Number": "23-1", "UID": "x"}}]}]}).encode()
FILES = [
    ("history", "a.xlsx", "main", sales(["23-1", 10, "05/02/2021"], ["23-1", 1, "TBA"], ["23-1", 1, None])),
    # Columns in another order, a date with a time, and a newer main copy than the fallback one.
    ("recent", "b.xlsx", "main", sales([MIDNIGHT, "x", 4, "23-1"], [NOON, "x", 100, "23-1"],
                                       headers=("Invoice Date", "Customer", "Quantity", "Item"))),
    ("recent", "b.xlsx", "fallback", sales(["23-1", 1000, "01/02/2021"])),
    ("recent", "broken.xlsx", "main", sales(["23-2", 1000, "01/02/2021"])[:-40]),
    ("recent", "broken.xlsx", "fallback", sales(["23-2", 6, "01/02/2021"])),
    ("recent", "lost.xlsx", "main", b"cut"),
    ("recent", "lost.xlsx", "fallback", sales(["23-2", 1000, "01/02/2021"], headers=("Item", "Quantity", "Date"))),
    ("history", "only.xlsx", "fallback", sales(["23-2", 3, "28/02/2021"])),
    ("window", "w.xlsx", "main", WINDOW),
    ("watchlist", "p.xlsx", "main", workbook([["Note", "PurchaseOrderNumber"], [None, 77]], "Read me", "Sheet1")),
    ("items", "i.json", "main", ITEMS),
    ("orders", "o.json", "main", b'{"Items": ['),
    ("orders", "o.json", "fallback", ORDERS),
    ("notes", "n.txt", "main", b"hello"),
]


def inputs(spark, files):
    rows = [(i, kind, name, location, dt.datetime(2021, 4, 1), bytearray(content)) for i, (kind, name, location, content) in enumerate(files)]
    return LandedInputs(spark, spark.createDataFrame(rows, schemas.LANDED_FILES))


@pytest.mark.parametrize("windows", [[], [WINDOW, WINDOW]])
def test_nothing_is_written_without_one_window(spark, windows):
    root = tempfile.mkdtemp(prefix="landed-")
    files = [f for f in FILES if f[0] != "window"] + [("window", f"{i}.xlsx", "main", w) for i, w in enumerate(windows)]
    with pytest.raises(ReportWindowError):
        publish_landed(inputs(spark, files), root)
    assert os.listdir(root) == []


def test_files_in_folders(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    for kind, name, location, content in FILES:
        os.makedirs(f"{root}/{location}/{kind}", exist_ok=True)
        with open(f"{root}/{location}/{kind}/~$ {name}", "wb") as f:
            f.write(content)
    found = files_in_folders(spark, f"{root}/main", f"{root}/fallback")
    rows = sorted((r.kind, r.name[3:], r.location, bytes(r.content)) for r in found.collect())
    assert rows == sorted(FILES)
    assert files_in_folders(spark, f"{root}/none").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_files_hold_what_the_tables_hold(spark, folder):
    path = data_dir(folder)
    landed = LandedInputs(spark, spark.read.schema(schemas.LANDED_FILES).parquet(f"{path}/landed_files.parquet"))
    tables = Inputs(spark, path)
    assert landed.window == tables.window
    for read in (lambda i: i.stock(), lambda i: i.quote_lines(), lambda i: i.po_quantities()):
        assert canon(read(landed).collect()) == canon(read(tables).collect())


def test_missing_tables_are_read_from_the_fallback_folder(spark):
    main, fallback = (builders.write_folder(spark, item_pages=[builders.pages([builders.item("23-1", name, 7)])]) for name in ("New", "Old"))
    shutil.move(f"{main}/item_pages.parquet", f"{main}/moved")
    assert [r.item_name for r in Inputs(spark, main, fallback_dir=fallback).stock().collect()] == ["Old"]
    assert [r.item_name for r in Inputs(spark, fallback, fallback_dir=main).stock().collect()] == ["Old"]
    with pytest.raises(FileNotFoundError):
        Inputs(spark, main, fallback_dir=main).stock()


def test_registered_report(spark):
    plan = reports.plan_from_landed_files(spark, data_dir("sf0.001"))
    assert plan.count() > 0 and plan.columns == reports.replenishment_plan(spark, data_dir("sf0.001")).columns
