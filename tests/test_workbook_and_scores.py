"""Workbook decoding, anomaly scores against a direct computation, segmentation shape."""

import datetime as dt
import io
import os
import statistics
import tempfile
import zipfile

import pytest

from restock import reports, schemas
from restock.operators.anomalies import sales_line_anomalies
from restock.sources.workbook import decode_workbook, read_workbooks, sheet_rows
from tests.builders import sale
from tests.helpers import data_dir

M = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
P = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _workbook(sheet_rows_xml: str, shared: list[str]) -> bytes:
    """A made-up workbook: first sheet in a non-default part name, with shared strings."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {M} {R}><sheets><sheet name="Q" sheetId="3" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {P}><Relationship Id="rId7" Type="ws" Target="worksheets/quotes.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {M}>{sst}</sst>")
        z.writestr("xl/worksheets/quotes.xml", f"<worksheet {M}><sheetData>{sheet_rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


ROWS = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="E3"><v>804</v></c><c r="F3" t="inlineStr"><is><t>Quote</t></is></c>'
        '<c r="G3"><v>0.5</v></c><c r="H3" t="b"><v>1</v></c><c r="M3"><v>9</v></c></row>'
        '<row r="4"><c r="C4" t="str"><v>=x</v></c><c r="D4"/></row>')


def test_decode_workbook():
    rows = list(decode_workbook(_workbook(ROWS, ["Quotes Report", "SUP031"]), "r9", 11))
    assert rows[0] == ("r9", 1, "Quotes Report", *[None] * 11)
    assert rows[1] == ("r9", 3, None, "SUP031", None, None, "804", "Quote", "0.5", "TRUE", None, None, None, [None, "9"])
    assert rows[2] == ("r9", 4, None, None, "=x", None, *[None] * 8)


def test_dates_and_named_sheets():
    buf = io.BytesIO(_workbook('<row r="2"><c r="A2" s="1"><v>44197</v></c><c r="B2" s="2"><v>44197.5</v></c>'
                               '<c r="C2" s="3"><v>44197</v></c></row>', []))
    with zipfile.ZipFile(buf, "a") as z:
        z.writestr("xl/styles.xml", f'<styleSheet {M}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm"/>'
                                    '<numFmt numFmtId="171" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
                                    '<xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
    assert list(sheet_rows(buf.getvalue(), "Q")) == [(2, ["01/01/2021", "01/01/2021", "44197"])]
    with pytest.raises(ValueError):
        list(sheet_rows(buf.getvalue(), "Other"))


def test_read_workbooks_folder(spark):
    d = tempfile.mkdtemp(prefix="wb-")
    for rid in ["a", "b"]:
        with open(os.path.join(d, f"{rid}.xlsx"), "wb") as fh:
            fh.write(_workbook(ROWS, ["Quotes Report", "SUP031"]))
    with open(os.path.join(d, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    df = read_workbooks(spark, d)
    assert df.schema.fieldNames()[:3] == ["report_id", "row_no", "c0"]
    got = sorted((r.report_id, r.row_no) for r in df.collect())
    assert got == [("a", 1), ("a", 3), ("a", 4), ("b", 1), ("b", 3), ("b", 4)]


def test_anomaly_scores(spark):
    # made-up lines: one item with a wild quantity and a back-posted line
    qty = [2.0, 3.0, 2.0, 4.0, 3.0, 2.0, 250.0]
    rows = [sale("23-A", q, dt.datetime(2024, 7, 1 + i), price=10.0, posted=dt.datetime(2024, 7, 2 + i))
            for i, q in enumerate(qty)]
    rows.append(sale("23-A", 3.0, dt.datetime(2024, 7, 20), price=10.0, posted=dt.datetime(2024, 7, 10)))
    sales = (spark.createDataFrame(rows, schemas.INVOICE_RECENT)
             .selectExpr("'recent' AS source", "*"))
    got = {(r.quantity, r.invoice_date.day): r for r in sales_line_anomalies(sales).collect()}
    values = qty + [3.0]
    med = statistics.median(values)
    mad = statistics.median([abs(v - med) for v in values])
    wild = got[(250.0, 7)]
    assert abs(wild.quantity_z - 0.6745 * (250.0 - med) / mad) < 1e-9
    assert wild.is_outlier and not got[(2.0, 1)].is_outlier
    assert got[(3.0, 20)].posted_before_invoice and got[(3.0, 20)].is_outlier
    assert got[(2.0, 1)].price_z is None  # no spread in price: no score


def test_segmentation_assigns_every_item(spark):
    d = data_dir("sf0.001")
    seg = reports.item_segmentation(spark, d).collect()
    items = {r.item for r in reports.returns_rate(spark, d).collect()}
    assert {r.item for r in seg} == items
    assert {r.segment for r in seg} <= set(range(4))
