"""Builds small landed-data folders from rows written in the tests (all values made up)."""

from __future__ import annotations

import datetime as dt
import tempfile

from restock import schemas

EMPTY = {name: [] for name in schemas.TABLES}


def item(number, name, stock, active=True, uid=None, price="$10.00", bin_="A01", barcode=None, bale="12"):
    val = (lambda v: None if v is None else {"Value": v})
    return {"UID": uid or f"U-{number}", "Number": number, "Name": name, "IsActive": active,
            "QuantityOnHand": float(stock), "QuantityCommitted": 0.0, "QuantityOnOrder": 0.0,
            "QuantityAvailable": float(stock), "CustomField1": val(bin_), "CustomField2": val(barcode),
            "CustomField3": val(bale), "CustomList2": val(price)}


def pages(items, order="asc", page_id=None, fetched=dt.datetime(2021, 4, 1, 8, 0)):
    return (page_id or f"p-{order}", fetched, order, 1, len(items), items)


def po(doc_id, uid, number, lines, fetched=dt.datetime(2021, 3, 1), status="Open",
       eta="2021-05-01T00:00:00", comment="01/02/2021", etd="15/03/2021", ship="40FT"):
    ls = [{"RowID": i + 1, "Type": t, "Description": "x", "BillQuantity": q,
           "Item": None if it is None else {"Number": it, "UID": f"U-{it}"}}
          for i, (t, it, q) in enumerate(lines)]
    return (doc_id, fetched, uid, number, comment, eta, etd, ship, status, ls)


def sale(item_, qty, when, invoice="0000000001", customer="C1", price=1.0, amount=None,
         rep="REP-01", posted=None):
    """One sales line; `when` is a datetime for the recent extract or dd/mm/yyyy text for history."""
    posted = posted or (when if isinstance(when, dt.datetime) else dt.datetime(2021, 6, 1))
    return (invoice, customer, item_, "desc", qty, price, amount if amount is not None else qty, when, rep, posted)


def quote_grid(report_id, body_rows):
    """A quote report: 11 preamble lines, then `body_rows` as 11-cell lists."""
    rows = [(report_id, i, "Quotes Report" if i == 1 else None, *[None] * 10) for i in range(1, 11)]
    rows.append((report_id, 11, "Item", "Supplier", "Purchase No.", "Date", "Quantity", "Status",
                 "Promised Date", "Supplier Inv No.", "Memo", "Comments", "Ship Via"))
    for j, cells in enumerate(body_rows):
        rows.append((report_id, 12 + j, *cells))
    return rows


def write_folder(spark, **tables) -> str:
    d = tempfile.mkdtemp(prefix="restock-data-")
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d
