"""Landed JSON responses, the fallback reader, labels and the printed sheet layout."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from restock.functions.dates import date_stamp, month_label
from restock import reports
from tests.builders import item, pages, po, write_folder
from restock.sources.items import item_entries, read_item_responses
from restock.sources.orders import latest_documents, read_order_responses
from restock.sources.tables import read_first_available
from tests.builders import item


def test_item_json_responses(spark):
    d = tempfile.mkdtemp(prefix="json-")
    made_up = [item("23-1", "Lamp", 3), item("23-2", "Vase", 0, bin_=None, price=None)]
    for order in ["asc", "desc"]:
        with open(os.path.join(d, f"items_{order}.json"), "w") as fh:
            json.dump({"Items": made_up, "NextPageLink": None}, fh)
    pages = read_item_responses(spark, d)
    assert sorted(r.sort_order for r in pages.collect()) == ["asc", "desc"]
    e = item_entries(pages).collect()
    assert len(e) == 4
    vase = [r for r in e if r.number == "23-2"][0]
    assert vase.bin_present is False and vase.price_present is False and vase.on_hand == 0.0


def test_item_order_is_a_whole_word_of_the_path(spark):
    d = tempfile.mkdtemp(prefix="cascade-") + "/cascade"
    for name in ("page-desc", "plain"):
        os.makedirs(f"{d}/{name}")
        with open(f"{d}/{name}/1.json", "w") as f:
            f.write('{"Items": []}')
    got = [read_item_responses(spark, f"{d}/{name}").first().sort_order for name in ("page-desc", "plain")]
    assert got == ["desc", None]


def test_order_json_responses_are_stable(spark):
    d = tempfile.mkdtemp(prefix="json-")
    orders = [{"UID": "u1", "Number": "PO1", "Comment": None, "PromisedDate": "2024-01-02T00:00:00",
               "JournalMemo": "x", "ShippingMethod": "40FT", "Status": "Open",
               "Lines": [{"RowID": 1, "Type": "Transaction", "Description": "d", "BillQuantity": 5,
                          "Item": {"Number": "23-1", "UID": "i1"}}]}]
    with open(os.path.join(d, "po.json"), "w") as fh:
        json.dump({"Items": orders}, fh)
    a = read_order_responses(spark, d).collect()
    b = read_order_responses(spark, d).collect()
    assert [r.doc_id for r in a] == [r.doc_id for r in b]
    assert a[0].lines[0].BillQuantity == 5.0
    assert latest_documents(read_order_responses(spark, d)).count() == 1


def test_fallback_location(spark):
    d = tempfile.mkdtemp(prefix="fb-")
    spark.createDataFrame([("1", 2.0)], "invoice_no string, quantity double").write.parquet(f"{d}/second")
    df = read_first_available(spark, [f"{d}/missing", f"{d}/second"], "invoice_no string, quantity double")
    assert df.count() == 1
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [f"{d}/missing"], "invoice_no string")


def test_labels(spark):
    row = spark.range(1).select(month_label(F.lit(dt.datetime(2021, 3, 5))).alias("m"),
                                date_stamp(F.lit(dt.date(2027, 1, 10))).alias("s")).first()
    assert (row.m, row.s) == ("Mar-2021", "10012027")


def test_plan_rows_are_numbered_without_gathering_them(spark, capsys):
    quantities = (1.0, 1.05, 10.0, 9.0, -2.0, 1e10, None)
    d = write_folder(spark, item_pages=[pages([item("23-A", "Lamp", 1), item("23-A", "Lamp", 2)])],
                     po_watchlist=[(f"PO{i}", None) for i in range(3)],
                     po_documents=[po(i, f"u{i}", f"PO{i}", [("Transaction", "23-A", q) for q in quantities]) for i in range(3)],
                     report_window=[(dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 31))])
    plan = reports.replenishment_plan(spark, d).select("stock", "po_qty", F.to_json("po_qty").alias("text")).collect()
    want = {n: (r.stock, r.po_qty) for n, r in enumerate(sorted(plan, key=lambda r: (r.stock, r.text)), 1)}
    sheet = reports.plan_sheet(spark, d)
    orders = sheet.where("section = 'order'").groupBy("plan_row", "stock").agg(
        F.map_from_entries(F.collect_list(F.struct("header", "value"))).alias("po_qty"))
    assert len(want) == 2 * 7 ** 3 and {r.plan_row: (r.stock, r.po_qty) for r in orders.collect()} == want
    sheet.explain()
    made = capsys.readouterr().out.split("REPARTITION_BY_NUM")[0]
    assert "Generate explode" in made and "Window" not in made and "Join" not in made and "Sort" not in made
