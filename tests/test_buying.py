"""Buying reports against rows worked out by hand (all values are made up for the tests)."""

import datetime as dt

import pytest

from restock import reports
from restock.operators.baskets import item_pairs
from restock.operators.replay import replay
from tests.builders import item, pages, po, quote_grid, sale, write_folder

JAN, FEB = dt.datetime(2021, 1, 5), dt.datetime(2021, 2, 5)


def quote(supplier, day, promised, quantity="5"):
    return [None, supplier, "P1", day, quantity, "Quote", promised, "SQ-1", None, None, "20FT"]


def heading(number):
    return [None, number, *[None] * 9]


@pytest.fixture(scope="module")
def folder(spark):
    items = [item("23-A", "Lamp", 5), item("23-B", "Vase", 0), item("23-C", "Tray", 900), item("23-D", "Bowl", 1)]
    recent = [sale("23-A", 10.0, JAN, "i1"), sale("23-B", 4.0, JAN, "i1"), sale("23-C", 1.0, JAN, "i2"),
              sale("23-D", 3.0, FEB, "i3"), sale("23-A", 20.0, FEB, "i4")]
    grid = quote_grid("r1", [
        heading("23-A"), quote("S2", "01/02/2021", "03/03/2021"), quote("S1", "01/02/2021", "01/02/2021"),
        quote("S0", "31/02/2021", "01/04/2021"), quote("S9", "02/01/2021", "01/01/2021"),
        heading("23-B"), quote(None, "01/02/2021", "02/02/2021"), quote("S3", None, "02/02/2021")])
    return write_folder(spark, item_pages=[pages(items)], invoice_recent=recent, quote_grid=grid,
                        po_documents=[po(1, "u1", "PO1", [("Transaction", "23-D", 4.0)])],
                        report_window=[(dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 31))])


def test_lead_time_adds_to_the_review_period(spark, folder):
    got = {r["item"]: (r["lead_days"], r["incoming"], r["lead_reorder"])
           for r in reports.lead_time_reorder_qty(spark, folder).collect()}
    # 23-A: 15 a month for 3 months and a mean of 15 days, less 5 in stock.
    assert got == {"23-A": (15.0, 0.0, 47.5), "23-B": (1.0, 0.0, 4 * (3 + 1 / 30)),
                   "23-C": (None, 0.0, 0.0), "23-D": (None, 4.0, 4.0)}


def test_draft_orders_go_to_the_latest_supplier_and_are_replaced(spark, folder):
    for _ in range(2):
        got = sorted(reports.draft_purchase_orders(spark, folder).collect(), key=lambda r: r["item"])
        assert [tuple(r) for r in got] == [("S1", "23-A", 40, dt.date(2021, 2, 1)), (None, "23-B", 12, None),
                                           (None, "23-D", 4, None)]


def test_items_bought_together(spark):
    lines = [sale(i, 1.0, JAN, f"i{n}") for n in range(5) for i in ("a", "b", "often")]
    lines += [sale("often", 1.0, JAN, f"j{n}") for n in range(5)] + [sale("a", -1.0, JAN, "j1"), sale("a", 1.0, JAN, "i1")]
    lines += [sale("rare", 1.0, JAN, f"i{n}") for n in range(4)]
    d = write_folder(spark, invoice_recent=lines, invoice_history=[sale("a", 1.0, "05/01/2021", "i1")],
                     report_window=[(dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 31))])
    # "often" is in all ten baskets, so nothing comes with it more often than chance.
    assert [tuple(r) for r in reports.items_bought_together(spark, d).collect()] == [("a", "b", 5, 5, 5, 2.0)]


def test_blocks_of_a_large_basket_meet_once(spark):
    basket = spark.range(60).selectExpr("'i1' invoice_no", "format_string('%02d', id) item", "9L invoices")
    small = spark.range(2).selectExpr("'i2' invoice_no", "format_string('%02d', id) item", "9L invoices")
    pairs = item_pairs(basket.unionByName(small), block_items=7)
    got = sorted((r.invoice_no, r.item_a, r.item_b) for r in pairs.collect())
    assert got == [("i1", f"{a:02d}", f"{b:02d}") for a in range(60) for b in range(a + 1, 60)] + [("i2", "00", "01")]
    assert pairs.groupBy("invoice_no", "block_a", "block_b").count().count() > 50


def test_corrected_sales(spark):
    posted = dt.datetime(2021, 6, 1)
    old = [sale(" 23-a ", 1.0, "05/01/2021", posted=posted)] * 2 + [sale("23-b", 1.0, "05/01/2021"), sale("x", 1.0, "no date")]
    new = [sale(" 23-a ", 1.0, dt.datetime(2021, 1, 5), posted=posted)] * 3 + [sale(None, 2.0, JAN), sale("other", 2.0, JAN)]
    d = write_folder(spark, invoice_history=old, invoice_recent=new,
                     item_pages=[pages([item("23-A", "Lamp", 1), item("23-B", "Vase", 1), item("23-B ", "Vase", 1)])])
    for _ in range(2):
        got = sorted(((r["item_recorded"], r["item"]) for r in reports.corrected_sales(spark, d).collect()), key=str)
        assert got == sorted([(" 23-a ", "23-A")] * 3 + [("23-b", "23-b"), (None, None), ("other", "other")], key=str)


def test_replay_by_hand():
    # Ten a month give a target of 30; the peak of 50 empties the shelf and its refill takes two months.
    assert replay([10.0] * 12) is None
    # month 13: 30 - 10 = 20, order 10; 14: 20 - 50, 30 lost, target 30, order 20; 15: 10 arrive and go, target 39, order 19
    assert replay([10.0] * 12 + [10.0, 50.0, 10.0]) == (3, 70.0, 30.0, 1, 10.0 + 20.0 + 19.0, 20 / 3)


def test_replay_report(spark):
    months = [sale("23-A", 10.0, f"05/{m:02d}/2020") for m in range(1, 13)]
    d = write_folder(spark, invoice_history=months, item_pages=[pages([item("23-A", "Lamp", 1), item("23-B", "Vase", 1)])],
                     report_window=[(dt.datetime(2020, 4, 1), dt.datetime(2021, 2, 28))])
    # No sales in the two replayed months: the opening stock of 30 stays.
    assert [tuple(r) for r in reports.reorder_rule_replay(spark, d).collect()] == [("23-A", 2, 0.0, 0.0, 0, 0.0, 30.0)]
