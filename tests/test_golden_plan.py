"""A small hand-worked purchasing plan covering the report's edge rules."""

import datetime as dt

import pytest

from restock import reports
from tests.builders import item, pages, po, quote_grid, sale, write_folder

LF = "\n"
QLABEL = f"SQ-1{LF} Ordr Dt:01/01/2021{LF} ETA:01/05/2021{LF} ETD:01/04/2021{LF} Cont. Size20FT"
PO1 = f"PO1{LF} Ordr Dt:01/02/2021{LF} ETA:2021-05-01T00:00:00{LF} ETD:15/03/2021{LF} Cont. Size:40FT"


def cells(c1=None, c4=None, c5=None, c7="SQ-1", c8="01/04/2021", c9="01/01/2021", c6="01/05/2021", c10="20FT"):
    return [None, c1, "P1", "01/01/2021", c4, c5, c6, c7, c8, c9, c10]


@pytest.fixture(scope="module")
def golden(spark):
    # a made-up catalogue, sales, orders and quote report for this test
    catalogue = [item("23-A", "Lamp", 25), item("23-B", "Vase", 7), item("23-C", "Tray", 4),
                 item("23-D", "Bowl", -2), item("23-E", "Mat", 9, active=False), item("23-X1", "Old", 1),
                 item("23-x2", "Older", 1)]
    recent = [sale("23-A", 1.0, dt.datetime(2021, 1, 1)), sale("23-A", 3.0, dt.datetime(2021, 3, 31)),
              sale("23-A", 50.0, dt.datetime(2021, 3, 31, 9, 0)),
              sale("23-B", 10.0, dt.datetime(2021, 1, 10)), sale("23-B", -3.0, dt.datetime(2021, 2, 10))]
    history = [sale("23-A", 1.0, "01/01/2021")] + [sale(i, 4.0, "05/01/2021") for i in ["23-E", "23-X1", "23-x2", "23-Z"]]
    orders = [po(1, "u1", "PO1", [("Transaction", "23-A", 6.0), ("Transaction", "23-A", 6.0),
                                  ("Transaction", "23-B", 10.0), ("Transaction", "23-B", 20.0),
                                  ("Subtotal", None, 42.0), ("Transaction", "23-Z", 5.0)]),
              po(2, "u2", "PO2", [("Transaction", "23-A", 99.0)])]
    grid = quote_grid("r1", [cells(c1="23-A"), cells(c1="S1", c4="10.9", c5="Quote"),
                             cells(c1="S1", c4="15", c5="Quote"), cells(c1="Total:", c4="25.9"),
                             cells(c1="23-C"), cells(c1="S2", c4="8", c5="Quote", c8=None),
                             cells(c1="Grand Total:", c4="33.9")])
    d = write_folder(spark, item_pages=[pages(catalogue, "asc"), pages(catalogue, "desc")],
                     invoice_recent=recent, invoice_history=history, po_documents=orders,
                     po_watchlist=[("PO1", None), ("PO1", "again"), ("PO999", None)],
                     report_window=[(dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 31))], quote_grid=grid)
    return d


def test_full_plan(spark, golden):
    rows = [r.asDict() for r in reports.replenishment_plan(spark, golden).collect()]
    got = sorted(((r["item"], r["item_name"], r["stock"], tuple(sorted(r["po_qty"].items())),
                   tuple(sorted(r["monthly"].items())), r["sales"], r["active_months"], r["avg_per_month"],
                   r["months_supply"], r["reorder_qty"], tuple(sorted(r["quotes"].items()))) for r in rows))
    jan, feb, mar = dt.date(2021, 1, 1), dt.date(2021, 2, 1), dt.date(2021, 3, 1)
    want = sorted([
        ("23-A", "Lamp", 25.0, ((PO1, 6.0),), ((jan, 2.0), (mar, 3.0)), 5, 2, 2, 12.0, 6, ((QLABEL, 12.5),)),
        ("23-B", "Vase", 7.0, ((PO1, 10.0),), ((jan, 10.0), (feb, -3.0)), 7, 1, 7, 1.0, 21, ()),
        ("23-B", "Vase", 7.0, ((PO1, 20.0),), ((jan, 10.0), (feb, -3.0)), 7, 1, 7, 1.0, 21, ()),
        ("23-C", "Tray", 4.0, (), (), 0, 0, 0, 0.0, 0, ()),
        ("23-D", "Bowl", -2.0, (), (), 0, 0, 0, 0.0, 0, ()),
    ])
    assert got == want


def test_plan_is_ordered_by_item(spark, golden):
    items = [r.item for r in reports.replenishment_plan(spark, golden).collect()]
    assert items == sorted(items)


def test_months_supply_never_negative_zero(spark, golden):
    for r in reports.plan_metrics(spark, golden).collect():
        assert str(r.months_supply) != "-0.0"


def test_stock_list_prefixes(spark, golden):
    items = {r.item for r in reports.stock_list(spark, golden).collect()}
    assert items == {"23-A", "23-B", "23-C", "23-D", "23-x2"}


def test_po_fanout(spark, golden):
    rows = {(r.item, tuple(r.quantities), r.fans_out) for r in reports.po_fanout_items(spark, golden).collect()}
    assert rows == {("23-A", (6.0,), False), ("23-B", (10.0, 20.0), True)}


def test_window_must_have_one_row(spark):
    from restock.sources.window import ReportWindowError

    d = write_folder(spark, report_window=[(dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 31))] * 2)
    with pytest.raises(ReportWindowError):
        reports.monthly_sales(spark, d)
