"""Arrivals against stock, and returns against their sales (all values are made up for the tests)."""

import collections
import datetime as dt
import random

from restock import reports
from tests.builders import item, pages, po, sale, write_folder
from tests.helpers import assert_same_rows, data_dir, spark_rows

WINDOW = [(dt.datetime(2021, 1, 10), dt.datetime(2021, 3, 31))]


def test_orders_late_and_early(spark):
    stock = [item("23-A", "Lamp", 20), item("23-B", "Vase", -5), item("23-C", "Tray", 0)]
    sales = [sale("23-A", 30.0, dt.datetime(2021, 2, 1)), sale("23-B", 10.0, dt.datetime(2021, 2, 1))]
    line = "Transaction"
    orders = [po(1, "u1", "P1", [(line, "23-A", 10.0), (line, "23-A", None), (line, "24-Z", 1.0)], eta="2021-04-11"),
              po(2, "u2", "P2", [(line, "23-A", 40.0), (line, "23-B", 3.0)], eta="2021-04-21T00:00:00"),
              po(3, "u3", "P3", [(line, "23-A", 1.0)], eta="2021-04-21"), po(4, "u4", "P4", [(line, "23-A", 9.0)], eta="soon"),
              po(5, "u5", "P5", [(line, "23-B", 7.0), (line, "23-C", 7.0)], eta="2021-03-01"),
              po(6, "u6", "P6", [(line, "23-A", 9.0)], status="Closed")]
    d = write_folder(spark, item_pages=[pages(stock)], invoice_recent=sales, po_documents=orders, report_window=WINDOW)
    got = {(r["number"], r["item"]): (r["quantity"], r["covered_days"], r["days_late"]) for r in reports.order_reschedule(spark, d).collect()}
    assert got == {("P1", "23-A"): (10.0, 20, -10), ("P2", "23-A"): (40.0, 30, -10), ("P3", "23-A"): (1.0, 30, -10),
                   ("P5", "23-B"): (7.0, 0, 0), ("P2", "23-B"): (3.0, 6, 14), ("P5", "23-C"): (7.0, None, None)}


def test_backorders_are_covered_by_arrivals(spark):
    owed = [item(n, "Lamp", 2) | {"QuantityCommitted": c} for n, c in (("a", 12.0), ("b", 12.0), ("c", 2.0), ("d", 3.0), ("e", None))]
    older = [item("a", "Lamp", 100)]
    orders = [po(1, "u1", "P1", [("Transaction", "a", 6.0), ("Transaction", "b", 9.0)], eta="2021-05-01"),
              po(2, "u2", "P2", [("Transaction", "a", 4.0), ("Transaction", "b", None)], eta="2021-05-03"),
              po(3, "u3", "P3", [("Transaction", "a", 4.0)], eta="2021-06-01")]
    d = write_folder(spark, item_pages=[pages(owed), pages(older, "desc", fetched=dt.datetime(2021, 3, 1))], po_documents=orders)
    assert_same_rows(spark_rows(reports.backorder_dates(spark, d)),
                     [("a", 10.0, dt.date(2021, 5, 3), 0.0), ("b", 10.0, None, 1.0), ("d", 1.0, None, 1.0)])


def one_by_one(lines, start, end):
    """Put every sold unit on a stack and take it off again, line by line."""
    out, stacks = collections.defaultdict(lambda: [0.0, 0.0, 0.0]), collections.defaultdict(list)
    for line in sorted((x for x in lines if x["item"] is not None), key=lambda x: (x["invoice_date"], -(x["quantity"] or 0))):
        at, quantity = line["invoice_date"], line["quantity"] or 0.0
        month = (line["item"], at.date().replace(day=1)) if start <= at <= end else None
        stack = stacks[line["item"], line["customer"]] if line["customer"] is not None else []
        out[month][0] += max(quantity, 0.0)
        if quantity > 0:
            stack.append([month, quantity])
        back = max(-quantity, 0.0)
        while back and stack:
            taken = min(back, stack[-1][1])
            out[stack[-1][0]][1] += taken
            back, stack[-1][1] = back - taken, stack[-1][1] - taken
            if not stack[-1][1]:
                stack.pop()
        out[month][2] += back
    return [(*key, s, r, u, s - r - u) for key, (s, r, u) in out.items() if key]


def test_returns_meet_their_sales_one_by_one(spark):
    pick = random.Random(5)
    lines = [sale(pick.choice(["a", "b", None]), pick.choice([None, 0.0, 0.5, 1.0, 3.0, 7.0, -0.5, -1.0, -4.0, -6.0]),
                  dt.datetime(2020, 11, 1) + dt.timedelta(hours=12 * pick.randrange(360)), f"i{n}", pick.choice(["C1", "C2", None]))
             for n in range(600)]
    d = write_folder(spark, invoice_recent=lines, report_window=WINDOW)
    want = one_by_one([r.asDict() for r in reports.corrected_sales(spark, d).collect()], *WINDOW[0])
    assert len(want) == 6
    assert_same_rows(spark_rows(reports.demand_after_returns(spark, d)), want)


def test_returns_of_whole_tables(spark):
    for name in ("sf0.001", "sf0.01"):
        window = spark.read.parquet(f"{data_dir(name)}/report_window.parquet").first()
        lines = [r.asDict() for r in reports.corrected_sales(spark, data_dir(name)).select("item", "customer", "quantity", "invoice_date").collect()]
        assert_same_rows(spark_rows(reports.demand_after_returns(spark, data_dir(name))),
                         one_by_one(lines, window["start_date"], window["end_date"]), name)
