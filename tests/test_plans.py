"""Physical plans: filters and columns reach the scans, no Python in the plan path, and the
number of joins does not grow with the number of watch-listed orders."""

import datetime as dt

from restock import reports
from tests.builders import item, pages, po, sale, write_folder
from tests.helpers import data_dir


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_window_bounds_and_columns_reach_the_scan(spark, capsys):
    text = _plan(reports.monthly_sales(spark, data_dir("sf0.001")), capsys)
    recent = [ln for ln in text.splitlines() if "PushedFilters" in ln and "invoice_date" in ln]
    assert any("GreaterThanOrEqual(invoice_date" in ln and "LessThanOrEqual(invoice_date" in ln for ln in recent)
    schemas = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")]
    assert schemas and all(ln.split("struct<", 1)[1].count(",") == 2 for ln in schemas)


def test_no_python_in_the_plan(spark, capsys):
    text = _plan(reports.replenishment_plan(spark, data_dir("sf0.001")), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def _folder(spark, n_orders):
    made_up = [item(f"23-{i}", f"Item {i}", 10) for i in range(5)]
    orders = [po(k, f"u{k}", f"PO{k}", [("Transaction", f"23-{k % 5}", float(k))]) for k in range(n_orders)]
    return write_folder(
        spark, item_pages=[pages(made_up)], po_documents=orders,
        po_watchlist=[(f"PO{k}", None) for k in range(n_orders)],
        invoice_recent=[sale(f"23-{i}", 1.0, dt.datetime(2021, 1, 5)) for i in range(5)],
        report_window=[(dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 31))])


def test_join_count_does_not_depend_on_orders(spark, capsys):
    counts = []
    for n in (1, 12):
        text = _plan(reports.base_plan(spark, _folder(spark, n)), capsys)
        counts.append(sum(1 for ln in text.splitlines() if "Join" in ln and ln.strip().startswith(("+-", ":-", "+- ", "("))))
    assert counts[0] == counts[1]
