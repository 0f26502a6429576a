"""Every report of the library as a function of (spark, data_dir).

`data_dir` is a folder holding the landed tables as `<name>.parquet`.  Each
function reads what it needs with declared schemas and returns a lazy DataFrame.
Reports on sales take `sales_table`, the path of the typed table that the sales ingest
writes; they then read it instead of the raw extracts, and only the months they need.
Only small control values reach the driver: the one-row report window, the label
sets of the printed sheet (count-checked) and k cluster centres.  Reports that
write (ingest, snapshots, current-order table) put their output under
`session.output_root` (`restock.output.dir`, else `spark.checkpoint.dir`) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock import schemas
from restock.operators import approx, arrivals, buying, catalog_checks, corrections, plan_views, sales_analysis, timeseries
from restock.operators import orders as order_ops
from restock.operators.anomalies import sales_line_anomalies as _anomalies
from restock.operators.baskets import items_bought_together as _items_bought_together
from restock.operators.catalog import STOCK_LIST_COLUMNS
from restock.operators.demand import monthly_sales as _monthly_sales
from restock.operators.demand import monthly_sales_by_cutoff, monthly_sales_two_windows, monthly_sales_until
from restock.operators.forecast import backtest, history_monthly, level_forecast
from restock.operators.identity import item_identity_clusters as _clusters
from restock.operators.item_history import item_history as _item_history
from restock.operators.metrics import add_metrics
from restock.operators.quotes import quote_matrix as _quote_matrix
from restock.operators.quotes import supplier_lead_times as _supplier_lead_times
from restock.operators.quotes import supplier_quote_summary as _supplier_quote_summary
from restock.operators.replay import reorder_rule_replay as _reorder_rule_replay
from restock.operators.returns import demand_after_returns as _demand_after_returns
from restock.operators.segmentation import item_segmentation as _segmentation
from restock.operators.service_level import service_level_reorder_qty as _service_level_reorder_qty
from restock.operators.spelling import misspelt_items as _misspelt_items
from restock.plans.inputs import Inputs
from restock.plans.job import publish_landed
from restock.plans.landed import LandedInputs
from restock.plans.plan import base_plan as _base_plan
from restock.plans.plan import replenishment_plan as _replenishment_plan
from restock.plans.plan import fanned_out, sheet_cells
from restock.session import dataset_key, output_root, stored, table_path
from restock.sinks.current_orders import read_current, upsert_documents
from restock.sinks.plan_store import read_latest_plan, read_snapshot, write_latest, write_snapshot
from restock.sinks.publications import Publications
from restock.sinks.versioned import read_latest, write_version
from restock.sources.items import ITEM_COLUMNS, item_entries, write_item_table
from restock.sources.sales import (QUARANTINE_COLUMNS, SALES_COLUMNS, extract_window_lines, with_line_key,
                                   write_sales_tables)
from restock.sources.window import shift_months


# ---------------------------------------------------------------- core plan

def monthly_sales(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Net quantity per item and calendar month inside the report window."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return _monthly_sales(inp.window_lines(), ordered=True)


def stock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, priced stock list of plan-prefix items from both item-master fetches."""
    return Inputs(spark, data_dir).stock(ordered=True).select(*STOCK_LIST_COLUMNS)


def plan_metrics(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """The five demand metrics per plan item."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return add_metrics(inp.plan_items(), inp.monthly())


def po_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered quantity per line of each watch-listed purchase order, with its header label."""
    return Inputs(spark, data_dir).po_quantities()


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy quote rows from the banded supplier-quote report."""
    return Inputs(spark, data_dir).quote_lines()


def quote_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quoted quantity per item and quote label."""
    return _quote_matrix(Inputs(spark, data_dir).quote_lines())


def supplier_quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes, items, quantity and lines per supplier code in the quote report."""
    inp = Inputs(spark, data_dir)
    return _supplier_quote_summary(inp.table("quote_grid"), inp.cfg)


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from quote date to promised date per supplier code and shipping method."""
    inp = Inputs(spark, data_dir)
    return _supplier_lead_times(inp.table("quote_grid"), inp.cfg)


def base_plan(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Purchasing plan without quotes."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return _base_plan(inp.plan_items(), inp.monthly(), inp.po_quantities(), inp.cfg)


def replenishment_plan(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """The flagship report: base plan with supplier quotes, ordered by item."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    base = _base_plan(inp.plan_items(), inp.monthly(), inp.po_quantities(), inp.cfg, fan_out=False)
    return fanned_out(_replenishment_plan(base, inp.quote_lines(), ordered=False)).orderBy("item")


def plan_sheet(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """The printed purchasing sheet in long form: every filled cell with its printed header."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    base = _base_plan(inp.plan_items(), inp.monthly(), inp.po_quantities(), inp.cfg, fan_out=False)
    return sheet_cells(_replenishment_plan(base, inp.quote_lines(), ordered=False))


# ---------------------------------------------------------------- sales analyses

def yearly_item_sales(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Net quantity and lines per item and calendar year over the whole history."""
    return sales_analysis.yearly_item_sales(Inputs(spark, data_dir, sales_table=sales_table).sales())


def customer_monthly_sales(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Lines, invoices, quantity and value per customer and month in the window."""
    return sales_analysis.customer_monthly_sales(Inputs(spark, data_dir, sales_table=sales_table).window_lines())


def salesperson_monthly_sales(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Value, lines and invoices per salesperson and month in the window."""
    return sales_analysis.salesperson_monthly_sales(Inputs(spark, data_dir, sales_table=sales_table).window_lines())


def realized_price_by_item_month(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Quantity-weighted selling price per item and month in the window."""
    return sales_analysis.realized_price_by_item_month(Inputs(spark, data_dir, sales_table=sales_table).window_lines())


def invoice_summary(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """One summary row per invoice and extract."""
    return sales_analysis.invoice_summary(Inputs(spark, data_dir, sales_table=sales_table).sales())


def returns_rate(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Share of sold quantity returned, per item, over the whole history."""
    return sales_analysis.returns_rate(Inputs(spark, data_dir, sales_table=sales_table).sales())


def unknown_sale_items(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Sold item texts in the window that match no item-master number."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return sales_analysis.unknown_sale_items(inp.window_lines(), inp.entries())


def item_key_variants(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Sales item texts missing the master only through case or surrounding blanks."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return sales_analysis.item_key_variants(inp.sales(), inp.entries())


def misspelt_items(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Sold item texts unknown to the item master, with the numbers one typing slip away."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return _misspelt_items(inp.sales(), inp.entries())


def sales_totals(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """The window's sales per item and month, with totals per item, month and customer and in all."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    inside = F.col("invoice_date").between(F.lit(inp.start), F.lit(inp.end))
    return sales_analysis.sales_totals(inp.sales().where(inside))


def extract_overlap_lines(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Lines present in both extracts, per invoice month."""
    return sales_analysis.extract_overlap_lines(Inputs(spark, data_dir, sales_table=sales_table).sales())


def duplicate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines repeated within one extract, with their number of copies."""
    inp = Inputs(spark, data_dir)
    return sales_analysis.duplicate_sales_lines(inp.table("invoice_history"), inp.table("invoice_recent"))


def late_posted_lines(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Lines posted more than 30 days after their invoice date, per extract and month."""
    return sales_analysis.late_posted_lines(Inputs(spark, data_dir, sales_table=sales_table).sales(), grace_days=30)


def top_customers_per_item(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """The three customers with the largest net quantity of each item in the window."""
    return sales_analysis.top_customers_per_item(Inputs(spark, data_dir, sales_table=sales_table).window_lines(), k=3)


def abc_classification(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """A/B/C class of each item by cumulative share of sales value in the window."""
    return sales_analysis.abc_classification(Inputs(spark, data_dir, sales_table=sales_table).window_lines())


def items_bought_together(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Pairs of items on at least five common invoices, and more often than chance."""
    return _items_bought_together(Inputs(spark, data_dir, sales_table=sales_table).window_lines(), min_invoices=5)


# ---------------------------------------------------------------- time series

def month_over_month_change(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Change in monthly net quantity against the previous calendar month."""
    return timeseries.month_over_month_change(Inputs(spark, data_dir, sales_table=sales_table).monthly())


def rolling_3m_demand(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Trailing three-month net quantity per item and window month."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return timeseries.rolling_3m_demand(inp.monthly(), inp.start, inp.end)


def xyz_demand_variability(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Monthly demand variability per item over the window, classed X/Y/Z."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return timeseries.xyz_demand_variability(inp.monthly(), inp.start, inp.end)


def seasonality_index(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Month-of-year demand index per item with two or more years of history."""
    return timeseries.seasonality_index(Inputs(spark, data_dir, sales_table=sales_table).sales())


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_customers_per_item(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Approximate distinct customers per item in the window (HyperLogLog sketch)."""
    return approx.approx_distinct_customers_per_item(Inputs(spark, data_dir, sales_table=sales_table).window_lines())


def approx_distinct_invoices_per_month(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Approximate distinct invoices per month in the window (HyperLogLog sketch)."""
    return approx.approx_distinct_invoices_per_month(Inputs(spark, data_dir, sales_table=sales_table).window_lines())


def approx_quantity_quantiles(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of line quantity per item."""
    return approx.approx_quantity_quantiles(Inputs(spark, data_dir, sales_table=sales_table).window_lines())


def heavy_hitter_items(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Items holding at least 1% of the window's sales lines."""
    return approx.heavy_hitter_items(Inputs(spark, data_dir, sales_table=sales_table).window_lines(), phi=0.01)


def sampled_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% reproducible random sample of window lines for manual audit."""
    inp = Inputs(spark, data_dir)
    lines = extract_window_lines(with_line_key(inp.table("invoice_history")), with_line_key(inp.table("invoice_recent")),
                                 inp.start, inp.end, inp.cfg, keep=("line_key",))
    return approx.sampled_line_audit(lines, fraction=0.01, seed=17)


# ---------------------------------------------------------------- item master checks

def first_last_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last 1000 item numbers starting '23-'."""
    return catalog_checks.first_last_items(Inputs(spark, data_dir).entries(), "23-", 1000)


def fetch_drift_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose ascending and descending fetches disagree."""
    return catalog_checks.fetch_drift_items(Inputs(spark, data_dir).entries())


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each item's free-text wholesale price parses."""
    return catalog_checks.price_text_audit(Inputs(spark, data_dir).entries())


def bale_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item entries whose units-per-bale text holds letters."""
    return catalog_checks.bale_text_check(Inputs(spark, data_dir).entries())


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes carried by more than one item number."""
    return catalog_checks.barcode_conflicts(Inputs(spark, data_dir).entries())


def negative_stock_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with negative stock on hand in any fetch."""
    return catalog_checks.negative_stock_items(Inputs(spark, data_dir).entries())


def stock_value_by_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value at wholesale price per warehouse aisle."""
    return catalog_checks.stock_value_by_aisle(Inputs(spark, data_dir).stock())


def item_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item numbers linked transitively by a shared UID or barcode."""
    return _clusters(Inputs(spark, data_dir).entries())


# ---------------------------------------------------------------- purchase orders

def po_incoming_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open quantity on order per item across all current open orders."""
    return order_ops.po_incoming_by_item(Inputs(spark, data_dir).current_orders())


def po_eta_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open quantity on order per item and expected arrival month."""
    return order_ops.po_eta_calendar(Inputs(spark, data_dir).current_orders())


def shipment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders and units per arrival month and container size."""
    return order_ops.shipment_schedule(Inputs(spark, data_dir).current_orders())


def po_fanout_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items listed more than once on one watch-listed order."""
    return order_ops.po_fanout_items(Inputs(spark, data_dir).po_quantities())


def po_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between successive fetched versions of each order."""
    return order_ops.po_document_changes(Inputs(spark, data_dir).table("po_documents"))


def watchlist_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list numbers matching no order document, with a near-match hint."""
    inp = Inputs(spark, data_dir)
    return order_ops.watchlist_unmatched(inp.table("po_watchlist"), inp.table("po_documents"))


# ---------------------------------------------------------------- plan views

def _metrics(inp: Inputs) -> DataFrame:
    return add_metrics(inp.plan_items(), inp.monthly(), inp.cfg)


def _item_stock(inp: Inputs) -> DataFrame:
    return arrivals.item_stock(item_entries(inp.table("item_pages"), position=True))


def net_reorder_qty(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Reorder quantity net of stock and open orders per plan item."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return plan_views.net_reorder_qty(_metrics(inp), order_ops.po_incoming_by_item(inp.current_orders()))


def lead_time_reorder_qty(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Reorder quantity that also covers each item's quoted lead time."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return buying.lead_time_reorder_qty(_metrics(inp), buying.item_lead_days(inp.table("quote_grid"), inp.cfg),
                                        order_ops.po_incoming_by_item(inp.current_orders()))


def service_level_reorder_qty(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Reorder quantity that avoids a stockout with 95% probability until the next order arrives."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return _service_level_reorder_qty(lead_time_reorder_qty(spark, data_dir, sales_table), inp.monthly(), inp.start, inp.end)


def order_reschedule(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Open orders of plan items to hurry or postpone: days between running out of stock and each arrival."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    today = inp.table("item_pages").agg(F.max("fetched_at").cast("date")).scalar()
    return arrivals.order_reschedule(_metrics(inp), _item_stock(inp), inp.current_orders(), today)


def backorder_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which incoming orders cover what each item owes to customers beyond its stock."""
    inp = Inputs(spark, data_dir)
    return arrivals.backorder_dates(_item_stock(inp), inp.current_orders())


def demand_after_returns(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Monthly demand of the window with returns taken off the month of the sale that they reverse."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return _demand_after_returns(corrections.corrected_sales(inp.sales(), inp.entries()), inp.start, inp.end)


def reorder_rule_replay(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Stockouts and stock that the reorder rule would have caused, with deliveries after two months."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return _reorder_rule_replay(history_monthly(inp.sales(), inp.end), inp.plan_items(), inp.end, lead_months=2)


def stockout_items(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Plan items whose stock covers less than one month of average demand."""
    return plan_views.stockout_items(_metrics(Inputs(spark, data_dir, sales_table=sales_table)), cover=1.0)


def dead_stock(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Plan items holding stock with no positive sale in the window's last 12 months."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return plan_views.dead_stock(_metrics(inp), inp.sales(), inp.end, shift_months(inp.end, -12))


def stock_projection(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Projected stock for the next six months per plan item."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return plan_views.stock_projection(_metrics(inp), order_ops.po_eta_calendar(inp.current_orders()),
                                       inp.end, horizon=6)


def quote_coverage(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Whether each plan item has a supplier quote and an open order."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return plan_views.quote_coverage(_metrics(inp), _quote_matrix(inp.quote_lines()),
                                     order_ops.po_incoming_by_item(inp.current_orders()))


def unsold_active_items(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Plan items with no sales line inside the window."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    return plan_views.unsold_active_items(inp.plan_items(), inp.monthly())


def plan_change_vs_prior_month(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Plan metrics now against the same plan on a window one month earlier."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    prior_window = (shift_months(inp.start, -1), shift_months(inp.end, -1))
    span = Inputs(spark, data_dir, inp.cfg, window=(prior_window[0], inp.end), sales_table=sales_table)
    current, prior = monthly_sales_two_windows(span.window_lines(), inp.window, prior_window)
    items = inp.plan_items()
    return plan_views.plan_change(add_metrics(items, current, inp.cfg), add_metrics(items, prior, inp.cfg))


def demand_forecast(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Net monthly quantity forecast per plan item for the three months after the window."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    last_month = dt.date(inp.end.year, inp.end.month, 1)
    return level_forecast(history_monthly(inp.sales(), inp.end), inp.plan_items(), last_month, horizon=3)


def forecast_backtest(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Held-out error of the demand forecast against the active-month average.

    Refits on history up to three months before the window's last month and scores
    those three months: weighted absolute percentage error of each method.
    """
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    last_month = dt.date(inp.end.year, inp.end.month, 1)
    ours, average = backtest(history_monthly(inp.sales(), inp.end), inp.plan_items(), last_month, horizon=3)
    return spark.createDataFrame([(last_month, 3, ours, average)],
                                 "last_month date, horizon int, forecast_wape double, average_wape double")


def sales_line_anomalies(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Every valid sales line scored against its item's usual quantity, price and timing."""
    return _anomalies(Inputs(spark, data_dir, sales_table=sales_table).sales())


def item_segmentation(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Items clustered into demand segments by volume, variability, seasonality and returns."""
    return _segmentation(Inputs(spark, data_dir, sales_table=sales_table).sales())


# ---------------------------------------------------------------- ingest and stores

def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{output_root(spark)}/restock/{dataset_key(data_dir)}/{name}"


def _ingest_sales(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    inp = Inputs(spark, data_dir)
    clean, quarantine = _out(spark, data_dir, "sales"), _out(spark, data_dir, "sales_quarantine")
    write_sales_tables(inp.table("invoice_history"), inp.table("invoice_recent"), clean, quarantine, inp.cfg)
    return clean, quarantine


def sales_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed sales table (by invoice month) and its quarantine; return the table."""
    clean, _ = _ingest_sales(spark, data_dir)
    return spark.read.parquet(clean).select(*SALES_COLUMNS)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales tables and return the lines set aside for a missing or unreadable date."""
    _, quarantine = _ingest_sales(spark, data_dir)
    return spark.read.parquet(quarantine).select(*QUARANTINE_COLUMNS)


def corrected_sales(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Write the sales table for planning, without double lines and misspelt items, and return it."""
    inp, root = Inputs(spark, data_dir, sales_table=sales_table), _out(spark, data_dir, "corrected_sales")
    write_version(corrections.corrected_sales(inp.sales(), inp.entries()), root)
    return read_latest(spark, root)


def draft_purchase_orders(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Write one draft order per supplier, and apart from them what the buyer has to place by hand."""
    inp, root = Inputs(spark, data_dir), _out(spark, data_dir, "draft_orders")
    drafts = buying.draft_purchase_orders(net_reorder_qty(spark, data_dir, sales_table),
                                          buying.latest_suppliers(inp.table("quote_grid"), inp.cfg))
    write_version(drafts.withColumn("order", F.coalesce(F.concat(F.lit("for "), "supplier"), F.lit("by hand"))), root,
                  partition_by=("order",))
    return read_latest(spark, root, drafts.schema).select(*buying.DRAFT_COLUMNS)


def item_master_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat item table from the landed pages and return it."""
    path = _out(spark, data_dir, "items")
    write_item_table(Inputs(spark, data_dir).table("item_pages"), path)
    return spark.read.parquet(path).select(*ITEM_COLUMNS)


def item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity periods of every item's stock, price and status, and return them."""
    inp, root = Inputs(spark, data_dir), _out(spark, data_dir, "item_history")
    write_version(_item_history(item_entries(inp.table("item_pages"), position=True), inp.cfg), root)
    return read_latest(spark, root)


def po_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed order documents into the current-order table and return it."""
    root = _out(spark, data_dir, "po_current")
    upsert_documents(spark, root, Inputs(spark, data_dir).table("po_documents"))
    return read_current(spark, root)


def _run_date(inp: Inputs) -> dt.date:
    """The plan of a window is dated the day after the window closes."""
    return inp.end.date() + dt.timedelta(days=1)


def plan_snapshot_write(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Store the base plan under its run date and return that date's snapshot."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    root, run_date = _out(spark, data_dir, "plan_snapshots"), _run_date(inp)
    write_snapshot(_base_plan(inp.plan_items(), inp.monthly(), inp.po_quantities(), inp.cfg), root, run_date)
    return read_snapshot(spark, root, run_date)


def plan_latest_write(spark: SparkSession, data_dir: str, sales_table: str | None = None) -> DataFrame:
    """Replace the latest full plan and return it as stored."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    root = _out(spark, data_dir, "plan_latest")
    base = _base_plan(inp.plan_items(), inp.monthly(), inp.po_quantities(), inp.cfg, fan_out=False)
    write_latest(fanned_out(_replenishment_plan(base, inp.quote_lines(), ordered=False)), root)
    return read_latest_plan(spark, root).orderBy("item")


def plan_versions(spark: SparkSession, data_dir: str, sales_table: str | None = None, keep_days: int = 90) -> DataFrame:
    """Publish the plan metrics as they were at the end of each month of the window, and return the versions kept."""
    inp = Inputs(spark, data_dir, sales_table=sales_table)
    first, months = inp.start.date().replace(day=1), (inp.end.year - inp.start.year) * 12 + inp.end.month - inp.start.month + 1
    ends = [shift_months(first, n + 1) - dt.timedelta(days=1) for n in range(months)]
    window = (inp.start, dt.datetime.combine(ends[-1], dt.time()))
    span = Inputs(spark, data_dir, inp.cfg, window=window, sales_table=sales_table)
    monthly, items = stored(monthly_sales_by_cutoff(span.window_lines())), stored(inp.plan_items())
    published = Publications(spark, _out(spark, data_dir, "plan_versions"))
    for end in ends:
        published.publish(add_metrics(items, monthly_sales_until(monthly, end), inp.cfg), end)
    published.expire(keep_days)
    return published.read()


def plan_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the plan straight from landed workbooks and JSON files, and return it as stored."""
    files = spark.read.schema(schemas.LANDED_FILES).parquet(table_path(data_dir, "landed_files"))
    root = _out(spark, data_dir, "landed_plan")
    publish_landed(LandedInputs(spark, files), root)
    return read_latest_plan(spark, f"{root}/latest").orderBy("item")
