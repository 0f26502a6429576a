"""Lazy access to the report's inputs from one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from restock import schemas
from restock.config import DEFAULT, PlanConfig
from restock.operators.catalog import plan_items, stock_list
from restock.operators.demand import monthly_sales
from restock.operators.orders import po_quantities
from restock.operators.quotes import quote_lines
from restock.session import table_path
from restock.sources.items import item_entries
from restock.sources.orders import latest_documents, order_headers, watched_documents
from restock.sources.sales import (SALES_COLUMNS, extract_window_lines, read_sales_table,
                                   table_window_lines, valid_sales)
from restock.sources.tables import read_first_available, read_table
from restock.sources.window import report_window


class Inputs:
    """The landed tables of one data folder plus the derived tables the plan shares.

    Everything is a lazy DataFrame except the report window, which is validated
    once and turned into literal bounds.  With `sales_table` (the typed sales
    table written by the ingest), sales are read from it instead of the raw
    extracts, and window reports read only the window's month partitions.  Tables missing
    in the data folder are looked for in `fallback_dir`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT,
                 window: tuple | None = None, sales_table: str | None = None, fallback_dir: str | None = None):
        self.spark, self.data_dir, self.cfg = spark, data_dir, cfg
        self._window = window
        self.sales_table, self.fallback_dir = sales_table, fallback_dir

    def table(self, name: str) -> DataFrame:
        if not self.fallback_dir:
            return read_table(self.spark, self.data_dir, name)
        return read_first_available(self.spark, [table_path(d, name) for d in (self.data_dir, self.fallback_dir)], schemas.TABLES[name])

    @cached_property
    def window(self):
        return self._window or report_window(self.table("report_window"))

    @property
    def start(self):
        return self.window[0]

    @property
    def end(self):
        return self.window[1]

    def sales(self) -> DataFrame:
        if self.sales_table:
            return read_sales_table(self.spark, self.sales_table).select(*SALES_COLUMNS)
        return valid_sales(self.table("invoice_history"), self.table("invoice_recent"), self.cfg)

    def window_lines(self) -> DataFrame:
        if self.sales_table:
            return table_window_lines(read_sales_table(self.spark, self.sales_table), self.start, self.end)
        return extract_window_lines(self.table("invoice_history"), self.table("invoice_recent"),
                                    self.start, self.end, self.cfg)

    def monthly(self, ordered: bool = False) -> DataFrame:
        return monthly_sales(self.window_lines(), ordered=ordered)

    def entries(self) -> DataFrame:
        return item_entries(self.table("item_pages"))

    def stock(self, ordered: bool = False) -> DataFrame:
        return stock_list(self.entries(), self.cfg, ordered=ordered)

    def plan_items(self) -> DataFrame:
        return plan_items(self.stock(), self.cfg)

    def current_orders(self) -> DataFrame:
        return latest_documents(self.table("po_documents"))

    def po_quantities(self) -> DataFrame:
        return po_quantities(self.current_orders(), self.table("po_watchlist"))

    def order_labels(self) -> DataFrame:
        """The printed header of every watch-listed order, with or without item lines."""
        return order_headers(watched_documents(self.current_orders(), self.table("po_watchlist")))

    def quote_lines(self) -> DataFrame:
        return quote_lines(self.table("quote_grid"), self.cfg)
