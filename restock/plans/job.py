"""The purchasing-sheet job: build the plan and write the dated snapshot and the latest plan.

Run with spark-submit:

    spark-submit --py-files restock.zip restock/plans/job.py --data DIR --snapshots PATH --latest PATH \
        --run-date 2024-09-01 [--start 2023-09-01 --end 2024-08-31] [--watchlist PATH] \
        [--sales-table PATH] [--sheet PATH]

In place of --data, `--files DIR --fallback DIR --problems DIR` reads workbooks and JSON files
as they land.

The report window comes from the arguments or, when absent, from the
`report_window` control table; it is validated before anything is written.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from restock.config import DEFAULT, PlanConfig
from restock.plans.inputs import Inputs
from restock.plans.landed import LandedInputs
from restock.plans.plan import base_plan, fanned_out, replenishment_plan, wide_sheet
from restock.session import apply_cluster_defaults
from restock.sinks.plan_store import read_latest_plan, write_latest, write_sheet, write_snapshot
from restock.sources.landed import files_in_folders
from restock.sources.window import ReportWindowError


class PlanInputs(Inputs):
    """Inputs with an optional watch list taken from another location."""

    def __init__(self, spark, data_dir, cfg=DEFAULT, window=None, watchlist_path=None, sales_table=None, fallback_dir=None):
        super().__init__(spark, data_dir, cfg, window, sales_table, fallback_dir)
        self.watchlist_path = watchlist_path

    def table(self, name: str) -> DataFrame:
        if name == "po_watchlist" and self.watchlist_path:
            from restock import schemas

            return self.spark.read.schema(schemas.PO_WATCHLIST).parquet(self.watchlist_path)
        return super().table(name)


def run(spark: SparkSession, data_dir: str, snapshot_root: str, latest_root: str, run_date: dt.date,
        window: tuple | None = None, watchlist_path: str | None = None,
        cfg: PlanConfig = DEFAULT, sales_table: str | None = None,
        sheet_root: str | None = None, fallback_dir: str | None = None) -> DataFrame:
    """Publish the plan of a folder of landed tables (see `publish`) and return it.

    Tables that are missing there are read from `fallback_dir`.
    """
    return publish(PlanInputs(spark, data_dir, cfg, window, watchlist_path, sales_table, fallback_dir), snapshot_root, latest_root, run_date, sheet_root)


def publish(inp: Inputs, snapshot_root: str, latest_root: str, run_date: dt.date | None = None,
            sheet_root: str | None = None) -> DataFrame:
    """Build the plan, store the base plan under `run_date` and replace the latest full plan.

    Without a run date, the plan is dated the day after its window closes.  The base plan is
    persisted because both outputs are computed from it.  With `sheet_root`, the printed sheet
    (one column per order, month and quote label) and its column legend are also written there
    as CSV.  Returns the full plan.
    """
    start, end = inp.window  # validates the window before any write
    if start > end:
        raise ReportWindowError(f"report window starts after it ends: {start} > {end}")
    base = base_plan(inp.plan_items(), inp.monthly(), inp.po_quantities(), inp.cfg, fan_out=False).persist()
    try:
        write_snapshot(fanned_out(base), snapshot_root, run_date or end.date() + dt.timedelta(days=1))
        full = fanned_out(replenishment_plan(base, inp.quote_lines(), ordered=False)).orderBy("item")
        write_latest(full, latest_root)
        if sheet_root:
            sheet, legend = wide_sheet(read_latest_plan(inp.spark, latest_root), inp.order_labels(),
                                       inp.quote_lines().select("quote_label"))
            write_sheet(sheet.orderBy("item"), legend, sheet_root)
    finally:
        base.unpersist()
    return full


def publish_landed(inp: LandedInputs, root: str, latest_root: str | None = None, snapshot_root: str | None = None,
                   run_date: dt.date | None = None, sheet_root: str | None = None) -> DataFrame:
    """Publish the plan of landed files, and list under `root` what they could not give.

    `rejected_files` holds the copies that can't be read, and `undated_lines` the sales lines
    without a valid date.  Nothing is written unless the window has exactly one row.
    """
    inp.window
    inp.rejected_files().write.mode("overwrite").parquet(f"{root}/rejected_files")
    inp.undated_lines().write.mode("overwrite").parquet(f"{root}/undated_lines")
    return publish(inp, snapshot_root or f"{root}/snapshots", latest_root or f"{root}/latest", run_date, sheet_root)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description="Build and write the purchasing plan.")
    source = ap.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of landed <table>.parquet inputs")
    source.add_argument("--files", help="folder of landed workbooks and JSON files, in a subfolder for each kind")
    ap.add_argument("--fallback", help="second folder to look for missing tables, and for missing or broken files")
    ap.add_argument("--problems", help="folder for the lists of rejected files and undated sales lines (with --files)")
    ap.add_argument("--snapshots", required=True, help="root of the dated snapshot store")
    ap.add_argument("--latest", required=True, help="root of the latest-plan store")
    ap.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
    ap.add_argument("--start", type=dt.datetime.fromisoformat)
    ap.add_argument("--end", type=dt.datetime.fromisoformat)
    ap.add_argument("--watchlist", help="parquet watch list replacing the landed one")
    ap.add_argument("--sales-table", help="typed sales table from the ingest, read instead of the extracts")
    ap.add_argument("--sheet", help="folder for the printed sheet and its column legend (CSV)")
    a = ap.parse_args(argv)
    if (a.start is None) != (a.end is None):
        ap.error("give both --start and --end, or neither")
    spark = SparkSession.builder.appName("restock-plan").getOrCreate()
    apply_cluster_defaults(spark)
    window = (a.start, a.end) if a.start else None
    if a.files:
        if not a.problems:
            ap.error("--files needs --problems")
        inp = LandedInputs(spark, files_in_folders(spark, a.files, a.fallback), window=window)
        publish_landed(inp, a.problems, a.latest, a.snapshots, a.run_date, a.sheet)
        return
    run(spark, a.data, a.snapshots, a.latest, a.run_date, window, a.watchlist, sales_table=a.sales_table,
        sheet_root=a.sheet, fallback_dir=a.fallback)


if __name__ == "__main__":
    main()
