"""Write paths: current-order upsert laws, snapshot partitions, versioned latest plan, the job."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from restock import reports
from restock.plans import job
from restock.sinks.current_orders import read_current, upsert_documents
from restock.sources.sales import write_sales_tables
from restock.sources.tables import read_table
from restock.sources.window import ReportWindowError
from tests.helpers import canon, data_dir


def _rows(df):
    return canon([tuple(r) for r in df.collect()])


def test_upsert_any_batches_any_order_twice(spark):
    d = data_dir("odd")
    docs = read_table(spark, d, "po_documents")
    want = _rows(reports.po_current_upsert(spark, d))
    a, b, c = docs.randomSplit([0.3, 0.3, 0.4], seed=7)
    for order in ([a, b, c], [c, a, b, b, a]):
        root = tempfile.mkdtemp(prefix="po-")
        for batch in order:
            upsert_documents(spark, root, batch)
        assert _rows(read_current(spark, root)) == want
    assert read_current(spark, root).count() == docs.select("uid").distinct().count()


def test_job_refuses_bad_window_before_writing(spark):
    from restock.sinks.fs import exists

    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="job-")
    bad = (dt.datetime(2024, 9, 1), dt.datetime(2024, 1, 1))
    with pytest.raises(ReportWindowError):
        job.run(spark, d, f"{out}/snap", f"{out}/latest", dt.date(2024, 9, 1), window=bad)
    assert not exists(spark, f"{out}/snap") and not exists(spark, f"{out}/latest")


def test_ingest_law(spark):
    d = data_dir("odd")
    n_in = read_table(spark, d, "invoice_history").count() + read_table(spark, d, "invoice_recent").count()
    clean = reports.sales_extract_ingest(spark, d).count()
    quarantined = reports.sales_quarantine(spark, d).count()
    assert clean + quarantined == n_in
    again = reports.sales_extract_ingest(spark, d).count()
    assert again == clean


def test_item_table_law(spark):
    d = data_dir("odd")
    total = read_table(spark, d, "item_pages").agg(F.sum("item_count")).first()[0]
    assert reports.item_master_ingest(spark, d).count() == total


def test_cluster_defaults_keep_submitted_values(spark):
    from restock.session import CLUSTER_DEFAULTS, apply_cluster_defaults

    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_cluster_defaults(spark)
    # the test session was built with its own shuffle partition count, which must survive
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in (
        CLUSTER_DEFAULTS["spark.sql.adaptive.advisoryPartitionSizeInBytes"], "268435456", "256m")


def test_sales_ingest_rerun_replaces_everything(spark):
    from restock import schemas
    from restock.sources.sales import read_sales_table
    from tests.builders import sale

    out = tempfile.mkdtemp(prefix="ing-")
    empty_history = spark.createDataFrame([], schemas.INVOICE_HISTORY)
    # made-up lines in two months, then a rerun holding only one other month
    first = spark.createDataFrame([sale("23-A", 1.0, dt.datetime(2024, 7, 1)), sale("23-A", 2.0, dt.datetime(2024, 8, 1))],
                                  schemas.INVOICE_RECENT)
    second = spark.createDataFrame([sale("23-B", 5.0, dt.datetime(2024, 9, 1))], schemas.INVOICE_RECENT)
    write_sales_tables(empty_history, first, f"{out}/s", f"{out}/q")
    write_sales_tables(empty_history, second, f"{out}/s", f"{out}/q")
    rows = read_sales_table(spark, f"{out}/s").collect()
    assert [(r.item, r.invoice_month) for r in rows] == [("23-B", "2024-09")]


def test_reports_read_only_their_months_of_the_sales_table(spark, capsys):
    d = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="sales-")
    write_sales_tables(read_table(spark, d, "invoice_history"), read_table(spark, d, "invoice_recent"),
                       f"{root}/sales", f"{root}/quarantine")
    for report in (reports.monthly_sales, reports.customer_monthly_sales):
        found = report(spark, d, sales_table=f"{root}/sales")
        capsys.readouterr()
        found.explain("formatted")
        filters = [ln for ln in capsys.readouterr().out.splitlines() if ln.startswith("PartitionFilters")]
        assert filters and all("invoice_month" in ln for ln in filters)
        assert _rows(found) == _rows(report(spark, d))
