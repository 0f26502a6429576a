"""Streaming jobs: final tables equal the batch aggregation whatever the arrival batching,
and a rerun or restart neither loses nor double-counts lines."""

import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from restock import schemas
from restock.operators.demand import monthly_sales
from restock.sources.sales import valid_sales, window_lines
from restock.sources.tables import read_table
from restock.streaming import jobs
from tests.builders import sale
from tests.helpers import canon, data_dir


def _land(df, path, n):
    """Append `df` to `path` in `n` slices by posting time."""
    w = df.withColumn("_k", F.ntile(n).over(Window.orderBy("posted_at")))
    for i in range(1, n + 1):
        w.where(F.col("_k") == i).drop("_k").coalesce(1).write.mode("append").parquet(path)


def _batch_monthly(recent):
    return (recent.where(F.col("item").isNotNull() & F.col("invoice_date").isNotNull())
            .groupBy("item", F.trunc(F.col("invoice_date").cast("date"), "month").alias("month"))
            .agg(F.sum(F.coalesce("quantity", F.lit(0.0))).alias("quantity"), F.count(F.lit(1)).alias("lines")))


def test_monthly_stream_equals_batch_for_any_batching(spark):
    recent = read_table(spark, data_dir("odd"), "invoice_recent")
    want = canon([tuple(r) for r in _batch_monthly(recent).collect()])
    for n_files, per_batch in [(1, 1), (5, 1), (5, 3)]:
        src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="st-")
        _land(recent, src, n_files)
        got = jobs.monthly_sales_stream(spark, src, state, max_files=per_batch)
        assert canon([tuple(r) for r in got.collect()]) == want


def test_restart_and_rerun_do_not_double_count(spark):
    # made-up lines: two repeats, one back-dated line arriving last, one null item
    rows = [sale("23-A", 1.0, dt.datetime(2024, 7, 1), posted=dt.datetime(2024, 7, 2)),
            sale("23-A", 1.0, dt.datetime(2024, 7, 1), posted=dt.datetime(2024, 7, 2)),
            sale("23-B", 2.0, dt.datetime(2024, 8, 3), posted=dt.datetime(2024, 8, 4)),
            sale(None, 5.0, dt.datetime(2024, 8, 3), posted=dt.datetime(2024, 8, 5)),
            sale("23-A", 4.0, dt.datetime(2023, 1, 9), posted=dt.datetime(2024, 9, 1))]
    df = spark.createDataFrame(rows, schemas.INVOICE_RECENT)
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="st-")
    df.where(F.col("posted_at") < F.lit(dt.datetime(2024, 8, 1))).coalesce(1).write.parquet(f"{src}/a")
    jobs.monthly_sales_stream(spark, f"{src}/*", state)
    df.where(F.col("posted_at") >= F.lit(dt.datetime(2024, 8, 1))).coalesce(1).write.parquet(f"{src}/b")
    jobs.monthly_sales_stream(spark, f"{src}/*", state)
    final = jobs.monthly_sales_stream(spark, f"{src}/*", state)  # nothing new: no change
    got = {(r.item, r.month): (r.quantity, r.lines) for r in final.collect()}
    assert got == {("23-A", dt.date(2024, 7, 1)): (2.0, 2), ("23-B", dt.date(2024, 8, 1)): (2.0, 1),
                   ("23-A", dt.date(2023, 1, 1)): (4.0, 1)}
    # the change feed holds each run's updated months; the back-dated month appears in the second
    changes = spark.read.parquet(f"{state}/changes").collect()
    assert {(r.item, r.month) for r in changes if r.batch == 1} == {
        ("23-B", dt.date(2024, 8, 1)), ("23-A", dt.date(2023, 1, 1))}


def test_dedup_copies(spark):
    recent = read_table(spark, data_dir("odd"), "invoice_recent")
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="st-")
    _land(recent, src, 3)
    got = jobs.sales_dedup_stream(spark, src, state, max_files=1)
    assert got.count() == recent.distinct().count()
    assert got.agg(F.sum("copies")).first()[0] == recent.count()


def test_po_current_stream_never_regresses(spark):
    docs = read_table(spark, data_dir("odd"), "po_documents")
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="st-")
    # newest documents land first, then everything again in the opposite order
    docs.orderBy(F.col("fetched_at").desc()).coalesce(1).write.parquet(f"{src}/1")
    docs.coalesce(1).write.parquet(f"{src}/2")
    got = jobs.po_current_stream(spark, f"{src}/*", state)
    want = (docs.groupBy("uid").agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id")))
    assert canon([(r.uid, r.doc_id) for r in got.collect()]) == canon([tuple(r) for r in want.collect()])


def test_incremental_monthly_equals_batch(spark):
    d = data_dir("odd")
    hist, rec = read_table(spark, d, "invoice_history"), read_table(spark, d, "invoice_recent")
    start, end = dt.datetime(2023, 9, 1), dt.datetime(2024, 8, 31)
    want = canon([tuple(r) for r in monthly_sales(window_lines(valid_sales(hist, rec), start, end), ordered=False).collect()])
    hs, rs, state = (tempfile.mkdtemp(prefix=p) for p in ("h-", "r-", "st-"))
    _land(hist, f"{hs}/w1", 2)
    _land(rec, f"{rs}/w1", 2)
    jobs.incremental_monthly_sales(spark, f"{hs}/*", f"{rs}/*", state, start, end, max_files=1)
    got = jobs.incremental_monthly_sales(spark, f"{hs}/*", f"{rs}/*", state, start, end, max_files=1)
    assert canon([tuple(r) for r in got.collect()]) == want


def test_dedup_across_restarts(spark):
    # made-up lines: the same line lands in both runs, and twice in the second
    a = sale("23-A", 1.0, dt.datetime(2024, 7, 1), posted=dt.datetime(2024, 7, 2))
    b = sale("23-B", None, None, customer=None, posted=dt.datetime(2024, 7, 3))
    df1 = spark.createDataFrame([a, b], schemas.INVOICE_RECENT)
    df2 = spark.createDataFrame([a, a, b], schemas.INVOICE_RECENT)
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="st-")
    df1.coalesce(1).write.parquet(f"{src}/1")
    jobs.sales_dedup_stream(spark, f"{src}/*", state)
    df2.coalesce(1).write.parquet(f"{src}/2")
    got = jobs.sales_dedup_stream(spark, f"{src}/*", state)
    assert sorted((r.item, r.copies) for r in got.collect()) == [("23-A", 3), ("23-B", 2)]
    distinct = spark.read.parquet(f"{state}/distinct")
    assert distinct.count() == 2


def test_daily_watermark_drops_late_lines(spark):
    # made-up lines, landed in three files: the third brings a line for a day long closed
    day = lambda d, h=9: dt.datetime(2024, 7, d, h)
    f1 = [sale("23-A", 1.0, day(1), posted=day(1)), sale("23-A", 2.0, day(1, 15), posted=day(1))]
    f2 = [sale("23-A", 5.0, day(10), posted=day(10))]
    f3 = [sale("23-A", 7.0, day(1, 20), posted=day(11)), sale("23-A", 1.0, day(20), posted=day(20))]
    src, state = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="st-")
    for i, rows in enumerate([f1, f2, f3]):
        spark.createDataFrame(rows, schemas.INVOICE_RECENT).coalesce(1).write.parquet(f"{src}/{i}")
        got = jobs.daily_sales_watermarked_stream(spark, f"{src}/*", state, lateness="3 days")
    rows = {(r.day, r.item): (r.quantity, r.lines) for r in got.collect()}
    assert rows[(dt.date(2024, 7, 1), "23-A")] == (3.0, 2)   # the late 7.0 never reaches a closed day
    assert (dt.date(2024, 7, 20), "23-A") not in rows         # still open: no later line moved the watermark
