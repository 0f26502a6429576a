"""Streaming jobs.  Each takes its source folder(s) and a state root folder.

Under `state_root` a job keeps `checkpoint/` (offsets, processed files and
operator state) and its output: `table/`, or `base/` and `changes/` where results are
updated in place.  Jobs run with an available-now
trigger: they process everything landed so far and stop; running them again
later processes only what landed since.  `max_files` bounds the files per
micro-batch so a large backlog is processed in steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock import schemas
from restock.config import DEFAULT
from restock.functions.dates import month_start
from restock.sinks.fs import exists
from restock.sources.sales import valid_sales
from restock.streaming.keyed_table import read_table, upsert_sink

SALES_COLS = [f.name for f in schemas.INVOICE_RECENT.fields]


def _stream(spark: SparkSession, path: str, schema, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _run_upsert(agg: DataFrame, state_root: str, keys: list[str], name: str) -> None:
    sink = upsert_sink(state_root, keys)
    q = (agg.writeStream.queryName(name).outputMode("update")
         .foreachBatch(sink)
         .option("checkpointLocation", f"{state_root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _result(spark: SparkSession, state_root: str, keys: list[str], schema: str) -> DataFrame:
    df = read_table(spark, state_root, keys)
    return df if df is not None else spark.createDataFrame([], schema)


def monthly_sales_stream(spark: SparkSession, source: str, state_root: str, max_files: int = 1) -> DataFrame:
    """Keep net quantity and lines per (item, invoice month) current as recent lines land.

    No window and no lateness cut: an old, back-dated line still updates its month.
    Every micro-batch's updated months are also emitted to `changes/batch=<id>`.
    """
    lines = _stream(spark, source, schemas.INVOICE_RECENT, max_files).where(
        F.col("item").isNotNull() & F.col("invoice_date").isNotNull())
    agg = lines.groupBy("item", month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity"), F.count(F.lit(1)).alias("lines"))
    _run_upsert(agg, state_root, ["item", "month"], "monthly_sales_stream")
    return _result(spark, state_root, ["item", "month"], "item string, month date, quantity double, lines bigint")


def item_running_totals_stream(spark: SparkSession, source: str, state_root: str, max_files: int = 1) -> DataFrame:
    """Running net quantity, lines, latest invoice date and latest posting per item."""
    lines = _stream(spark, source, schemas.INVOICE_RECENT, max_files).where(F.col("item").isNotNull())
    agg = lines.groupBy("item").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity"), F.count(F.lit(1)).alias("lines"),
        F.max("invoice_date").alias("last_invoice_date"), F.max("posted_at").alias("last_posted_at"))
    _run_upsert(agg, state_root, ["item"], "item_running_totals_stream")
    return _result(spark, state_root, ["item"], "item string, quantity double, lines bigint, "
                                      "last_invoice_date timestamp_ntz, last_posted_at timestamp_ntz")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpointed to the shared
    folder) unless the session already chose a state store; large keyed state such as
    the set of distinct lines does not fit executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.sparkContext.getConf().contains(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _write_batch_counts(log_root: str):
    """`foreachBatch` function appending one folder of per-line counts per micro-batch.

    The folder is named by batch id and overwritten on replay, so a replayed
    batch replaces its own counts instead of adding them twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*SALES_COLS).agg(F.count(F.lit(1)).alias("copies"))
        counts.write.mode("overwrite").parquet(f"{log_root}/batch={batch_id:012d}")
    return write


def sales_dedup_stream(spark: SparkSession, source: str, state_root: str, max_files: int = 1) -> DataFrame:
    """Pass each distinct recent line downstream once, and count identical copies.

    Two append-only outputs, so no micro-batch rewrites earlier results:
    `distinct/` receives each distinct line the first time it arrives (stateful
    `dropDuplicates` into an exactly-once file sink), and `copies_log/` one folder
    of per-line counts per micro-batch.  The returned table is the distinct lines
    with their copies, summed over the log.
    """
    use_rocksdb_state(spark)
    lines = _stream(spark, source, schemas.INVOICE_RECENT, max_files)
    first_seen = (lines.dropDuplicates(SALES_COLS).writeStream.queryName("sales_dedup_distinct")
                  .outputMode("append").format("parquet").option("path", f"{state_root}/distinct")
                  .option("checkpointLocation", f"{state_root}/checkpoint_distinct")
                  .trigger(availableNow=True).start())
    log_root = f"{state_root}/copies_log"
    counted = (lines.writeStream.queryName("sales_dedup_copies").foreachBatch(_write_batch_counts(log_root))
               .option("checkpointLocation", f"{state_root}/checkpoint_copies")
               .trigger(availableNow=True).start())
    first_seen.awaitTermination()
    counted.awaitTermination()
    schema = T.StructType(schemas.INVOICE_RECENT.fields + [T.StructField("copies", T.LongType())])
    if not exists(spark, log_root):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(log_root)
    return log.groupBy(*SALES_COLS).agg(F.sum("copies").alias("copies"))


def po_current_stream(spark: SparkSession, source: str, state_root: str, max_files: int = 1) -> DataFrame:
    """Current version of every order as documents land, in any order and possibly twice."""
    docs = _stream(spark, source, schemas.PO_DOCUMENTS, max_files)
    cols = ["doc_id", "fetched_at", "number", "status", "promised_date"]
    agg = docs.groupBy("uid").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "doc_id")).alias("d"))
    flat = agg.select("uid", *[F.col(f"d.{c}").alias(c) for c in cols])
    _run_upsert(flat, state_root, ["uid"], "po_current_stream")
    return _result(spark, state_root, ["uid"], "uid string, doc_id bigint, fetched_at timestamp_ntz, number string, "
                                      "status string, promised_date string")


def late_lines_stream(spark: SparkSession, source: str, state_root: str, grace_days: int = 5,
                      max_files: int = 1) -> DataFrame:
    """Append lines posted after their invoice month closed to a side table.

    A month closes `grace_days` days after the first instant of the next month.
    The stream is stateless; the file sink's commit log makes the side table
    exactly-once across restarts.
    """
    lines = _stream(spark, source, schemas.INVOICE_RECENT, max_files).where(F.col("invoice_date").isNotNull())
    month = month_start(F.col("invoice_date"))
    close = F.timestamp_add("DAY", F.lit(grace_days), F.add_months(month, 1).cast("timestamp_ntz"))
    late = (lines.withColumn("month", month).withColumn("close", close)
            .where(F.col("posted_at") > F.col("close"))
            .select("invoice_no", "item", "quantity", "invoice_date", "posted_at", "month",
                    (F.timestamp_diff("MICROSECOND", F.col("close"), F.col("posted_at")) / F.lit(86400e6))
                    .alias("delay_days")))
    path = f"{state_root}/table"
    q = (late.writeStream.queryName("late_lines_stream").outputMode("append").format("parquet")
         .option("path", path).option("checkpointLocation", f"{state_root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(path)


def daily_sales_watermarked_stream(spark: SparkSession, source: str, state_root: str,
                                   lateness: str = "3 days", max_files: int = 1) -> DataFrame:
    """Daily net quantity per item over invoice time, each day written once when final.

    A line's event time is its invoice time, or the time it was recorded if that is
    earlier, so a date mistyped into the future doesn't close the days before it.  The
    watermark trails the latest event time seen by `lateness`.  A day is
    emitted (append mode, exactly-once file sink) once the watermark passes its
    end, and its state is dropped; a line whose day is already behind the
    watermark is too late and is dropped.  Days still open at the end of a run
    are emitted by a later run, once newer lines move the watermark past them.
    """
    lines = (_stream(spark, source, schemas.INVOICE_RECENT, max_files)
             .where(F.col("item").isNotNull() & F.col("invoice_date").isNotNull())
             .withColumn("event_time", F.least("invoice_date", "posted_at").cast("timestamp"))
             .withColumn("day", F.col("invoice_date").cast("date"))
             .withWatermark("event_time", lateness))
    agg = (lines.groupBy(F.window("event_time", "1 day"), "day", "item")
           .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity"), F.count(F.lit(1)).alias("lines"))
           .select("day", "item", "quantity", "lines"))
    path = f"{state_root}/table"
    q = (agg.writeStream.queryName("daily_sales_watermarked_stream").outputMode("append").format("parquet")
         .option("path", path).option("checkpointLocation", f"{state_root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    schema = "day date, item string, quantity double, lines bigint"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def incremental_monthly_sales(spark: SparkSession, history_source: str, recent_source: str, state_root: str,
                              start, end, max_files: int = 4, cfg=DEFAULT) -> DataFrame:
    """Refresh the window's monthly sales from newly landed extract files only.

    Both extract folders are file streams: the checkpoint records which files
    were processed, each run reads only new ones, and only the (item, month)
    rows they touch are replaced.  History dates are validated exactly as in
    the batch table.
    """
    h = _stream(spark, history_source, schemas.INVOICE_HISTORY, max_files)
    r = _stream(spark, recent_source, schemas.INVOICE_RECENT, max_files)
    lines = valid_sales(h, r, cfg).where(
        F.col("item").isNotNull() & F.col("invoice_date").between(F.lit(start), F.lit(end)))
    agg = lines.groupBy("item", month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity"))
    _run_upsert(agg, state_root, ["item", "month"], "incremental_monthly_sales")
    return _result(spark, state_root, ["item", "month"], "item string, month date, quantity double")
