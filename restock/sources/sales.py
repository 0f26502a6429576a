"""Sales extracts: typing, date validation and the quarantine of unreadable dates.

Both extracts are appended as they are; lines repeated within an extract and the
overlap between the two extracts are kept, because the purchasing report has
always counted them that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULT
from restock.functions.dates import day_month_year_in_months, parse_day_month_year

SALES_COLUMNS = ["source", "invoice_no", "customer", "item", "description", "quantity",
                 "unit_price", "amount", "invoice_date", "salesperson", "posted_at"]

QUARANTINE_COLUMNS = ["source", "invoice_no", "customer", "item", "quantity", "amount",
                      "raw_date", "posted_at", "reason"]


def _date_status(raw: Column, parsed: Column) -> Column:
    return (F.when(parsed.isNotNull(), F.lit("ok"))
            .when(raw.isNull() | raw.cast("string").rlike(r"^\s*$"), F.lit("missing"))
            .otherwise(F.lit("unreadable")))


def checked_sales(history: DataFrame, recent: DataFrame, cfg=DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both extracts as one typed table with `date_status` and the raw history text.

    History dates are valid only as strict dd/mm/yyyy naming a real day; recent
    dates are valid when present.  Nothing is dropped here.  Extra columns named
    in `keep` (present in both inputs) are carried along.
    """
    h = history.select(*keep,
        F.lit("history").alias("source"), "invoice_no", "customer", "item", "description",
        "quantity", "unit_price", "amount",
        parse_day_month_year(F.col("invoice_date"), cfg.history_date_regex).alias("invoice_date"),
        "salesperson", "posted_at", F.col("invoice_date").alias("raw_date"))
    r = recent.select(
        *keep, F.lit("recent").alias("source"), "invoice_no", "customer", "item", "description",
        "quantity", "unit_price", "amount", "invoice_date", "salesperson", "posted_at",
        F.lit(None).cast("string").alias("raw_date"))
    both = h.unionByName(r)
    raw_for_status = F.when(F.col("source") == "history", F.col("raw_date")).otherwise(
        F.col("invoice_date").cast("string"))
    return both.withColumn("date_status", _date_status(raw_for_status, F.col("invoice_date")))


def valid_sales(history: DataFrame, recent: DataFrame, cfg=DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales lines with a valid invoice date (the clean sales table)."""
    return (checked_sales(history, recent, cfg, keep)
            .where(F.col("invoice_date").isNotNull())
            .select(*SALES_COLUMNS, *keep))


def quarantined_sales(history: DataFrame, recent: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Lines set aside because the invoice date is missing or unreadable."""
    return (checked_sales(history, recent, cfg)
            .where(F.col("date_status") != "ok")
            .withColumnRenamed("date_status", "reason")
            .select(*QUARANTINE_COLUMNS))


def window_lines(sales: DataFrame, start, end) -> DataFrame:
    """Sales lines the plan counts: item present, start <= invoice_date <= end (both inclusive)."""
    return sales.where(F.col("item").isNotNull()
                       & F.col("invoice_date").between(F.lit(start), F.lit(end)))


def extract_window_lines(history: DataFrame, recent: DataFrame, start, end, cfg=DEFAULT,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid window lines of both extracts, read as cheaply as the window allows.

    The bounds reach the recent extract's Parquet scan; history rows whose
    month/year text lies outside the window are dropped before their dates are
    parsed.  Both steps only remove rows the window would remove anyway.
    """
    history = history.where(day_month_year_in_months(F.col("invoice_date"), start, end))
    recent = recent.where(F.col("invoice_date").between(F.lit(start), F.lit(end)))
    return window_lines(valid_sales(history, recent, cfg, keep), start, end)


def with_line_key(extract: DataFrame, name: str = "line_key") -> DataFrame:
    """Add a stable identity per input line: a hash of its file name and row position.

    Identical repeated lines get different keys, and the key does not depend on
    how Spark splits or schedules the scan.
    """
    return extract.withColumn(name, F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index")))


def write_sales_tables(history: DataFrame, recent: DataFrame, clean_path: str,
                       quarantine_path: str, cfg=DEFAULT) -> None:
    """Write the typed sales table (partitioned by invoice month) and its quarantine beside it.

    Both writes replace earlier output.  Rows are range-partitioned on
    (invoice_month, invoice_no), so a month holding a large share of the lines is
    written by several tasks while each task still writes few month folders.
    """
    clean = valid_sales(history, recent, cfg).withColumn(
        "invoice_month", F.date_format("invoice_date", "yyyy-MM"))
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (clean.repartitionByRange(parts, "invoice_month", "invoice_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", 5_000_000)
     .partitionBy("invoice_month").parquet(clean_path))
    quarantined_sales(history, recent, cfg).write.mode("overwrite").parquet(quarantine_path)


def read_sales_table(spark, path: str) -> DataFrame:
    """The typed sales table written by `write_sales_tables`, with its month partition column."""
    from pyspark.sql import types as T

    from restock import schemas

    fields = [T.StructField("source", T.StringType())] + [
        f for f in schemas.INVOICE_RECENT.fields] + [T.StructField("invoice_month", T.StringType())]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def table_window_lines(table: DataFrame, start, end) -> DataFrame:
    """Window lines from the typed sales table; the month filter prunes partition folders."""
    pruned = table.where(F.col("invoice_month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m")))
    return window_lines(pruned.select(*SALES_COLUMNS), start, end)
