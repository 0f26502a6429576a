"""The printed supplier-quote report as tidy quote rows and the quote matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.config import DEFAULT
from restock.functions.dates import parse_day_month_year
from restock.functions.numeric import truncate_long
from restock.functions.text import plain_number, quote_label


def forward_fill(df: DataFrame, group: str, order: str, value: str, out: str,
                 bucket_rows: int = 100_000) -> DataFrame:
    """Carry the last non-null `value` down each `group` in `order` (a row number).

    A segmented scan, so no group is ever processed by one task as a whole: rows
    are cut into buckets of `bucket_rows` consecutive row numbers; each bucket's
    last non-null value is found with a partial aggregation; those per-bucket
    values (a table of groups x buckets, far smaller than the rows) are carried
    forward across buckets; and each bucket fills its own rows, starting from the
    value carried into it.
    """
    b = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_rows)))
    # every bucket with its own last non-null value (null when it has none)
    last_in_bucket = b.groupBy(group, "_bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_last"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(F.col(group).alias("_g"), F.col("_bucket").alias("_b"),
                                  F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    within = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cond = F.col(group).eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b"))
    filled = (b.join(carry, cond, "left")
              .withColumn(out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(within), F.col("_carry"))))
    return filled.drop("_bucket", "_carry", "_g", "_b")


def quote_rows(grid: DataFrame, cfg=DEFAULT, bucket_rows: int = 100_000) -> DataFrame:
    """Detail rows of the banded report with the item of their band carried down.

    A row without a quantity is a band heading whose item is in the second cell;
    otherwise the first cell is the candidate item.  The item of a row is the last
    candidate at or above it in the same report; rows before the first candidate
    get none.  Headings are filled before rows are filtered on status.
    """
    body = grid.where(F.col("row_no") > cfg.quote_preamble_rows).withColumn(
        "_cand", F.when(F.col("c4").isNull(), F.col("c1")).otherwise(F.col("c0")))
    filled = forward_fill(body, "report_id", "row_no", "_cand", "item", bucket_rows)
    return filled.drop("_cand").where(F.col("c5").isNotNull())


def _label_and_quantity():
    return [quote_label(F.col("c7"), F.col("c9"), F.col("c6"), F.col("c8"), F.col("c10")).alias("quote_label"),
            truncate_long(plain_number(F.col("c4"))).alias("quantity")]


def quote_lines(grid: DataFrame, cfg=DEFAULT, bucket_rows: int = 100_000) -> DataFrame:
    """Tidy quote rows: report, row, item, quote label and truncated quantity."""
    return quote_rows(grid, cfg, bucket_rows).select("report_id", "row_no", "item", *_label_and_quantity())


def supplier_quote_summary(grid: DataFrame, cfg=DEFAULT, bucket_rows: int = 100_000) -> DataFrame:
    """Per supplier code (second cell of a detail row): distinct quotes, items quoted,
    summed truncated quantity (nulls skipped) and detail rows."""
    rows = quote_rows(grid, cfg, bucket_rows).select(F.col("c1").alias("supplier"), "item", *_label_and_quantity())
    return (rows.where(F.col("supplier").isNotNull()).groupBy("supplier")
            .agg(F.countDistinct("quote_label").alias("quotes"), F.countDistinct("item").alias("items"),
                 F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("lines")))


def quote_matrix(lines: DataFrame) -> DataFrame:
    """Mean quoted quantity and number of rows per (item, quote label)."""
    return (lines.where(F.col("item").isNotNull() & F.col("quote_label").isNotNull()
                        & F.col("quantity").isNotNull())
            .groupBy("item", "quote_label")
            .agg(F.avg("quantity").alias("mean_quantity"), F.count(F.lit(1)).alias("lines")))


def quote_map(matrix: DataFrame) -> DataFrame:
    """Per item, a map quote label -> mean quantity."""
    return matrix.groupBy("item").agg(F.map_from_entries(F.array_sort(
        F.collect_list(F.struct("quote_label", "mean_quantity")))).alias("quotes"))


def supplier_lead_times(grid: DataFrame, cfg=DEFAULT, bucket_rows: int = 100_000) -> DataFrame:
    """Days from quote date to promised date per supplier code and shipping method.

    Detail rows whose quote date (fourth cell) and promised date (seventh cell) are
    both valid dd/mm/yyyy dates count; `quotes` is their number, and the lead time
    is summarised by its mean, minimum and maximum in days.
    """
    rows = quote_rows(grid, cfg, bucket_rows)
    lead = F.datediff(parse_day_month_year(F.col("c6")), parse_day_month_year(F.col("c3")))
    timed = (rows.select(F.col("c1").alias("supplier"), F.col("c10").alias("ship_via"), lead.alias("lead_days"))
             .where(F.col("supplier").isNotNull() & F.col("lead_days").isNotNull()))
    return timed.groupBy("supplier", "ship_via").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("lead_days").alias("mean_lead_days"),
        F.min("lead_days").alias("min_lead_days"), F.max("lead_days").alias("max_lead_days"))
