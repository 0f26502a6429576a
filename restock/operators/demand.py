"""Net demand per item and calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.dates import month_start


def monthly_sales(lines: DataFrame, ordered: bool = True) -> DataFrame:
    """Net quantity per (item, month) over already-selected sales lines.

    Returns net off against sales; a null quantity counts as 0, so a group of
    only null quantities gives 0.0.  The aggregation is partial before the
    shuffle, so a very hot item costs one row per map task, not one per line.
    """
    out = (lines.groupBy("item", month_start(F.col("invoice_date")).alias("month"))
           .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity")))
    return out.orderBy("month", "item") if ordered else out


def item_totals(monthly: DataFrame, with_map: bool = False) -> DataFrame:
    """Per item: summed net quantity and the number of months with positive net sales.

    With `with_map`, the same single aggregation also builds the month -> quantity
    map the plan shows, so the monthly table is read once for both.
    """
    aggs = [F.sum("quantity").alias("net_quantity"),
            F.count_if(F.col("quantity") > 0).alias("active_months")]
    if with_map:
        aggs.append(F.map_from_entries(F.array_sort(F.collect_list(F.struct("month", "quantity")))).alias("monthly"))
    return monthly.groupBy("item").agg(*aggs)


def monthly_sales_two_windows(lines: DataFrame, first: tuple, second: tuple) -> tuple[DataFrame, DataFrame]:
    """Monthly net sales for two report windows from one pass over the lines.

    `lines` must cover both windows (item present).  One aggregation keeps, per
    (item, month), the sum and line count inside each window; each window's
    monthly table is then the months where it had lines.
    """
    def inside(w):
        return F.col("invoice_date").between(F.lit(w[0]), F.lit(w[1]))

    q = F.coalesce(F.col("quantity"), F.lit(0.0))
    both = (lines.where(inside(first) | inside(second))
            .groupBy("item", month_start(F.col("invoice_date")).alias("month"))
            .agg(F.sum(F.when(inside(first), q)).alias("q1"), F.count_if(inside(first)).alias("n1"),
                 F.sum(F.when(inside(second), q)).alias("q2"), F.count_if(inside(second)).alias("n2")))
    one = both.where(F.col("n1") > 0).select("item", "month", F.coalesce("q1", F.lit(0.0)).alias("quantity"))
    two = both.where(F.col("n2") > 0).select("item", "month", F.coalesce("q2", F.lit(0.0)).alias("quantity"))
    return one, two


def monthly_sales_by_cutoff(lines: DataFrame) -> DataFrame:
    """Monthly net sales, and what they were at midnight before each month's last day, from one pass.

    `lines` have an item.  `early_quantity` is null for an item without a line by then.
    """
    early = F.col("invoice_date") <= F.last_day("invoice_date").cast("timestamp_ntz")
    q = F.coalesce("quantity", F.lit(0.0))
    return lines.groupBy("item", month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum(q).alias("quantity"), F.sum(F.when(early, q)).alias("early_quantity"))


def monthly_sales_until(by_cutoff: DataFrame, last_day) -> DataFrame:
    """The monthly sales of a window that ends at midnight before the last day of a month."""
    month = F.lit(last_day.replace(day=1))
    quantity = F.when(F.col("month") < month, F.col("quantity")).when(F.col("month") == month, F.col("early_quantity"))
    return by_cutoff.select("item", "month", quantity.alias("quantity")).where("quantity is not null")
