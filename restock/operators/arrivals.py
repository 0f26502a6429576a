"""When incoming orders arrive, against the day on which an item is out of stock or owed to customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.dates import iso_date_prefix
from restock.operators.buying import DAYS_PER_MONTH
from restock.operators.orders import open_lines


def arrivals(current: DataFrame) -> DataFrame:
    """Quantity of each item on each open order that has an arrival date."""
    lines = open_lines(current).withColumn("eta", iso_date_prefix(F.col("promised_date"))).where("eta is not null")
    return lines.groupBy("uid", "item").agg(F.min("po_number").alias("number"), F.min("eta").alias("eta"),
                                            F.sum(F.coalesce("quantity", F.lit(0.0))).alias("quantity"))


def arrival_days(arriving: DataFrame) -> DataFrame:
    """Quantity of each item that arrives on a day, and all that has arrived by its end.

    Orders are added up by day first, so the running total of an item that is on very
    many orders is still taken over a few calendar days.
    """
    by_day = Window.partitionBy("item").orderBy("eta").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arriving.groupBy("item", "eta").agg(F.sum("quantity").alias("arriving")).withColumn("arrived", F.sum("arriving").over(by_day))


def item_stock(entries: DataFrame) -> DataFrame:
    """Latest known stock and customer orders per item number; nulls count as 0.

    `entries` are item entries with their `position` in the page; of several at one time, the
    last one of the greatest page counts.
    """
    latest = F.max_by(F.struct("on_hand", "committed"), F.struct("fetched_at", "page_id", "position")).alias("latest")
    return entries.where("number is not null").groupBy(F.col("number").alias("item")).agg(latest).select(
        "item", *(F.coalesce(f"latest.{c}", F.lit(0.0)).alias(c) for c in ("on_hand", "committed")))


def order_reschedule(metrics: DataFrame, stock: DataFrame, current: DataFrame, today: Column) -> DataFrame:
    """How many days each incoming order comes after the item has run out (below 0: before).

    Stock and all orders due on earlier days are used up at the average demand.  Orders due on
    the same day don't count for each other, and overdue ones count as arriving today.  Items
    without demand never run out, so their days are null.
    """
    arriving = arrivals(current)
    demand = metrics.groupBy("item").agg(F.max("avg_per_month").alias("demand"))
    before = arrival_days(arriving).select("item", "eta", (F.col("arrived") - F.col("arriving")).alias("before"))
    units = F.greatest(F.coalesce("on_hand", F.lit(0.0)) + F.col("before"), F.lit(0.0))
    covered = F.when(F.col("demand") > 0, F.floor(DAYS_PER_MONTH * units / F.col("demand")))
    wait = F.greatest(F.datediff("eta", today), F.lit(0))
    return (arriving.join(demand, "item").join(before, ["item", "eta"]).join(stock, "item", "left")
            .withColumn("covered_days", covered)
            .select("uid", "item", "number", "eta", "quantity", "covered_days", (wait - F.col("covered_days")).alias("days_late")))


def backorder_dates(stock: DataFrame, current: DataFrame) -> DataFrame:
    """The day on which arrivals cover what an item owes beyond its stock, and what they leave open."""
    owed = stock.select("item", (F.col("committed") - F.col("on_hand")).alias("backordered")).where("backordered > 0")
    covers = F.min(F.when(F.col("arrived") >= F.col("backordered"), F.col("eta"))).alias("covered_on")
    open_units = F.greatest(F.col("backordered") - F.coalesce(F.sum("arriving"), F.lit(0.0)), F.lit(0.0)).alias("uncovered")
    return (owed.join(arrival_days(arrivals(current)), "item", "left").groupBy("item", "backordered").agg(covers, open_units)
            .select("item", "backordered", "covered_on", "uncovered"))
