"""Monthly demand with returns taken off the month of the sale that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.dates import month_start

DEMAND_COLUMNS = ["item", "month", "sold", "returned", "unmatched", "quantity"]


def demand_after_returns(sales: DataFrame, start, end) -> DataFrame:
    """Units sold per item and month of the window, less those that the customer brought back at any time.

    A returned unit takes back the customer's latest sold unit that isn't taken back yet; at one
    instant, sales come before returns.  Think of a stack of sold units whose height rises with
    sales and falls with returns: a unit is taken back if the height later falls below it, so
    heights and their minima say everything.  What a customer did with an item in a month comes
    down to two numbers first, the units returned from earlier months and those left for later
    ones, and only these are compared across months.  Returns of units that were never
    sold, and all returns without a customer, are `unmatched`.
    """
    at, quantity = F.col("invoice_date"), F.coalesce("quantity", F.lit(0.0))
    period = ["item", "customer", "month", "side"]
    # Months that the window cuts have a part outside it.
    side = F.when(at < F.lit(start), -1).when(at > F.lit(end), 1).otherwise(0)
    moments = (sales.where("item is not null")
               .select("item", "customer", month_start(at).alias("month"), side.alias("side"),
                       F.when(F.col("customer").isNotNull(), at).alias("at"), quantity.alias("quantity"))
               .groupBy(*period, "at").agg(F.sum(F.greatest("quantity", F.lit(0.0))).alias("sold"),
                                           F.sum(F.greatest(-F.col("quantity"), F.lit(0.0))).alias("back")))
    height = F.sum(F.col("sold") - F.col("back")).over(
        Window.partitionBy(*period).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    periods = (moments.withColumn("height", height).groupBy(*period)
               .agg(F.sum("sold").alias("sold"), F.sum("back").alias("back"), F.min("height").alias("lowest"))
               .withColumn("earlier", F.when(F.col("customer").isNull(), F.col("back")).otherwise(F.greatest(-F.col("lowest"), F.lit(0.0))))
               .withColumn("left", F.col("sold") - F.col("back") + F.col("earlier")))
    months = Window.partitionBy("item", "customer").orderBy("month", "side")
    until_now = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, after = months.rowsBetween(Window.unboundedPreceding, -1), months.rowsBetween(1, Window.unboundedFollowing)
    levels = (periods.where("customer is not null")
              .withColumn("top", F.sum(F.col("left") - F.col("earlier")).over(until_now))
              .withColumn("low", F.col("top") - F.col("left"))
              .withColumn("unmatched", F.greatest(F.least(F.coalesce(F.min("low").over(before), F.lit(0.0)), F.lit(0.0)) - F.col("low"), F.lit(0.0)))
              .withColumn("later", F.col("top") - F.greatest("low", F.least("top", F.min("low").over(after)))))
    nameless = periods.where("customer is null").withColumn("unmatched", F.col("back")).withColumn("later", F.lit(0.0))
    columns = ["item", "month", "side", "sold", "unmatched", (F.col("back") - F.col("earlier") + F.col("later")).alias("returned")]
    return (levels.select(*columns).unionByName(nameless.select(*columns)).where("side = 0").groupBy("item", "month")
            .agg(F.sum("sold").alias("sold"), F.least(F.sum("returned"), F.sum("sold")).alias("returned"), F.sum("unmatched").alias("unmatched"))
            .withColumn("quantity", F.col("sold") - F.col("returned") - F.col("unmatched")).select(*DEMAND_COLUMNS))
