"""Short-horizon demand forecast per plan item, learned from the monthly sales history.

The forecast is a smoothed level: the mean net quantity per calendar month over
the trailing `lookback` months (months without sales count as 0, months before
an item's first sale do not), floored at 0.  Unlike the report's average per
active month, it does not ignore the months in which an item did not sell, so it
does not overstate demand for slow or intermittent items.  Items with at least
`min_seasonal_months` of history get a month-of-year factor (that month's mean
over the whole-series mean), moved `seasonal_weight` of the way from 1 so one
unusual year does not dominate.  `backtest` measures the forecast against the
active-month average on held-out months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.dates import month_start
from restock.functions.numeric import round_half_even, safe_divide


def history_monthly(sales: DataFrame, end) -> DataFrame:
    """Net quantity per item and month over every valid line up to `end` (no start bound)."""
    return (sales.where(F.col("item").isNotNull() & (F.col("invoice_date") <= F.lit(end)))
            .groupBy("item", month_start(F.col("invoice_date")).alias("month"))
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0.0))).alias("quantity")))


def seasonal_factors(monthly: DataFrame, last_month, weight: float, min_months: int) -> DataFrame:
    """(item, moy, factor) for items whose series up to `last_month` spans `min_months` or more."""
    last = F.lit(last_month).cast("date")
    m = monthly.where(F.col("month") <= last)
    first = m.groupBy("item").agg(F.min("month").alias("first"))
    grid = first.select("item", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    series = grid.join(m, ["item", "month"], "left").withColumn("q", F.coalesce(F.col("quantity"), F.lit(0.0)))
    overall = series.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.avg("q").alias("mean"))
    by_moy = series.groupBy("item", F.month("month").alias("moy")).agg(F.avg("q").alias("moy_mean"))
    return (by_moy.join(overall, "item")
            .where((F.col("n") >= min_months) & (F.col("mean") > 0))
            .select("item", "moy", (F.lit(1.0) + F.lit(weight) * (F.col("moy_mean") / F.col("mean") - 1))
                    .alias("factor")))


def level_forecast(monthly: DataFrame, items: DataFrame, last_month, horizon: int = 3,
                   lookback: int = 12, seasonal_weight: float = 0.5,
                   min_seasonal_months: int = 24) -> DataFrame:
    """Forecast for the `horizon` months after `last_month` from months up to `last_month`."""
    last = F.lit(last_month).cast("date")
    first_in = F.add_months(last, 1 - lookback)
    m = monthly.where(F.col("month") <= last)
    per = m.groupBy("item").agg(
        F.min("month").alias("first"),
        F.sum(F.when(F.col("month") >= first_in, F.col("quantity"))).alias("recent_total"))
    span = F.least(F.lit(lookback), (F.months_between(last, F.col("first")) + 1).cast("int"))
    level = F.greatest(F.coalesce(safe_divide(F.col("recent_total"), span), F.lit(0.0)), F.lit(0.0))
    j = items.join(per, "item", "left").withColumn("level", F.coalesce(level, F.lit(0.0)))
    rows = (j.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
            .withColumn("month", F.add_months(last, F.col("h"))).withColumn("moy", F.month("month")))
    if seasonal_weight:
        rows = rows.join(seasonal_factors(monthly, last_month, seasonal_weight, min_seasonal_months),
                         ["item", "moy"], "left")
    else:
        rows = rows.withColumn("factor", F.lit(None).cast("double"))
    forecast = F.greatest(F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0)), F.lit(0.0))
    return rows.select("item", "item_name", "stock", "month", forecast.alias("forecast"))


def backtest(monthly: DataFrame, items: DataFrame, last_month, horizon: int = 3, lookback: int = 12):
    """Weighted absolute percentage error of the forecast and of the active-month average.

    Trains on months up to `last_month` minus `horizon` and scores the next
    `horizon` months; the average is taken over all training months.  Returns
    (forecast_wape, average_wape) as Python floats.
    """
    last = F.lit(last_month).cast("date")
    cut = F.add_months(last, -horizon)
    train = monthly.where(F.col("month") <= cut)
    cut_value = monthly.sparkSession.range(1).select(cut.alias("c")).first().c
    fc = level_forecast(train, items, cut_value, horizon, lookback)
    avg = (train.groupBy("item").agg(F.sum("quantity").alias("s"), F.count_if(F.col("quantity") > 0).alias("n"))
           .select("item", round_half_even(safe_divide(F.col("s").cast("long"), F.col("n"))).alias("avg")))
    actual = monthly.where((F.col("month") > cut) & (F.col("month") <= last))
    j = (fc.join(avg, "item", "left").join(actual, ["item", "month"], "left")
         .select(F.coalesce(F.col("quantity"), F.lit(0.0)).alias("a"), "forecast",
                 F.coalesce(F.col("avg"), F.lit(0.0)).alias("avg")))
    r = j.agg(F.sum(F.abs(F.col("forecast") - F.col("a"))).alias("ef"),
              F.sum(F.abs(F.col("avg") - F.col("a"))).alias("eb"),
              F.sum(F.abs("a")).alias("den")).first()
    den = r.den or 0.0
    return (r.ef / den if den else 0.0, r.eb / den if den else 0.0)
