"""Unusual sales lines: quantity and price far from the item's usual values, odd timing.

Each item's typical quantity and unit price are its medians, and their spread the
median absolute deviation (MAD), both from a bounded-memory quantile summary.  A
line's robust z-score is 0.6745 * (value - median) / MAD; beyond `z_limit` it is an
outlier.  Where over half of an item's values are equal, the MAD is 0 and the mean absolute
deviation takes its place, so that a lone wild value still stands out.  Timing flags mark lines posted long after, or before, their invoice date.
Per-item statistics are one row per item and are joined back to the lines, so the
join's small side never grows with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROBUST = 0.6745
# Standard deviation over mean absolute deviation of a normal distribution.
MEAN_TO_SPREAD = 1.253314
PARTS = 32


def _robust_z(value: Column, median: Column, mad: Column, mean: Column) -> Column:
    return (F.when(mad > 0, F.lit(ROBUST) * (value - median) / mad)
            .when(mean > 0, (value - median) / (F.lit(MEAN_TO_SPREAD) * mean)))


def item_medians(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    return sales.groupBy("item").agg(
        F.percentile_approx("quantity", 0.5, accuracy).alias("qty_median"),
        F.percentile_approx("unit_price", 0.5, accuracy).alias("price_median"),
        F.count(F.lit(1)).alias("item_lines"))


def with_item_stats(lines: DataFrame, stats: DataFrame) -> DataFrame:
    """Lines with the figures of their item; the lines of one item are dealt to PARTS keys, however many there are."""
    dealt = lines.withColumn("part", F.pmod(F.xxhash64("invoice_no", "posted_at"), F.lit(PARTS)))
    return dealt.join(stats.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["item", "part"]).drop("part")


def sales_line_anomalies(sales: DataFrame, z_limit: float = 3.5, late_days: float = 30.0,
                         min_lines: int = 5, accuracy: int = 10000) -> DataFrame:
    """Every valid line with an item, scored; `is_outlier` when any score or timing flag trips.

    Items with fewer than `min_lines` lines get no quantity or price score.
    """
    lines = sales.where(F.col("item").isNotNull())
    med = item_medians(lines, accuracy)
    dev = (with_item_stats(lines, med)
           .withColumn("qty_dev", F.abs(F.col("quantity") - F.col("qty_median")))
           .withColumn("price_dev", F.abs(F.col("unit_price") - F.col("price_median"))))
    mad = dev.groupBy("item").agg(F.percentile_approx("qty_dev", 0.5, accuracy).alias("qty_mad"),
                                 F.percentile_approx("price_dev", 0.5, accuracy).alias("price_mad"),
                                 F.avg("qty_dev").alias("qty_mean"), F.avg("price_dev").alias("price_mean"))
    stats = med.join(mad, "item")
    delay = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("posted_at")) / F.lit(86400e6)
    enough = F.col("item_lines") >= min_lines
    scored = (with_item_stats(lines, stats)
              .withColumn("quantity_z", F.when(enough, _robust_z(F.col("quantity"), F.col("qty_median"), F.col("qty_mad"), F.col("qty_mean"))))
              .withColumn("price_z", F.when(enough, _robust_z(F.col("unit_price"), F.col("price_median"), F.col("price_mad"), F.col("price_mean"))))
              .withColumn("delay_days", delay)
              .withColumn("late_posting", F.col("delay_days") > late_days)
              .withColumn("posted_before_invoice", F.col("delay_days") < 0))
    outlier = (F.coalesce(F.abs("quantity_z") > z_limit, F.lit(False))
               | F.coalesce(F.abs("price_z") > z_limit, F.lit(False))
               | F.coalesce(F.col("late_posting"), F.lit(False))
               | F.coalesce(F.col("posted_before_invoice"), F.lit(False)))
    return scored.select(
        "source", "invoice_no", "customer", "item", "quantity", "unit_price", "invoice_date", "posted_at",
        "quantity_z", "price_z", "delay_days", "late_posting", "posted_before_invoice", outlier.alias("is_outlier"))
