"""Items that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(common: DataFrame, block_items: int = 1_000) -> DataFrame:
    """All pairs of items of each basket, with `item_a` before `item_b`.

    A large basket is dealt into blocks of about `block_items` items that meet two by two, so
    no task pairs more than two blocks under one key.
    """
    blocks = common.groupBy("invoice_no").agg(F.ceil(F.count("*") / block_items).alias("blocks"))
    dealt = common.join(blocks, "invoice_no").withColumn("own", F.pmod(F.xxhash64("item"), "blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    a, b = (dealt.select("invoice_no", F.col("item").alias(f"item_{x}"), F.col("invoices").alias(f"invoices_{x}"),
                         F.col("own").alias(f"block_{x}"), others.alias(f"block_{y}")) for x, y in ("ab", "ba"))
    return a.join(b, ["invoice_no", "block_a", "block_b"]).where("item_a < item_b")


def items_bought_together(lines: DataFrame, min_invoices: int = 5) -> DataFrame:
    """Pairs of items on the same invoices more often than chance, with their lift.

    A basket is the set of items sold on one invoice; returns don't count.  Pairs share at
    least `min_invoices` baskets, and so does each of their items alone, which is why rarer
    items are left out before pairs are formed.  An invoice with m of the remaining items
    gives m * (m - 1) / 2 pairs; they are counted before they are shuffled.
    """
    baskets = lines.where("item is not null and quantity > 0").select("invoice_no", "item").distinct()
    total = baskets.agg(F.count_distinct("invoice_no").alias("n"))
    sold = baskets.groupBy("item").agg(F.count("*").alias("invoices")).where(F.col("invoices") >= min_invoices)
    common = baskets.join(sold, "item")
    pairs = (item_pairs(common).groupBy("item_a", "item_b")
             .agg(F.count("*").alias("invoices"), F.first("invoices_a").alias("invoices_a"), F.first("invoices_b").alias("invoices_b"))
             .where(F.col("invoices") >= min_invoices).withColumn("n", total.scalar()))
    together, apart = F.col("invoices") * F.col("n"), F.col("invoices_a") * F.col("invoices_b")
    return pairs.where(together > apart).select("item_a", "item_b", "invoices", "invoices_a", "invoices_b",
                                                (together / apart).alias("lift"))
