"""The stock list and checks over the item master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.config import DEFAULT
from restock.functions.numeric import round2_exact
from restock.functions.text import (currency_text, first_match_number, sold_at_full_price,
                                    starts_with_any)

STOCK_LIST_COLUMNS = ["item", "item_name", "stock", "committed", "on_order", "available", "bin_loc",
                      "barcode", "wholesale_price", "bale", "bale_price", "w_price", "b_price"]


def wholesale_price(price_present, price_text, cfg=DEFAULT):
    """0.0 when the price field is absent, else the first number in its text (null if none)."""
    return F.when(~price_present, F.lit(0.0)).otherwise(first_match_number(price_text, cfg.price_pattern))


def stock_list(entries: DataFrame, cfg=DEFAULT, ordered: bool = True) -> DataFrame:
    """Active, priced stock list of plan-prefix items from both fetches of the item master.

    Entries are the flat item table.  Both fetches are combined as a distinct union
    over the listed fields, so an item whose fetches disagree keeps both versions.
    """
    e = entries.where(
        F.coalesce(F.col("is_active"), F.lit(False))
        & F.col("number").startswith(cfg.plan_prefix)
        & ~starts_with_any(F.col("number"), cfg.stock_list_exclude))
    w = wholesale_price(F.col("price_present"), F.col("price_text"), cfg)
    priced = e.select(
        "uid",
        F.col("number").alias("item"), F.col("name").alias("item_name"),
        F.col("on_hand").alias("stock"), "committed", "on_order", "available",
        F.when(~F.col("bin_present"), F.lit("")).otherwise(
            F.coalesce(F.col("bin_loc"), F.lit("None"))).alias("bin_loc"),
        F.when(~F.col("barcode_present"), F.lit("")).otherwise(F.col("barcode")).alias("barcode"),
        w.alias("wholesale_price"),
        F.when(~F.col("bale_present"), F.lit("")).otherwise(F.col("bale_text")).alias("bale"),
    ).withColumn("bale_price", round2_exact(F.col("wholesale_price") * F.lit(cfg.bale_factor)))
    out = (priced.distinct()
           .withColumn("w_price", currency_text(F.col("wholesale_price")))
           .withColumn("b_price", F.when(
               sold_at_full_price(F.col("item"), F.col("item_name"), cfg), F.col("w_price"))
               .otherwise(currency_text(F.col("bale_price"))))
           .select(*STOCK_LIST_COLUMNS))
    return out.orderBy("item") if ordered else out


def plan_items(stock: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Distinct (item, item_name, stock) that the plan shows: named, plan prefix, not excluded."""
    return (stock.where(F.col("item_name").isNotNull()
                        & F.col("item").startswith(cfg.plan_prefix)
                        & ~starts_with_any(F.col("item"), cfg.plan_exclude))
            .select("item", "item_name", "stock").distinct())
