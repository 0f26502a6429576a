"""What the item master said about each item at any time, from its successive fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.config import DEFAULT
from restock.operators.catalog import wholesale_price

STATE_COLUMNS = ["uid", "name", "is_active", "on_hand", "committed", "on_order", "available", "wholesale_price"]


def item_history(entries: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Validity periods of each item's state; the last one is open (`valid_to` null).

    `entries` are item entries with their `position` in the page.  Of several at one time, the
    last one of the greatest page counts.  A fetch that finds an item unchanged, or a page
    that is loaded again, starts no new period, and an item missing from a fetch keeps its state.
    An item has a few entries for each fetch, so its periods are found in one task.
    """
    state = F.struct(*(wholesale_price(F.col("price_present"), F.col("price_text"), cfg).alias(c) if c == "wholesale_price" else c
                       for c in STATE_COLUMNS))
    fetched = entries.where("number is not null").groupBy("number", "fetched_at").agg(
        F.max_by(state, F.struct("page_id", "position")).alias("state"))
    in_order = Window.partitionBy("number").orderBy("fetched_at")
    before = F.lag(F.struct("state")).over(in_order)
    changes = fetched.withColumn("before", before).where(~F.struct("state").eqNullSafe(F.col("before")))
    return changes.select("number", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"), "state.*")


def items_at(history: DataFrame, instant) -> DataFrame:
    """The state of all items known at an instant."""
    at = F.lit(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
