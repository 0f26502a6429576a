"""Sold item texts that are one typing slip away from an item number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(text: Column, make) -> Column:
    """`make(position, text without that character)` for each character of a text."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: make(i, F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def _keys(whole: str, shorter: str, text: Column) -> Column:
    """Keys under which a text meets those one slip away.

    A text with one character more meets the other with that one left out.  Two texts that
    differ in one character are equal without it, and it stands at the same place.
    """
    return F.concat(F.array(F.concat(F.lit(whole), text)),
                    _shortened(text, lambda i, rest: F.concat(F.lit(shorter), rest)),
                    _shortened(text, lambda i, rest: F.concat(i.cast("string"), F.lit(" "), rest)))


def misspelt_items(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Unknown item texts with all item numbers that one inserted, deleted or replaced character makes of them.

    Texts and numbers meet by an equal key, so pairs further apart are never compared.  The
    texts are grouped first; how often one was sold doesn't matter.
    """
    numbers = entries.select("number").where("number is not null").distinct()
    texts = (sales.where("item is not null").groupBy("item")
             .agg(F.count("*").alias("lines"), F.sum(F.coalesce("quantity", F.lit(0.0))).alias("quantity"))
             .join(numbers.withColumnRenamed("number", "item"), "item", "left_anti"))
    # Longer texts than this have no number one slip away.
    longest = numbers.agg(F.max(F.length("number")) + 1).scalar()
    left = texts.where(F.length("item") <= longest).select("item", F.explode(_keys("+", "-", F.col("item"))).alias("key"))
    right = numbers.select("number", F.explode(_keys("-", "+", F.col("number"))).alias("key"))
    found = left.join(right, "key").groupBy("item").agg(F.array_sort(F.collect_set("number")).alias("candidates"))
    return texts.join(found, "item").select("item", "candidates", "lines", "quantity")
