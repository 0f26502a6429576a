"""Item-master pages: flattening landed pages into one typed row per item entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_COLUMNS = ["page_id", "fetched_at", "sort_order", "uid", "number", "name", "is_active",
                "on_hand", "committed", "on_order", "available", "bin_loc", "barcode",
                "bale_text", "price_text", "bin_present", "barcode_present", "bale_present",
                "price_present"]

_CUSTOM = [("CustomField1", "bin_loc", "bin_present"), ("CustomField2", "barcode", "barcode_present"),
           ("CustomField3", "bale_text", "bale_present"), ("CustomList2", "price_text", "price_present")]


def item_entries(pages: DataFrame, position: bool = False) -> DataFrame:
    """One row per element of `items` in every page, both fetch orders, nothing deduplicated.

    With `position`, each entry also has its place in the page.  Pages hold a bounded number
    of items, so the explode stays within one task's memory.
    """
    e = pages.select("page_id", "fetched_at", "sort_order", F.posexplode("items").alias("position", "e"))
    cols = [
        *["position"] * position, "page_id", "fetched_at", "sort_order",
        F.col("e.UID").alias("uid"), F.col("e.Number").alias("number"),
        F.col("e.Name").alias("name"), F.col("e.IsActive").alias("is_active"),
        F.col("e.QuantityOnHand").alias("on_hand"), F.col("e.QuantityCommitted").alias("committed"),
        F.col("e.QuantityOnOrder").alias("on_order"), F.col("e.QuantityAvailable").alias("available"),
    ]
    cols += [F.col(f"e.{src}.Value").alias(val) for src, val, _ in _CUSTOM]
    cols += [F.col(f"e.{src}").isNotNull().alias(flag) for src, _, flag in _CUSTOM]
    return e.select(*cols)


def read_item_responses(spark, path: str) -> DataFrame:
    """Landed item-master responses as JSON documents (`{"Items": [...]}`, one per file or line)
    turned into the page layout: one row per document with its items array.

    `page_id` is the file path, `fetched_at` the file's modification time and
    `sort_order` is taken from an `asc`/`desc` folder or file name when present.
    """
    from pyspark.sql import types as T

    from restock import schemas

    schema = T.StructType([T.StructField("Items", T.ArrayType(schemas.ITEM_ENTRY, True), True)])
    docs = (spark.read.schema(schema).option("multiLine", True).json(path)
            .select(F.col("_metadata.file_path").alias("page_id"), "Items", "_metadata.file_modification_time"))
    order = F.regexp_extract(F.col("page_id"), r"(?i).*(?<![a-z])(asc|desc)(?![a-z])", 1)
    return docs.select(
        "page_id", F.col("file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.lower(F.when(order != "", order)).alias("sort_order"), F.lit(1).alias("page_no"),
        F.size("Items").alias("item_count"), F.col("Items").alias("items"))


def write_item_table(pages: DataFrame, path: str) -> None:
    """Write the flat item table, replacing earlier output."""
    item_entries(pages).write.mode("overwrite").parquet(path)
