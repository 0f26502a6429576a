"""Item records that are the same product: connected components over shared UIDs and barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.components import connected_components


def identity_links(entries: DataFrame) -> DataFrame:
    """(number, key) pairs: a number is linked to each UID and non-empty barcode of its entries."""
    uid = entries.where(F.col("uid").isNotNull() & F.col("number").isNotNull()).select(
        "number", F.concat(F.lit("U:"), F.col("uid")).alias("key"))
    bar = entries.where(F.col("barcode_present") & F.col("barcode").isNotNull() & (F.col("barcode") != "")
                        & F.col("number").isNotNull()).select(
        "number", F.concat(F.lit("B:"), F.col("barcode")).alias("key"))
    return uid.unionByName(bar).distinct()


def connected_numbers(links: DataFrame) -> DataFrame:
    """Label every number with the smallest number of its connected component.

    All numbers of a key are linked to the smallest of them, which connects the same
    numbers as linking each two would.
    """
    first = links.groupBy("key").agg(F.min("number").alias("first"))
    found = connected_components(links.join(first, "key").select("number", "first"), "number", "first")
    return (links.select("number").distinct().join(found.withColumnRenamed("node", "number"), "number", "left")
            .select("number", F.coalesce("component", "number").alias("label")))


def item_identity_clusters(entries: DataFrame) -> DataFrame:
    """Numbers in components of two or more numbers, with the component's smallest number and size."""
    labels = connected_numbers(identity_links(entries))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select("number", F.col("label").alias("cluster_id"), "cluster_size"))
