"""Purchase-order documents: current version per order, watch list, order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.text import po_label

PO_COLUMNS = ["uid", "doc_id", "fetched_at", "number", "comment", "promised_date",
              "journal_memo", "shipping_method", "status", "lines"]


def latest_documents(docs: DataFrame) -> DataFrame:
    """The current version of each order: greatest fetched_at, ties to the greater doc_id.

    `max_by` is a mergeable aggregate: partial results are combined before the
    shuffle, so an order fetched many times never gathers its versions in one place.
    The result does not depend on the order or batching of the documents.
    """
    payload = F.struct(*[c for c in PO_COLUMNS if c != "uid"])
    latest = docs.groupBy("uid").agg(
        F.max_by(payload, F.struct("fetched_at", "doc_id")).alias("d"))
    return latest.select("uid", *[F.col(f"d.{c}").alias(c) for c in PO_COLUMNS if c != "uid"])


def read_order_responses(spark, path: str) -> DataFrame:
    """Landed purchase-order responses as JSON documents (`{"Items": [orders...]}`) in the
    order-document layout: one row per order, fetched at the file's modification time.

    A document id is derived from the file and the order's position in it, so the
    same file read twice gives the same ids (upserts stay idempotent).
    """
    from pyspark.sql import types as T

    from restock import schemas

    schema = T.StructType([T.StructField("Items", T.ArrayType(schemas.PO_RESPONSE))])
    docs = (spark.read.schema(schema).option("multiLine", True).json(path)
            .select(F.col("_metadata.file_path").alias("file"), "_metadata.file_modification_time",
                    F.posexplode("Items").alias("pos", "o")))
    return docs.select(
        F.xxhash64("file", "pos").alias("doc_id"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("o.UID").alias("uid"), F.col("o.Number").alias("number"), F.col("o.Comment").alias("comment"),
        F.col("o.PromisedDate").alias("promised_date"), F.col("o.JournalMemo").alias("journal_memo"),
        F.col("o.ShippingMethod").alias("shipping_method"), F.col("o.Status").alias("status"),
        F.col("o.Lines").alias("lines"))


def watched_documents(current: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Current orders whose number equals a watch-list entry exactly (repeats count once)."""
    wanted = watchlist.select(F.col("po_number").alias("number")).where(F.col("number").isNotNull())
    return current.join(wanted, "number", "left_semi")


def _label() -> Column:
    return po_label(F.col("number"), F.col("comment"), F.col("promised_date"),
                    F.col("journal_memo"), F.col("shipping_method")).alias("po_label")


def order_headers(orders: DataFrame) -> DataFrame:
    """The label of each order as the report header prints it."""
    return orders.select(_label())


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per line of each order, with its header fields kept alongside."""
    return orders.select(
        "uid", "number", "comment", "promised_date", "journal_memo", "shipping_method", "status",
        F.explode("lines").alias("line"))


def transaction_lines(orders: DataFrame) -> DataFrame:
    """Item lines (Type 'Transaction') with the item number, quantity and the order label."""
    lines = order_lines(orders).where(F.col("line.Type") == "Transaction")
    return lines.select(
        "uid", F.col("number").alias("po_number"),
        _label(),
        F.col("line.RowID").alias("row_id"), F.col("line.Item.Number").alias("item"),
        F.col("line.BillQuantity").alias("quantity"), "status", "promised_date",
        "shipping_method")
