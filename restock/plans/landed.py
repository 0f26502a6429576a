"""The plan's inputs from landed files instead of tables.

Of the copies of a file, the main one is used if it could be read, else the fallback.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock import schemas
from restock.config import DEFAULT, PlanConfig
from restock.functions.dates import parse_day_month_year
from restock.plans.inputs import Inputs
from restock.session import stored
from restock.sources.landed import decode_files


def _moment(cell: Column) -> Column:
    """The time of a date cell, or of text that reads dd/mm/yyyy."""
    return F.coalesce(cell["time"], parse_day_month_year(cell["text"]))


class LandedInputs(Inputs):
    """The plan's inputs from landed file copies (see `schemas.LANDED_FILES`)."""

    def __init__(self, spark: SparkSession, files: DataFrame, cfg: PlanConfig = DEFAULT, window: tuple | None = None):
        super().__init__(spark, "", cfg, window)
        self.files = files

    @cached_property
    def decoded(self) -> DataFrame:
        return stored(decode_files(self.files))

    @cached_property
    def copies(self) -> DataFrame:
        """Every file copy, its problem, and whether it is the one that is used."""
        outcomes = self.decoded.where("row_no is null").select("file_id", "kind", "name", "location", "fetched_at", "problem")
        best = outcomes.where("problem is null").groupBy("kind", "name").agg(
            F.min_by("file_id", F.struct(F.col("location") != "main", "file_id")).alias("best"))
        return outcomes.join(best, ["kind", "name"], "left").select(
            *outcomes.columns, F.coalesce(F.col("best") == F.col("file_id"), F.lit(False)).alias("used"),
            F.col("best").isNotNull().alias("replaced"))

    def rejected_files(self) -> DataFrame:
        """Copies that can't be read, with the reason, and whether another copy took their place."""
        return self.copies.where("problem is not null").select("kind", "name", "location", "fetched_at", "problem", "replaced")

    def rows(self, *kinds: str) -> DataFrame:
        used = self.copies.where("used").select("file_id")
        return self.decoded.where(F.col("kind").isin(*kinds) & F.col("row_no").isNotNull()).join(used, "file_id", "left_semi")

    def sales_lines(self) -> DataFrame:
        """All lines of the sales workbooks, with the text of their date."""
        item, quantity, date = (F.col("cells")[i] for i in range(3))
        return self.rows("history", "recent").select(
            F.col("kind").alias("source"), "name", "row_no", item["text"].alias("item"),
            quantity["text"].try_cast("double").alias("quantity"), _moment(date).alias("invoice_date"), date["text"].alias("raw_date"))

    def undated_lines(self) -> DataFrame:
        """Sales lines without a valid date, which the plan leaves out."""
        return self.sales_lines().where("invoice_date is null").drop("invoice_date").withColumn(
            "reason", F.when(F.trim(F.coalesce("raw_date", F.lit(""))) == "", "missing").otherwise("unreadable"))

    def table(self, name: str) -> DataFrame:
        """An input in the layout of its table; sales of both kinds are in `invoice_recent`."""
        schema = schemas.TABLES[name]
        if name == "invoice_history":
            return self.spark.createDataFrame([], schema)
        found = getattr(self, f"_{name}")()
        return found.select(*(F.col(f.name).cast(f.dataType) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in schema))

    def _invoice_recent(self) -> DataFrame:
        return self.sales_lines().where("invoice_date is not null")

    def _report_window(self) -> DataFrame:
        start, end = F.col("cells")[0], F.col("cells")[1]
        iso = lambda cell: F.coalesce(_moment(cell), F.try_to_timestamp(cell["text"], F.lit("yyyy-MM-dd")).cast("timestamp_ntz"))
        return self.rows("window").where(start["text"].isNotNull() | end["text"].isNotNull()).select(
            iso(start).alias("start_date"), iso(end).alias("end_date"))

    def _po_watchlist(self) -> DataFrame:
        return self.rows("watchlist").select(F.col("cells")[0]["text"].alias("po_number")).where("po_number is not null")

    def _quote_grid(self) -> DataFrame:
        return self.rows("quotes").select(F.regexp_replace("name", r"\.[^.]*$", "").alias("report_id"), "row_no",
                                          *(F.col("cells")[i]["text"].alias(f"c{i}") for i in range(11)))

    def _responses(self, kind: str, entry: T.StructType) -> DataFrame:
        answer = T.StructType([T.StructField("Items", T.ArrayType(entry))])
        return self.rows(kind).select("file_id", "name", "fetched_at", F.from_json("document", answer)["Items"].alias("items"))

    def _item_pages(self) -> DataFrame:
        return self._responses("items", schemas.ITEM_ENTRY).withColumnRenamed("name", "page_id").withColumn("item_count", F.size("items"))

    def _po_documents(self) -> DataFrame:
        each = self._responses("orders", schemas.PO_RESPONSE).select("file_id", "fetched_at", F.explode("items").alias("o"))
        return each.select(F.col("file_id").alias("doc_id"), "fetched_at", *(
            F.col(f"o.{theirs}").alias(ours) for theirs, ours in zip(
                schemas.PO_RESPONSE.names, ["uid", "number", "comment", "promised_date", "journal_memo", "shipping_method", "status", "lines"])))
