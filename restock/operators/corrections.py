"""Sales lines as they should have been recorded: counted once, with item numbers that exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.sales_analysis import RAW_SALES_COLUMNS, key_form

CORRECTED_COLUMNS = [*RAW_SALES_COLUMNS[:3], "item_recorded", *RAW_SALES_COLUMNS[3:]]


def without_overlap(sales: DataFrame) -> DataFrame:
    """Each line as often as in the extract that holds more copies of it.

    What both extracts hold counts once, and repeats within one extract stay.
    """
    copies = [F.count_if(F.col("source") == source) for source in ("history", "recent")]
    counted = sales.groupBy(*RAW_SALES_COLUMNS).agg(F.greatest(*copies).cast("int").alias("copies"))
    return counted.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*RAW_SALES_COLUMNS)


def item_corrections(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Item texts that miss the master only by case or surrounding blanks, with the one number they can mean."""
    numbers = entries.select("number").where("number is not null").distinct()
    # The aggregate keeps the key from being made for every line.
    texts = (sales.where("item is not null").groupBy("item").agg(F.max("item").alias("text"))
             .join(numbers.withColumnRenamed("number", "item"), "item", "left_anti"))
    meant = (numbers.groupBy(key_form(F.col("number")).alias("form"))
             .agg(F.min("number").alias("number"), F.count("*").alias("numbers")).where("numbers = 1"))
    return texts.withColumn("form", key_form(F.col("text"))).join(meant, "form").select(F.col("item").alias("item_recorded"), "number")


def corrected_sales(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """All sales lines for planning; `item_recorded` keeps the item text as it was recorded."""
    lines = without_overlap(sales).withColumnRenamed("item", "item_recorded")
    return (lines.join(item_corrections(sales, entries), "item_recorded", "left")
            .withColumn("item", F.coalesce("number", "item_recorded")).select(*CORRECTED_COLUMNS))
