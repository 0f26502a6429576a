"""A keyed table updated by micro-batches, as the sink of a streaming aggregation.

In update mode a streaming aggregation emits the complete new value of every key that
changed in the batch.  Each batch becomes a change of the table with the batch's id, so a
replayed batch changes nothing (see `sinks.change_table`).  The change files are also a feed
of what changed, for readers further on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.sinks.change_table import ChangeTable, newest_rows


def upsert_sink(root: str, keys: list[str]):
    """`foreachBatch` function that upserts each micro-batch into the keyed table at `root`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        ChangeTable(batch.sparkSession, root, newest_rows(keys)).apply(batch, batch_id)
    return sink


def read_table(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    return ChangeTable(spark, root, newest_rows(keys)).read()
