"""The current-order table: latest fetched version of every purchase order.

Each load adds the latest documents of its batch as a change (see `change_table`).  Keeping
the greatest (fetched_at, doc_id) per uid is associative, commutative and idempotent, so
loading batches in any order, or loading one twice, gives the same table; an interrupted load
leaves the table as it was, and rerunning it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock import schemas
from restock.sinks.change_table import ChangeTable
from restock.sources.orders import PO_COLUMNS, latest_documents


def _table(spark: SparkSession, root: str) -> ChangeTable:
    return ChangeTable(spark, root, lambda rows: latest_documents(rows).select(*PO_COLUMNS))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    return _table(spark, root).read()


def upsert_documents(spark: SparkSession, root: str, batch: DataFrame) -> int:
    """Merge `batch` (po_documents rows) into the table under `root`; returns the number of the change."""
    batch = batch.select(*[f.name for f in schemas.PO_DOCUMENTS.fields])
    return _table(spark, root).apply(latest_documents(batch).select(*PO_COLUMNS))
