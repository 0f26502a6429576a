"""A table kept current by change files, which are merged with it on reading.

`base/v=<n>` holds the whole table as it was after change n, and `changes/batch=<n>` the rows
that change n brought.  A change writes its own rows only.  Once `compact_after` changes have
gathered, the merged table becomes the next base.  Spark's job commit makes each folder
visible as a whole, so readers see a change completely or not at all, and a change that was
interrupted is written anew.  Folders that a later base replaces stay where they are, for
readers that still use them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.sinks.versioned import committed_versions, version_path, write_version

CHANGE = "batch="


def newest_rows(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping, for each key, the row of the newest change; null keys are keys like any other."""
    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*keys, "batch")]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("row"))
        return newest.select(*(F.col(c) if c in keys else F.col(f"row.{c}") for c in rows.columns if c != "batch"))
    return merge


class ChangeTable:
    """`merge` turns base and change rows, told apart by the column `batch`, into the table's rows."""

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], compact_after: int = 20):
        self.spark, self.root, self.merge, self.compact_after = spark, root, merge, compact_after

    def _state(self) -> tuple[int | None, list[int]]:
        """Number of the newest base, and of the changes after it."""
        bases = committed_versions(self.spark, f"{self.root}/base")
        changes = committed_versions(self.spark, f"{self.root}/changes", CHANGE)
        return (bases[-1], [n for n in changes if n > bases[-1]]) if bases else (None, changes)

    def apply(self, rows: DataFrame, number: int | None = None) -> int:
        """Add a change and return its number; one that was applied before is not applied again."""
        base, changes = self._state()
        newest = max([-1 if base is None else base, *changes])
        if number is None:
            number = newest + 1
        elif number in changes or base is not None and number <= base:
            return number
        rows.write.mode("overwrite").parquet(version_path(f"{self.root}/changes", number, CHANGE))
        if len(changes) + 1 >= self.compact_after:
            write_version(self.read(), f"{self.root}/base", max(newest, number))
        return number

    def read(self) -> DataFrame | None:
        """The table as of the newest change; None before the first."""
        base, changes = self._state()
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(version_path(f"{self.root}/base", base)).withColumn("batch", F.lit(-1)))
        if changes:
            paths = [version_path(f"{self.root}/changes", n, CHANGE) for n in changes]
            parts.append(self.spark.read.option("basePath", f"{self.root}/changes").parquet(*paths))
        if not parts:
            return None
        return self.merge(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))
