"""Binary part files written and read through Spark, on any file system it can reach."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.sinks.fs import is_mounted

PIECE = 1 << 20


def pieces(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Cut a stream of bytes into rows for `write`: each ends before a zero byte, which is left out.

    The stream must end with a zero byte.
    """
    held = bytearray()
    for chunk in chunks:
        held += chunk
        if len(held) >= PIECE and (cut := held.rfind(b"\0")) >= 0:
            yield bytes(held[:cut])
            del held[:cut + 1]
    if held:
        yield bytes(held[:-1])


def write(rows: DataFrame, path: str, column: str = "value") -> None:
    """Write the binary rows of each partition to one file, with a zero byte after each row.

    Spark's text writer copies bytes as they are; its line separator supplies the zeros.
    """
    rows.select(F.col(column).cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def read(spark: SparkSession, path: str, mapped: bool = False) -> DataFrame:
    """One row for each part file that isn't empty: `file` (its name) and `content`.

    With `mapped`, files on a file system that every machine has mounted come with their path,
    `local`, in place of the content, so that tasks can map them into memory.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    name = F.element_at(F.split("path", "/"), -1).alias("file")
    if mapped and is_mounted(spark, path):
        return files.select(name, F.url_decode(F.replace(F.regexp_replace("path", "^file:/+", "/"), F.lit("+"), F.lit("%2B"))).alias("local"))
    return files.select(name, "content")
