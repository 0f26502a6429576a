"""Files as they land: workbooks and JSON responses, with a second place to look for each.

Every file copy is decoded once, on an executor.  Its rows come with an outcome row that tells
whether the whole file could be read, so that one that broke off never adds half of its rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock import schemas
from restock.sinks.fs import exists
from restock.sources.workbook import DATE_TEXT, sheet_cells

# For each kind of workbook, its sheet (None: the first) and the headers of the columns to read (None: all).
WORKBOOKS = {
    "history": (None, ("Item", "Quantity", "Invoice Date")),
    "recent": (None, ("Item", "Quantity", "Invoice Date")),
    "window": ("Sheet1", ("StartDate YYYY-MM-DD", "EndDate YYYY-MM-DD")),
    "watchlist": ("Sheet1", ("PurchaseOrderNumber",)),
    "quotes": (None, None),
}
RESPONSES = ("items", "orders")
DECODED = """file_id long, kind string, name string, location string, fetched_at timestamp_ntz, problem string,
             row_no long, cells array<struct<text:string,time:timestamp_ntz>>, document string"""
_CELLS = pa.list_(pa.struct([("text", pa.string()), ("time", pa.timestamp("us"))]))
ROWS_AT_ONCE = 10_000


def files_in_folders(spark: SparkSession, main: str, fallback: str | None = None) -> DataFrame:
    """The files under `main` and `fallback`, each in a subfolder named after its kind.

    Columns as in `schemas.LANDED_FILES`.  A folder that is missing counts as empty.
    """
    out = spark.createDataFrame([], schemas.LANDED_FILES)
    for location, folder in (("main", main), ("fallback", fallback)):
        if folder and exists(spark, folder):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            parts = F.split("path", "/")
            out = out.unionByName(files.select(
                F.xxhash64("path").alias("file_id"), F.element_at(parts, -2).alias("kind"),
                F.url_decode(F.replace(F.element_at(parts, -1), F.lit("+"), F.lit("%2B"))).alias("name"),
                F.lit(location).alias("location"), F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"), "content"))
    return out


def _sheet(kind: str, content: bytes) -> Iterator[tuple[int, list[dict | None], None]]:
    """Number and wanted cells of each row of a workbook; the first row holds the headers."""
    sheet, headers = WORKBOOKS[kind]
    rows = sheet_cells(content, sheet)
    places = range(11)
    if headers:
        found = [str(c).strip() for c in next(rows, (0, []))[1]]
        if missing := [h for h in headers if h not in found]:
            raise ValueError(f"no column {missing[0]}")
        places = [found.index(h) for h in headers]
    for row_no, cells in rows:
        picked = [cells[i] if i < len(cells) else None for i in places]
        yield row_no, [{"text": c.strftime(DATE_TEXT), "time": c} if isinstance(c, dt.datetime) else {"text": c, "time": None}
                       for c in picked], None


def _response(content: bytes) -> Iterator[tuple[int, None, str]]:
    text = content.decode("utf-8-sig")
    answer = json.loads(text)
    if not isinstance(answer, dict) or not isinstance(answer.get("Items"), list):
        raise ValueError("no list Items")
    yield 1, None, text


def decode_files(files: DataFrame) -> DataFrame:
    """The rows of every file copy, and for each copy an outcome row (without `row_no`) with its problem, if any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in range(batch.num_rows):
                file_id, kind, name, location, fetched_at, content = (c[file].as_py() for c in batch.columns)
                problem = None

                def records(rows: list) -> pa.RecordBatch:
                    row_no, cells, document = zip(*rows)
                    n = len(rows)
                    return pa.RecordBatch.from_arrays(
                        [pa.array([file_id] * n, pa.int64()), *(pa.array([x] * n, pa.string()) for x in (kind, name, location)),
                         pa.array([fetched_at] * n, pa.timestamp("us")), pa.array([problem] * n, pa.string()),
                         pa.array(row_no, pa.int64()), pa.array(cells, _CELLS), pa.array(document, pa.string())],
                        names=["file_id", "kind", "name", "location", "fetched_at", "problem", "row_no", "cells", "document"])

                try:
                    if kind not in WORKBOOKS and kind not in RESPONSES:
                        raise ValueError(f"unknown kind {kind}")
                    rows = _response(content) if kind in RESPONSES else _sheet(kind, content)
                    while chunk := list(islice(rows, ROWS_AT_ONCE)):
                        yield records(chunk)
                except Exception as error:  # a damaged file can fail in any way; the reason is kept
                    problem = f"{type(error).__name__}: {error}"
                yield records([(None, None, None)])

    return files.select("file_id", "kind", "name", "location", "fetched_at", "content").mapInArrow(run, DECODED)
