"""Web pages in WARC files: a writer that stores equal payloads once, and a reader that survives damage.

Each record is a gzip member of its own.  The reader checks every member and record; where
a check fails it searches for the next gzip header or version line from which a valid
record can be read, goes on there, and reports the bytes in between as a gap.  Members of
several records are searched in the same way, as far as they can be unpacked.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import binary_files
from restock.llm.columns import slices
from restock.session import stored

VERSION = b"WARC/1.1"
MIN_REVISIT_BYTES = 100
FILE_BYTES = 32 << 20
DAMAGED = "member is damaged"
RECORD_ID = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_HEADERS = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)*)\r\n")


def write_archives(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each page.

    Among pages with the same payload of at least MIN_REVISIT_BYTES, the one with the
    smallest key is written in full and the others as revisits that refer to it.  A null
    page is an empty payload, and a null address is left out.  Pages without a key are
    written in full and never referred to.  Of pages with the same key, each is judged by its
    own payload.  `date` is the crawl's time, as in
    2024-05-01T00:00:00Z.
    """
    pages = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"),
                         F.coalesce(F.encode(html, "UTF-8"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    digests = stored(pages.select("id", "digest", F.length("payload").alias("size")))
    first = (digests.where((F.col("size") >= MIN_REVISIT_BYTES) & F.col("id").isNotNull()).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = digests.join(first, "digest").where("id > first").select("id", "digest", "first").distinct()
    total = digests.agg(F.sum("size")).first()[0] or 0
    files = max(1, -(-total // FILE_BYTES), pages.sparkSession.sparkContext.defaultParallelism)
    # Dealt by the keys of the join, payloads are shuffled once.
    records = pages.repartition(files, "id", "digest").join(revisits, ["id", "digest"], "left").select("id", "url", "first", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "payload"):
                # A member ends with the high byte of its length, which is zero below 16 MB; an empty member follows others.
                members = [gzip_member(record(**row, date=date)) for row in part.to_pylist()]
                rows = [(m if m[-1] == 0 else m + gzip_member(b""))[:-1] for m in members]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["value"])

    binary_files.write(records.mapInArrow(run, "value binary"), path)


def record(id: int | None, url: str | None, first: int | None, payload: bytes, date: str) -> bytes:
    """A response record, or a revisit that refers to the page `first`."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if first is None else http
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if id is None else id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Refers-To": None if first is None else RECORD_ID.format(first),
        "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None).encode()
    return VERSION + b"\r\n" + lines + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


@dataclass(frozen=True)
class Record:
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """Bytes from which no record could be read, and why."""

    start: int
    end: int
    reason: str


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """All valid records of an archive in their order, and a gap for each damaged stretch between them.

    Records and gaps inside a gzip member have the start and end of the member, or of the
    part of it that could be read.  From a damaged member only records with a digest are
    taken, as others can't be checked.
    """
    at = bad = 0
    reason = ""
    while at < len(data):
        found, end, wrong = _read_at(data, at)
        if found or not wrong:
            if bad < at:
                yield Gap(bad, at, reason)
            yield from found
            at = bad = end
            reason = wrong
        else:
            reason = reason or wrong
            at += 1
        if wrong:
            # Go on at the next place where a member or a record may start.
            following = _START.search(data, at)
            at = following.start() if following else len(data)
    if bad < at:
        yield Gap(bad, at, reason)


def _read_at(data: bytes, at: int) -> tuple[list[Record | Gap], int, str]:
    """The records that start at a place with the gaps between them, where they end, and what is wrong there."""
    if data[at:at + 2] != b"\x1f\x8b":
        found = _record_at(data, at)
        return ([], at, found) if isinstance(found, str) else ([found], found.end, "")
    text, end, wrong = _unpacked(data, at)
    inside, last, reason = [], 0, ""
    place = 0
    while place < len(text):
        found = _record_at(text, place, wrong == DAMAGED)
        if isinstance(found, str):
            reason = reason or found
            following = _VERSION_LINE.search(text, place + 1)
            place = following.start() if following else len(text)
            continue
        if last < place:
            inside.append(Gap(last, place, reason))
        inside.append(found)
        place = last = found.end
        reason = ""
    if not last and (text or wrong):
        return [], at, wrong or reason
    if wrong:
        # The rest is searched from where the last valid record was unpacked, but for a byte: a full one may read the checksum.
        unpacker = zlib.decompressobj(31)
        unpacker.decompress(memoryview(data)[at:], last - 1)
        end = len(data) - len(unpacker.unconsumed_tail)
    elif last < len(text):
        inside.append(Gap(last, len(text), reason))
    return [Gap(at, end, x.reason) if isinstance(x, Gap) else Record(at, end, x.headers, x.block) for x in inside], end, wrong


def _unpacked(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What can be unpacked of a gzip member, where it ends, and what is wrong with it."""
    unpacker = zlib.decompressobj(31)
    view, text, used, step = memoryview(data), [], at, binary_files.PIECE
    while not unpacker.eof:
        if used >= len(data):
            return b"".join(text), len(data), "member is cut off"
        before = unpacker.copy()
        try:
            text.append(unpacker.decompress(view[used:used + step]))
            used += step
        except zlib.error:
            # An error takes the text of its whole step with it, so come closer in smaller ones.
            if step == 1:
                return b"".join(text), used, DAMAGED
            unpacker, step = before, step // 2
    return b"".join(text), min(used, len(data)) - len(unpacker.unused_data), ""


def _record_at(data: bytes, at: int, digest_needed: bool = False) -> Record | str:
    head = _HEADERS.match(data, at)
    if not head:
        return "no record header"
    headers = {k.strip().lower(): v.strip() for k, _, v in
               (line.partition(":") for line in head[1].decode("utf-8", "replace").splitlines())}
    size = headers.get("content-length", "")
    end = head.end() + int(size) if re.fullmatch("[0-9]{1,18}", size) else -1
    if end < 0 or data[end:end + 4] != b"\r\n\r\n":
        return "length doesn't fit"
    block = data[head.end():end]
    digest = headers.get("warc-block-digest", "")
    if (digest_needed or digest.startswith("sha256:")) and not _fits(digest, block):
        return "digest doesn't fit"
    return Record(at, end + 4, headers, block)


def _fits(digest: str, block: bytes) -> bool:
    """Whether a digest in hexadecimal or base 32 is that of the block."""
    kind, _, value = digest.partition(":")
    if kind.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return False
    found = hashlib.new(kind.lower(), block).digest()
    return value.lower() in (found.hex(), base64.b32encode(found).decode().lower())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under `path`.

    Columns: `file`, `start` and `end` (bytes of the file), `gap` (why the bytes can't be
    read; null for records), `headers` (names in lower case), `http_headers` and `payload`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file"), batch.column("content")):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(file.as_py(), found))
                    size += len(rows[-1]["payload"] or b"")
                    if size > binary_files.PIECE or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("gap", pa.string()),
                        ("headers", pa.map_(pa.string(), pa.string())), ("http_headers", pa.string()), ("payload", pa.binary())])
    return binary_files.read(spark, path).mapInArrow(
        run, "file string, start long, end long, gap string, headers map<string,string>, http_headers string, payload binary")


def _row(file: str, found: Record | Gap) -> dict:
    out = {"file": file, "start": found.start, "end": found.end, "gap": None, "headers": None, "http_headers": None, "payload": None}
    if isinstance(found, Gap):
        return out | {"gap": found.reason}
    head, mark, payload = found.block.partition(b"\r\n\r\n")
    return out | {"headers": list(found.headers.items()), "http_headers": head.decode("utf-8", "replace") if mark else None,
                  "payload": payload if mark else found.block}
