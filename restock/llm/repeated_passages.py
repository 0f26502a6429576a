"""Exact removal of passages that stand in an earlier document, by suffix sorting.

Every window of `length` bytes belongs to an anchor, the run of ANCHOR bytes in it with
the least hash, so equal windows have equal anchors wherever they stand.  A piece is the text
of neighbouring windows with one anchor.  Documents are packed into blocks of a few megabytes,
and each block sends the hashes of its different pieces to buckets by anchor.  There, every piece
is found to be a copy of one with a smaller key, which makes it a repeat as a whole, or to share its
anchor with different pieces, or neither.  So however many copies a piece has, a bucket sees it
once a block, and only one copy is compared with other pieces.

Pieces to compare are dealt to tasks by anchor; if an anchor has too many different ones for a
task, their windows are compared by a grouped minimum instead.  A task ranks the suffixes of
its pieces by their first `length` bytes; suffixes of one rank start with equal windows.

Short anchors stand in different passages by chance, and the oftener the more text there is.
Long ones cut the text into more pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.columns import BASE, flat, mix, powers, slices, span_hashes
from restock.session import stored

ANCHOR = 24
INDEX_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20  # of text for each bucket of hashes
CACHE_BYTES = 1 << 18
LONGEST_RUN = 4_096
REPEATED, COMPARED, MANY = 1, 2, 3  # what a bucket says about a piece; 0 if it stands alone
_SEPARATOR = 0xFF  # in no UTF-8 text


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes that a string of `length` bytes covers which also starts in a smaller key.

    Columns: `key`, `text_bytes` (the whole text in UTF-8), `removed` (start and end of each
    maximal removed run) and `kept` (the remaining bytes in a row).  Strings are judged on the
    input and never cross documents.  Null texts count as empty, texts shorter than `length`
    stay whole, and rows without a key stay whole and take nothing from others.  So do rows
    whose key also stands at a different text; equal rows count as one document.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    rows, limit = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), INDEX_BYTES
    unclear = stored(rows.groupBy("id").agg(F.min(F.xxhash64("text")).alias("one"), F.max(F.xxhash64("text")).alias("other"))
                     .where("one != other").select("id", F.lit(True).alias("unclear")))
    blocks = stored(rows.join(unclear, "id", "left").select("id", F.expr("id is not null and unclear is null").alias("judged"), "text")
                    .mapInArrow(_blocks, "ids array<long>, judged array<boolean>, sizes array<long>, packed binary")
                    .withColumn("block", F.monotonically_increasing_id()))
    size = blocks.agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    hashes = blocks.mapInArrow(lambda batches: _hashes(batches, length, buckets),
                               "bucket long, block long, anchors binary, digests binary, ids binary")
    verdicts = hashes.groupBy("bucket").applyInArrow(lambda table: _judge(table, limit // length),
                                                     "bucket long, block long, verdicts binary")
    judged = stored(verdicts.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "verdicts"))).alias("buckets"))
                    .select("block", F.col("buckets.verdicts").alias("verdicts")))
    pieces = stored(blocks.join(judged, "block").mapInArrow(
        lambda batches: _pieces(batches, length, buckets), "anchor long, large boolean, block long, id long, start long, piece binary"))
    sorted_pieces = pieces.where("not large").drop("large").repartition("anchor").sortWithinPartitions("anchor")
    runs = (sorted_pieces.mapInArrow(lambda batches: _repeats(batches, length), "block long, start long, end long")
            .unionByName(_repeated_windows(pieces.where("large"), length)))
    removed = runs.groupBy("block").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return blocks.join(judged, "block", "left").join(removed, "block", "left").mapInArrow(
        lambda batches: _cut(batches, length, buckets),
        "id long, text_bytes binary, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", key)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some megabytes of documents in one row, in the order of their keys."""
    packer = zstandard.ZstdCompressor(3)
    for batch in batches:
        for part in slices(batch.sort_by("id")):
            data, offsets = flat(part.column("text"))
            yield pa.RecordBatch.from_pylist([{
                "ids": part.column("id").to_pylist(), "judged": part.column("judged").to_pylist(),
                "sizes": np.diff(offsets).tolist(), "packed": packer.compress(data.tobytes())}], pa.schema([
                    ("ids", pa.list_(pa.int64())), ("judged", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                    ("packed", pa.binary())]))


def windows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, and the first and last window's start."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=total[1:])
    least = mix((total[ANCHOR:] - total[:-ANCHOR]) * powers(len(data) + 1, pow(BASE, -1, 1 << 64))[:len(data) - ANCHOR + 1])
    width, size = length - ANCHOR + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    begins, ends = (np.repeat(edge, np.diff(offsets)) for edge in (offsets[:-1], offsets[1:]))
    start = np.flatnonzero(ends - np.arange(len(data)) >= length)
    anchor, place = least[start], start - begins[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1) | (place[1:] % LONGEST_RUN == 0)
    first = np.flatnonzero(new)
    return anchor[first], start[first], start[np.append(first[1:], len(start)) - 1] if len(start) else start


class _Block:
    """A block's texts in a row, its pieces in a fixed order, and which of them it sends to the buckets."""

    def __init__(self, row: dict, length: int, buckets: int):
        self.number, self.ids, self.offsets = row["block"], row["ids"], np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
        self.text = zstandard.ZstdDecompressor().decompress(row["packed"])
        data, offsets, found, a = np.frombuffer(self.text, np.uint8), self.offsets, [], 0
        while a < len(self.ids):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CACHE_BYTES, "right")) - 1)
            part = data[offsets[a]:offsets[b]]
            anchor, first, last = windows(part, offsets[a:b + 1] - offsets[a], length)
            found.append((anchor, span_hashes(part, first, last + length), first + offsets[a], last + length + offsets[a]))
            a = b
        anchor, digest, start, end = (np.concatenate(x) for x in zip(*found))
        place = np.searchsorted(offsets, start, "right") - 1
        judged = np.array(row["judged"])[place]
        self.anchor, self.digest, self.start, self.end = anchor[judged], digest[judged], start[judged], end[judged]
        self.key = np.array([i or 0 for i in self.ids], np.int64)[place[judged]]
        # The first of equal pieces has the smallest key.
        _, first, self.piece = np.unique(self.digest, return_index=True, return_inverse=True)
        bucket = self.anchor[first] % np.uint64(buckets)
        self.order = np.argsort(bucket, kind="stable")
        self.first, self.sent, self.bucket = first, first[self.order], bucket[self.order].astype(np.int64)

    def verdicts(self, answers: list[bytes] | None) -> np.ndarray:
        """What the buckets say about each piece."""
        said = np.zeros(len(self.first), np.uint8)
        said[self.order] = np.frombuffer(b"".join(answers or ()), np.uint8)
        return np.where(self.key > self.key[self.first][self.piece], REPEATED, said[self.piece])


def _read(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[tuple[dict, _Block]]:
    for batch in batches:
        for n in range(batch.num_rows):
            row = batch.slice(n, 1).to_pylist()[0]
            yield row, _Block(row, length, buckets)


def _hashes(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each block and bucket with the hashes and keys of the block's different pieces.

    With the bucket, four bytes of an anchor tell it from almost all others; a mistake only
    has two pieces compared in vain.
    """
    packer = zstandard.ZstdCompressor(1)
    for _, block in _read(batches, length, buckets):
        if not len(block.sent):
            continue
        begin = np.flatnonzero(np.concatenate([[True], block.bucket[1:] != block.bucket[:-1]]))
        parts = np.split(block.sent, begin[1:])
        yield pa.RecordBatch.from_arrays([
            pa.array(block.bucket[begin]), pa.array(np.full(len(begin), block.number)),
            pa.array([(block.anchor[p] // np.uint64(buckets)).astype(np.uint32).tobytes() for p in parts], pa.binary()),
            pa.array([block.digest[p].tobytes() for p in parts], pa.binary()),
            pa.array([packer.compress(np.diff(block.key[p], prepend=0).tobytes()) for p in parts], pa.binary())],
            names=["bucket", "block", "anchors", "digests", "ids"])


def _judge(table: pa.Table, most: int) -> pa.Table:
    """Whether each piece of a bucket repeats one with a smaller key, or must be compared with others of its anchor."""
    unpacker = zstandard.ZstdDecompressor()
    anchor = np.frombuffer(b"".join(table.column("anchors").to_pylist()), np.uint32)
    digest = np.frombuffer(b"".join(table.column("digests").to_pylist()), np.uint64)
    key = np.concatenate([np.cumsum(np.frombuffer(unpacker.decompress(x), np.int64)) for x in table.column("ids").to_pylist()])
    order = np.lexsort((digest, anchor))
    anchor, digest, key = anchor[order], digest[order], key[order]
    other_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    other = other_anchor | np.concatenate([[True], digest[1:] != digest[:-1]])
    piece, begin = np.cumsum(other) - 1, np.flatnonzero(other)
    first = np.minimum.reduceat(key, begin)
    begin = np.flatnonzero(other_anchor[begin])
    pieces = np.diff(np.append(begin, len(first)))
    shared = np.minimum.reduceat(first, begin) < np.maximum.reduceat(first, begin)
    compared = np.repeat(np.where(shared, np.where(pieces > most, MANY, COMPARED), 0), pieces)
    verdict = np.empty(len(order), np.uint8)
    verdict[order] = np.where(key > first[piece], REPEATED, compared[piece])
    ends = np.cumsum([len(x) // 4 for x in table.column("anchors").to_pylist()])
    return pa.table({"bucket": table.column("bucket"), "block": table.column("block"),
                     "verdicts": pa.array([v.tobytes() for v in np.split(verdict, ends[:-1])], pa.binary())})


def _pieces(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The text of each piece to compare, and whether its anchor has too many for one task."""
    for row, block in _read(batches, length, buckets):
        said = block.verdicts(row["verdicts"])
        at = np.flatnonzero(said >= COMPARED)
        yield pa.RecordBatch.from_arrays([
            pa.array(block.anchor[at].view(np.int64)), pa.array(said[at] == MANY), pa.array(np.full(len(at), block.number)),
            pa.array(block.key[at]), pa.array(block.start[at]),
            pa.array([block.text[a:b] for a, b in zip(block.start[at].tolist(), block.end[at].tolist())], pa.binary())],
            names=["anchor", "large", "block", "id", "start", "piece"])


def _repeated_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Windows of the pieces that also start in a document with a smaller key."""
    each = pieces.select("id", "block", "start", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("nth")).select(
        "id", "block", (F.col("start") + F.col("nth")).alias("start"), F.substring("piece", F.col("nth") + 1, F.lit(length)).alias("window"))
    least = each.groupBy("window").agg(F.min("id").alias("least"))
    return each.join(least, "window").where("id > least").select("block", "start", (F.col("start") + length).alias("end"))


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Index the pieces of a few anchors at a time; all pieces of an anchor stay together."""
    held, size = [], 0
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        last = 0
        if held and anchor[0] != held[-1].column("anchor")[-1].as_py() and size >= INDEX_BYTES:
            yield _earlier(pa.Table.from_batches(held), length)
            held, size = [], 0
        ends = flat(batch.column("piece"))[1][1:]
        for cut in cuts:
            if size + ends[cut - 1] - (ends[last - 1] if last else 0) >= INDEX_BYTES:
                held.append(batch.slice(last, cut - last))
                yield _earlier(pa.Table.from_batches(held), length)
                held, size, last = [], 0, cut
        held.append(batch.slice(last))
        size += ends[-1] - (ends[last - 1] if last else 0)
    if held:
        yield _earlier(pa.Table.from_batches(held), length)


def _earlier(table: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of bytes covered by windows that also start in a document with a smaller key."""
    ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy()
    # Equal pieces go into the index once, with their smallest document.
    coded = table.column("piece").combine_chunks().dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    piece = coded.indices.to_numpy()
    data, offsets = flat(coded.dictionary)
    owner = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, piece, ids)
    sizes = np.diff(offsets)
    text = np.insert(data, offsets[1:], _SEPARATOR)
    begin = offsets[:-1] + np.arange(len(sizes))
    count = sizes - length + 1
    first = np.cumsum(count) - count
    window = np.repeat(begin - first, count) + np.arange(count.sum())
    group = equal_prefixes(text, length)[window]
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, np.repeat(owner, count))
    least = least[group]
    # Back from distinct pieces to all of them.
    n = count[piece]
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    repeated = least[np.repeat(first[piece], n) + nth] < np.repeat(ids, n)
    begins = repeated & ((nth == 0) | ~np.concatenate([[False], repeated[:-1]]))
    stops = repeated & (np.append(nth[1:] == 0, True) | ~np.append(repeated[1:], False))
    row = np.repeat(np.arange(len(ids)), n)[begins]
    return pa.RecordBatch.from_arrays([pa.array(table.column("block").to_numpy()[row]), pa.array(starts[row] + nth[begins]),
                                       pa.array(starts[row] + nth[stops] + length)], names=["block", "start", "end"])


def equal_prefixes(text: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix, in the order of their first `length` bytes; equal first bytes have equal numbers.

    The suffixes are ranked by prefix doubling.  `text` is taken as a ring.
    """
    rank, size = text.astype(np.uint64), 1
    while size < length:
        # Two prefixes may overlap; so the last step ends at `length`.
        step = min(size, length - size)
        both = (rank << np.uint64(min(32, 8 * size))) | np.roll(rank, -step)
        # Four bytes fit into 32 bits as they are; longer prefixes are numbered in their order.
        size += step
        rank = both if size <= 4 and size < length else np.unique(both, return_inverse=True)[1].astype(np.uint64)
    return rank.astype(np.int64)


def _cut(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The documents of each block, with and without what is repeated."""
    for row, block in _read(batches, length, buckets):
        whole = block.verdicts(row["verdicts"]) == REPEATED
        depth = np.zeros(len(block.text) + 1, np.int32)
        np.add.at(depth, np.concatenate([block.start[whole], np.array(row["starts"] or [], np.int64)]), 1)
        np.add.at(depth, np.concatenate([block.end[whole], np.array(row["ends"] or [], np.int64)]), -1)
        gone = np.cumsum(depth[:-1]) > 0
        out = []
        for key, a, b in zip(block.ids, block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).tolist()
            text, cuts = block.text[a:b], [0, *edges, b - a]
            out.append({"id": key, "text_bytes": text, "kept": b"".join(text[x:y] for x, y in zip(cuts[::2], cuts[1::2])),
                        "removed": [{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])]})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("id", pa.int64()), ("text_bytes", pa.binary()),
            ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))
