"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words at the marked places of a fixed mask and ignores those between.
Test items and documents are joined on these hashes, and each hit is verified by lining
up the two texts and comparing the words around it.  The masks together hit every run of
WINDOW words with at most two replaced, whichever two they are.  Shorter items have masks of
their own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.columns import flat, mix, slices, span_hashes, words

MASKS = ((0, 1, 3, 4, 5, 6), (0, 1, 3, 6, 7, 8))
WINDOW = 13
REPLACED = 2
BLOCK_ITEMS = 20_000
FILTER_BITS = 20

# Scripts without blanks between words, whose characters count as words, and their blanks and punctuation.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
_UNSPACED_GAPS = r"[\x{3000}-\x{3003}\x{3008}-\x{3011}\x{3014}-\x{301F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
# Other words are runs of ASCII letters and digits and of all non-ASCII bytes.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                       text: str = "text", block_items: int = BLOCK_ITEMS, min_words: int = 1) -> DataFrame:
    """One row for each document and test item that share a passage.

    A passage is shared if WINDOW words in a row agree in all but REPLACED places; of a
    shorter item all words count, and one in six may differ, so items of fewer than six
    words are found as exact copies.  Case and punctuation are ignored.  In scripts without
    blanks, such as Chinese, Japanese and Thai, each character counts as a word.  Columns:
    `key`, `item_key`, `matched_words` (most equal words of the item in one alignment) and
    `start_word` (the document's word that stands at the item's start in it; negative if
    the item's start is missing).

    A match of a few words proves little.  Only those with `min_words` equal words or more are
    returned, so shorter items are not looked for.

    The test items are sent to the tasks in blocks of `block_items`, so memory stays
    bounded for any number of them; the documents are read once for each block.  Null
    and empty texts share nothing, and rows without a key are reported with a null key.
    """
    items = benchmark.select(F.col(item_key).cast("long").alias("item"), F.col(text).alias("text")).where("text is not null")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = None
    for block in _blocks(items, block_items):
        part = _overlaps(docs, _Block(block, min_words)).where(F.col("matched_words") >= min_words)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "id long, item long, matched_words long, start_word long")
    return (found.groupBy("id", "item").agg(F.max(F.struct("matched_words", "start_word")).alias("best"))
            .select(F.col("id").alias(key), F.col("item").alias(item_key), "best.*"))


def _blocks(items: DataFrame, size: int) -> Iterator[pa.RecordBatch]:
    rows: list = []
    for row in items.toLocalIterator():
        rows.append(row)
        if len(rows) == size:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.item for r in rows], pa.int64()),
                                       pa.array([r.text for r in rows], pa.string())], names=["item", "text"])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words before each row."""
    spaced = pc.replace_substring_regex(pc.replace_substring_regex(column, _UNSPACED_GAPS, " "), _UNSPACED, r" \1 ")
    data, offsets = flat(pc.utf8_lower(spaced))
    starts, ends, first = words(data, offsets, _GAPS)
    return span_hashes(data, starts, ends), first


def replaceable(item_words: int) -> int:
    """How many words of a passage may differ."""
    return min(REPLACED, min(WINDOW, item_words) // 6)


def short_masks(item_words: int) -> list[tuple[int, ...]]:
    """Masks for an item shorter than WINDOW, one of which misses all replaced words, whichever they are.

    With two parts more than words that may differ, leaving out each choice of that many parts is enough.
    """
    left_out = replaceable(item_words)
    part = [i * (left_out + 2) // item_words for i in range(item_words)]
    return [tuple(i for i in range(item_words) if part[i] not in out) for out in combinations(range(left_out + 2), left_out)]


def seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the masked words from each word on."""
    n = max(0, len(hashes) - mask[-1])
    out = np.zeros(n, np.uint64)
    for i in mask:
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mix(out)


class _Block:
    """Word hashes and sorted seeds of some test items."""

    def __init__(self, batch: pa.RecordBatch, min_words: int = 1):
        self.ids = batch.column("item")
        self.hashes, self.first = word_hashes(batch.column("text"))
        self.row = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        self.tables = []
        sizes = np.diff(self.first)
        for mask in MASKS:
            places = np.arange(max(0, len(self.hashes) - mask[-1]))
            inside = (self.row[places] == self.row[places + mask[-1]]) & (sizes[self.row[places]] >= WINDOW)
            self._add(mask, places[inside])
        for size in range(min_words, WINDOW):
            for mask in short_masks(size):
                self._add(mask, self.first[:-1][sizes == size])

    def _add(self, mask: tuple[int, ...], places: np.ndarray) -> None:
        """Look for the seeds of a mask at these places."""
        if len(places):
            found = seeds(self.hashes, mask)[places]
            order = np.argsort(found, kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[found >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((mask, found[order], places[order], present))

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Pairs of a word's place in `hashes` and in the block where a seed agrees."""
        pairs = [np.zeros((0, 2), np.int64)]
        for mask, known, places, present in self.tables:
            found = seeds(hashes, mask)
            at = np.flatnonzero(present[found >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(known, found[at], side) for side in ("left", "right"))
            count = high - low
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(np.stack([np.repeat(at, count), places[np.repeat(low, count) + nth]], axis=1))
        return np.concatenate(pairs)


def _overlaps(docs: DataFrame, block: _Block) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _matches(part, block)

    return docs.mapInArrow(run, "id long, item long, matched_words long, start_word long")


def _matches(part: pa.RecordBatch, block: _Block) -> pa.RecordBatch:
    hashes, first = word_hashes(part.column("text"))
    hits = block.hits(hashes)
    row = np.searchsorted(first, hits[:, 0], "right") - 1
    item = block.row[hits[:, 1]]
    # Hits on one diagonal belong to one alignment of the two texts.
    lined = np.unique(np.stack([row, item, hits[:, 0] - hits[:, 1]], axis=1), axis=0)
    out = []
    for r, i, shift in lined.tolist():
        a, b = max(block.first[i], first[r] - shift), min(block.first[i + 1], first[r + 1] - shift)
        equal = block.hashes[a:b] == hashes[a + shift:b + shift]
        if _shared(equal, int(block.first[i + 1] - block.first[i])):
            out.append((r, i, int(equal.sum()), int(block.first[i] + shift - first[r])))
    rows, items, matched, starts = zip(*out) if out else ((), (), (), ())
    return pa.RecordBatch.from_arrays([
        part.column("id").take(pa.array(rows, pa.int64())), block.ids.take(pa.array(items, pa.int64())),
        pa.array(matched, pa.int64()), pa.array(starts, pa.int64())], names=["id", "item", "matched_words", "start_word"])


def _shared(equal: np.ndarray, item_words: int) -> bool:
    """Whether some WINDOW words in a row (or the whole short item) agree but for REPLACED places."""
    size = min(WINDOW, item_words)
    if len(equal) < size:
        return False
    total = np.concatenate([[0], np.cumsum(equal)])
    return bool((total[size:] - total[:-size]).max() >= size - replaceable(item_words))
