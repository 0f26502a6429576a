"""Stretches of words that repeat with a fixed period, by an enhanced suffix array.

Where a repetition of period p ends, the word sequence of length p before it stands twice in
a row and goes on differently after either copy.  The two copies start suffixes with exactly
p words in common, so they part at an interval of the suffix array whose common prefix (LCP)
is p words long.  Each interval is split in two at its least LCP value.  For each suffix i of
the smaller part, the inverse suffix array tells whether i + p or i - p lies in the other
part.  Each such pair is a square, which is rotated to the left as far as the words allow;
squares that end up as the same stretch are one run, with the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.columns import SPACE, flat, slices, words

SLICE_BYTES = 2 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(docs: DataFrame, min_exponent: int = 4, min_length: int = 6, text: str = "text", runs: str = "runs",
              collapsed: str = "collapsed") -> DataFrame:
    """Append the periodic runs of each whole text, and the text without the repetitions.

    Words are parted by white space and numbered from 0.  A run is a stretch of words with
    smallest period p (words p apart are equal) and at least `min_length` words and
    `min_exponent` periods (two or more), which no neighbouring word continues.  `runs` is in
    order of start and period.  `collapsed` joins, by one blank, the words that no run
    contains after its first period.

    All columns are kept, but for those already named `runs` or `collapsed`.  A null text has
    no words.  Each row stands alone, so repeated rows and empty tables need no care.
    """
    if min_exponent < 2:
        raise ValueError("a repetition has two periods at least")
    docs = docs.drop(*{runs, collapsed} - {text})
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                found = _runs(part.column(text), min_exponent, min_length)
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names=[*kept, runs, collapsed])

    return docs.mapInArrow(run, docs.withColumn(runs, F.lit(None).cast(RUNS)).withColumn(
        collapsed, F.lit(None).cast("string")).schema)


def _runs(column: pa.Array, min_exponent: int, min_length: int) -> tuple[pa.Array, pa.Array]:
    data, offsets = flat(column)
    starts, ends, before = words(data, offsets)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)])),
                                             pa.py_buffer(data[~SPACE[data]]))
    coded = found.dictionary_encode()
    row = np.repeat(np.arange(len(column)), np.diff(before))
    start, length, period = repetitions(coded.indices.to_numpy(), row, min_exponent, min_length)
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(start, before).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(x) for x in (start - before[row[start]], length, period)], ["start", "length", "period"]))
    repeated = np.zeros(len(row) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    left = np.cumsum(repeated[:-1]) == 0
    cuts = np.concatenate([[0], np.cumsum(left)])[before].astype(np.int32)
    return lists, pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), found.filter(pa.array(left)).cast(pa.string())), " ")


def repetitions(word: np.ndarray, row: np.ndarray, min_exponent: int, min_length: int) -> tuple[np.ndarray, ...]:
    """Start, length and smallest period of each run, in order of start and period.

    `word` numbers the words of all texts in a row, and `row` the texts; runs stay within a text.
    """
    n = len(word)
    levels, order, slot = _suffix_array(row.astype(np.int64) << 32 | word)
    lcp = np.full(n + 1, -1)
    lcp[1:n] = _common(levels, order[:-1], order[1:])
    k = np.flatnonzero(lcp > 0)
    first, end = _intervals(lcp, k)
    small_left = k - first <= end - k
    low, high = np.where(small_left, first, k), np.where(small_left, k, end)
    other_low, other_high = np.where(small_left, k, first), np.where(small_left, end, k)
    size = high - low
    node = np.repeat(np.arange(len(k)), size)
    suffix = order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low, size)]
    depth, squares = lcp[k][node], []
    for sign in (1, -1):
        there = suffix + sign * depth
        inside = (there >= 0) & (there < n)
        at = slot[np.where(inside, there, 0)]
        hit = inside & (at >= other_low[node]) & (at < other_high[node])
        squares.append((np.minimum(suffix, there)[hit], depth[hit]))
    square, period = (np.concatenate(x) for x in zip(*squares))
    stop = square + 2 * period
    for known, rank in reversed(levels):
        earlier = square - known
        same = (earlier >= 0) & (rank[np.maximum(earlier, 0)] == rank[np.maximum(earlier, 0) + period])
        square = np.where(same, earlier, square)
    length = stop - square
    long = length >= np.maximum(min_length, min_exponent * period)
    square, length, period = square[long], length[long], period[long]
    by_place = np.lexsort((period, length, square))
    square, length, period = square[by_place], length[by_place], period[by_place]
    new = np.ones(len(square), bool)
    new[1:] = (square[1:] != square[:-1]) | (length[1:] != length[:-1])
    square, length, period = square[new], length[new], period[new]
    by_period = np.lexsort((period, square))
    return square[by_period], length[by_period], period[by_period]


def _suffix_array(key: np.ndarray) -> tuple[list[tuple[int, np.ndarray]], np.ndarray, np.ndarray]:
    """Suffixes in order, each suffix's place in it, and their ranks by 1, 2, 4, ... words.

    Equal ranks mean equal words; a suffix that is alone with its first words keeps its rank.
    """
    n, size, levels = len(key), 1, []
    order = np.argsort(key, kind="stable")
    open_slots, rank = np.arange(n), np.full(n + 1, -1)
    sorted_keys = key[order]
    while True:
        new = np.ones(len(open_slots), bool)
        new[1:] = sorted_keys[1:] != sorted_keys[:-1]
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(new)))
        rank[order[open_slots]] = np.repeat(open_slots[heads], sizes)
        open_slots = open_slots[np.repeat(sizes > 1, sizes)]
        if not len(open_slots):
            return levels, order, rank[:n]
        levels.append((size, rank.astype(np.int32)))
        suffix = order[open_slots]
        key = rank[suffix] << 32 | rank[np.minimum(suffix + size, n)] + 1
        by_key = np.argsort(key, kind="stable")
        order[open_slots], sorted_keys, size = suffix[by_key], key[by_key], 2 * size


def _common(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words each two suffixes have in common at their start."""
    common = np.zeros(len(a), np.int64)
    if not levels:
        return common
    close = np.flatnonzero(levels[0][1][a] == levels[0][1][b])
    a, b = a[close], b[close]
    found = np.zeros(len(a), np.int64)
    for size, rank in reversed(levels):
        last = len(rank) - 1
        found += np.where(rank[np.minimum(a + found, last)] == rank[np.minimum(b + found, last)], size, 0)
    common[close] = found
    return common


def _intervals(lcp: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of the suffix array around each k whose LCP values are no less than at k (greater, to the left)."""
    found = []
    for step in (-1, 1):
        to = np.arange(len(lcp)) + step
        waiting = k
        while len(waiting):
            ahead = lcp[to[waiting]]
            waiting = waiting[ahead > lcp[waiting] if step < 0 else ahead >= lcp[waiting]]
            to[waiting] = to[to[waiting]]
        found.append(to[k])
    return found[0], found[1]
