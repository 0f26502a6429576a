"""Phrases whose words stand together more often than chance, counted with an FM-index for each shard.

Texts are dealt to shards of one or two megabytes.  A shard's words become numbers, and its suffix
array gives the Burrows-Wheeler transform (BWT).  Extending every interval of suffixes with
equal first words backward by one word, breadth first, yields all phrases one word longer with
their counts; the suffixes inside an interval are its extensions to the right.  The counts of
all shards are then added up.

Most phrases of a corpus are rare, and no part of a common phrase is rarer than the phrase.
So the words are counted first, then hashes of the pairs of common words, and then all phrases
made of common pairs only.  Tasks learn which words and pairs are common from bit maps of a
fixed size.  A rare one may share a hash or a bit with a common one; it is then counted in vain
and dropped by its own count, so hashes and bit maps never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.columns import LOWER, flat, mix, slices, span_hashes, words
from restock.session import stored

SHARD_BYTES = 3 << 19
MAP_BITS = 1 << 26
BUCKETS = 64
COUNTS = "lang string, phrase string, size int, hash long, count long"

# Marks that no phrase crosses: sentence marks, and line feed to carriage return.
MARK = np.zeros(256, bool)
MARK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
GAP = MARK.copy()
GAP[[0x20, 0x09]] = True


def phrase_counts(docs: DataFrame, min_count: int = 100, max_words: int = 5, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each phrase of up to `max_words` words occurs in each language, if `min_count` times or more.

    Columns: `lang` (`und` for null), `phrase` (words joined by one blank, A-Z in small
    letters), `size` (its words), `count`, and `total`, the number of all words of the language.
    Overlapping occurrences count.  Phrases stay within a text and between two marks of
    `. , ; : ! ?` or line ends.  Null texts count as empty.
    """
    if max_words < 2:
        raise ValueError("a phrase has two words at least")
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))

    def common(maps: list[Broadcast]) -> DataFrame:
        counts = docs.mapInArrow(lambda batches: _count(batches, max_words, maps), COUNTS)
        return counts.groupBy("lang", "phrase", "size").agg(F.min("hash").alias("hash"), F.sum("count").alias("count"))

    def shared(rows: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast(_bit_map(rows.where(F.col("count") >= min_count)))

    each = stored(common([]))
    total = each.groupBy("lang").agg(F.sum("count").alias("total"))
    maps = [shared(each)]
    pairs = docs.mapInArrow(lambda batches: _count(batches, 2, maps[:1]), "hash long, count long")
    maps.append(shared(pairs.groupBy("hash").agg(F.sum("count").alias("count"))))
    every = each.unionByName(common(maps)).where(F.col("count") >= min_count)
    return every.join(total, "lang").select("lang", "phrase", "size", "count", "total")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language by how much oftener they occur than their parts suggest.

    A phrase that occurs a times is cut in two where its score, 1000 * a * n / (l * r) rounded
    down, is least (ties: the first such place); l and r count its two parts and n all words.
    A phrase that a longer one contains every time it occurs is left out.

    Columns: `lang`, `rank` (from 1, by score, then a, then the phrase in byte order),
    `phrase`, `a`, `l`, `r`, `n` and `score`.  Languages and texts are read as in
    `phrase_counts`; an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, min_count, max_words, text, lang))
    phrases = counts.where("size > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("count").alias("a"),
                                              F.col("total").alias("n"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    within = phrases.where("size(words) > 2").select("lang", "a", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"))
    longer = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = phrases.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "n", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right"))
    known = counts.select("lang", F.col("phrase").alias("part"), "count")
    scored = (cuts.join(known.select("lang", F.col("part").alias("left"), F.col("count").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("part").alias("right"), F.col("count").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("(1000 * cast(a as decimal(19)) * n) div (cast(l as decimal(19)) * r)")))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select(
        "lang", "phrase", "cut.*")
    # First within buckets, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = weakest.withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS)))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "bucket").orderBy(*order))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _bit_map(common: DataFrame) -> np.ndarray:
    """Bits of the hashes of all rows; `MAP_BITS` bits come to the driver, however many rows there are."""
    place = F.pmod("hash", F.lit(MAP_BITS)) + 1  # Spark numbers bits from 1
    rows = common.groupBy(F.bitmap_bucket_number(place).alias("nth")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(MAP_BITS // 8, np.uint8)
    for nth, bits in rows.toLocalIterator():
        found[(nth - 1) * len(bits):nth * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.view(np.int64) % MAP_BITS
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def _count(batches: Iterator[pa.RecordBatch], longest: int, maps: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    """Counts of each shard: without bit maps, of its words; with that of the words, of the hashes of pairs; else of its phrases.

    Phrases with a word or pair that is not in the bit maps are left out.
    """
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "text", SHARD_BYTES):
            held.append(part)
            size += part.column("text").nbytes
            if size >= SHARD_BYTES:
                yield from _shard(pa.Table.from_batches(held), longest, maps)
                held, size = [], 0
    if held:
        yield from _shard(pa.Table.from_batches(held), longest, maps)


def _shard(table: pa.Table, longest: int, maps: list[Broadcast]) -> Iterator[pa.RecordBatch]:
    batch = table.combine_chunks().to_batches()[0]
    coded = batch.column("lang").dictionary_encode()
    data, offsets = flat(batch.column("text"))
    data = LOWER[data]
    starts, ends, before = words(data, offsets, GAP)
    if not len(starts):
        return
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)])),
                                             pa.py_buffer(data[~GAP[data]])).dictionary_encode()
    names = Names(found.dictionary, coded.dictionary)
    word = names.number(found.indices.to_numpy(), np.repeat(coded.indices.to_numpy(), np.diff(before)))
    if not maps:
        number, count = np.unique(word, return_counts=True)
        yield names.rows(number[:, None], count)
        return
    marks = np.concatenate([[0], np.cumsum(MARK[data])])
    joined = marks[starts[1:]] == marks[ends[:-1]]
    rows = before[1:-1]
    joined[rows[(rows > 0) & (rows < len(word))] - 1] = False
    hashes = names.hashes(word)
    common = _marked(maps[0].value, hashes)
    joined &= common[1:] & common[:-1]
    for pairs in maps[1:]:
        joined &= _marked(pairs.value, _pair(hashes[:-1], hashes[1:]))
    # Only words with a neighbour are in a phrase; a 0 stands before each stretch of them.
    follows = np.insert(joined, 0, False)
    used = np.flatnonzero(follows | np.append(joined, False))
    if len(used):
        place = np.arange(len(used)) + np.cumsum(~follows[used])
        text = np.zeros(place[-1] + 1, np.int64)
        text[place] = word[used]
        for phrase, count in phrases(text, longest):
            if phrase.shape[1] > 1 and len(maps) == 1:
                hashed = _pair(names.hashes(phrase[:, 0]), names.hashes(phrase[:, 1]))
                yield pa.RecordBatch.from_arrays([pa.array(hashed.view(np.int64)), pa.array(count)], names=["hash", "count"])
            elif phrase.shape[1] > 1:
                yield names.rows(phrase, count)


class Names:
    """Numbers for the words of a shard: from 1, and different for equal words of two languages."""

    def __init__(self, names: pa.Array, langs: pa.Array):
        self.names, self.langs = names, langs
        self.name_hashes, self.lang_hashes = _hashes(names), _hashes(langs)

    def number(self, name: np.ndarray, lang: np.ndarray) -> np.ndarray:
        return name.astype(np.int64) * len(self.langs) + lang + 1

    def hashes(self, number: np.ndarray) -> np.ndarray:
        name, lang = np.divmod(number - 1, len(self.langs))
        return mix(self.name_hashes[name] + self.lang_hashes[lang])

    def rows(self, phrase: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        """One row for each row of word numbers."""
        name, lang = np.divmod(phrase - 1, len(self.langs))
        (n, size), blank = phrase.shape, pa.scalar(" ", pa.large_string())
        text = pc.binary_join_element_wise(*(self.names.take(pa.array(name[:, i])) for i in range(size)), blank).cast(pa.string())
        # Only words are looked up by their hash.
        hashes = self.hashes(phrase[:, 0]) if size == 1 else np.zeros(n, np.uint64)
        return pa.RecordBatch.from_arrays(
            [self.langs.take(pa.array(lang[:, 0])), text, pa.array(np.full(n, size, np.int32)), pa.array(hashes.view(np.int64)),
             pa.array(count)], names=["lang", "phrase", "size", "hash", "count"])


def _hashes(column: pa.Array) -> np.ndarray:
    data, bounds = flat(column.cast(pa.large_binary()))
    return span_hashes(data, bounds[:-1], bounds[1:])


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(3) + b)


def phrases(text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All sequences of 1 to `longest` numbers between zeros, by length, each with its count.

    `text` starts with a zero.  It is taken as a ring.
    """
    rank, size = np.unique(text, return_inverse=True)[1], 1
    while 2 * size < longest:
        rank, size = np.unique(rank << 32 | np.roll(rank, -size), return_inverse=True)[1], 2 * size
    order = np.argsort(rank << 32 | np.roll(rank, -size), kind="stable")
    before = text[order - 1]
    # Sorted by the number before it, each suffix stands where the one that starts there does.
    longer = np.argsort(before, kind="stable")
    first, begin = before[longer], order[longer] - 1
    changes = np.append(True, first[1:] != first[:-1])
    new, inside = changes, first > 0
    for length in range(1, longest + 1):
        heads = np.flatnonzero(new)
        counts = np.diff(np.append(heads, len(text)))
        whole = inside[heads]
        yield text[(begin[heads[whole], None] + np.arange(length)) % len(text)], counts[whole]
        interval = np.cumsum(new)[longer]
        new = changes | np.append(True, interval[1:] != interval[:-1])
        inside = (first > 0) & inside[longer]
