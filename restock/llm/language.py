"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts of up to three bytes holds how often each byte
followed.  A byte unseen after a context costs an escape and is looked up after the next
shorter one.  The statistics are frozen after training, so the cost of a byte depends on
the bytes before it alone, and a text's code length under a language is an exact sum of
table entries.  The language that codes a text shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.columns import flat, slices

ORDER = 3
MAX_DOCS = 1_500
MAX_CELLS = 8_000_000
PARTS = 64
UNKNOWN = "und"
_GAP = 0x20
# ASCII characters other than letters count as a gap between words; other bytes stay.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else _GAP for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in nats for each context, byte and language, and the way from bytes to contexts."""

    languages: tuple[str, ...]
    symbols: np.ndarray   # byte value -> symbol; 0 stands for all bytes unseen in training
    short: np.ndarray     # two symbols -> longest known context of up to two
    middle: np.ndarray    # two symbols -> row of `long`, or 0
    long: np.ndarray      # row and a third symbol -> longest known context, or 0 for that of `short`
    costs: np.ndarray     # context, symbol, language

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Nats for each text and language."""
        data, first = letters(column)
        sizes = np.diff(first)
        total = np.zeros((len(sizes), len(self.languages)))
        if not len(data) or not self.languages:
            return total
        now, width = self.symbols[data], self.costs.shape[1]
        place = np.arange(len(data)) - np.repeat(first[:-1], sizes)
        before = []
        for k in range(1, ORDER + 1):
            earlier = np.full(len(now), self.symbols[_GAP])
            earlier[k:] = now[:-k]
            earlier[place < k] = self.symbols[_GAP]
            before.append(earlier)
        one, two, three = before
        context = self.long[self.middle[three * width + two] * width + one]
        context = np.where(context > 0, context, self.short[two * width + one])
        cost = self.costs.reshape(-1, len(self.languages))[context * width + now]
        total[sizes > 0] = np.add.reduceat(cost, first[:-1][sizes > 0], axis=0, dtype=np.float64)
        return total


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with each run of non-letters as one blank, and where each text starts."""
    data, offsets = flat(pc.utf8_lower(column))
    data = _LETTERS[data]
    keep = data != _GAP
    keep[1:] |= data[:-1] != _GAP
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", max_docs: int = MAX_DOCS) -> LanguageModel:
    """Count contexts in at most `max_docs` texts of each language, chosen by a hash of their key.

    Rows without a text or a language are left out.
    """
    known = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null and id is not null")
    # Ranked in parts first, so that no task holds all documents of a language.
    chosen = known.select("id", "lang", F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= max_docs)
    # At most `max_docs` keys a language, so they fit into every task.
    grams = (known.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").select("lang", "text")
             .mapInArrow(_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toPandas()
    return _model(grams)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run of ORDER + 1 bytes as one number, counted by language."""
    for batch in batches:
        for part in slices(batch, max_bytes=16 << 20):
            for lang in pc.unique(part.column("lang")).to_pylist():
                data, first = letters(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                padded = np.insert(data, np.repeat(first[:-1], ORDER), _GAP).astype(np.int64)
                runs = sum(padded[k:len(padded) - ORDER + k] << (8 * (ORDER - k)) for k in range(ORDER + 1))
                # Runs that end in a text's own padding belong to no text.
                own = np.insert(np.ones(len(data), bool), np.repeat(first[:-1], ORDER), False)[ORDER:]
                gram, n = np.unique(runs[own], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                                 names=["lang", "gram", "n"])


def _model(grams) -> LanguageModel:
    languages = tuple(sorted(grams.lang.unique()))
    lang = np.searchsorted(languages, grams.lang.to_numpy(str)) if languages else np.zeros(0, int)
    gram, n = grams.gram.to_numpy(np.int64), grams.n.to_numpy(np.float64)
    symbols = np.zeros(256, np.int64)
    seen = np.union1d(gram & 255, [_GAP]).astype(int)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width, count = len(seen) + 1, max(1, len(languages))
    parts = [symbols[(gram >> (8 * k)) & 255] for k in range(ORDER + 1)]  # the byte, then those before it

    uniform = np.full((1, width, count), 1 / 256)
    root = _after(np.zeros(len(n), int), parts[0], lang, n, uniform)
    one = _after(parts[1], parts[0], lang, n, np.repeat(root, width, 0))
    codes2, row2 = np.unique(parts[2] * width + parts[1], return_inverse=True)
    two = _after(row2, parts[0], lang, n, one[codes2 % width])
    # The tree keeps its most frequent contexts of three bytes, as many as fit.
    codes3, row3 = np.unique((parts[3] * width + parts[2]) * width + parts[1], return_inverse=True)
    room = max(0, MAX_CELLS // (width * count) - len(one) - len(two))
    frequent = np.sort(np.argsort(-np.bincount(row3, n, len(codes3)), kind="stable")[:room])
    codes3, place = codes3[frequent], np.full(len(codes3), -1)
    place[frequent] = np.arange(len(frequent))
    inside = place[row3] >= 0
    # Each context's last two bytes have been seen before a text's gap or letter, so they are known.
    parent = np.searchsorted(codes2, codes3 % (width * width))
    parent_costs = np.where((codes2[np.minimum(parent, len(codes2) - 1)] == codes3 % (width * width))[:, None, None],
                            two[np.minimum(parent, len(codes2) - 1)], one[codes3 % width]) if len(codes3) else two[:0]
    three = _after(place[row3][inside], parts[0][inside], lang[inside], n[inside], parent_costs)

    short = np.tile(np.arange(width), width)
    short[codes2] = width + np.arange(len(codes2))
    pairs, row = np.unique(codes3 // width, return_inverse=True)
    middle = np.zeros(width * width, np.int64)
    middle[pairs] = np.arange(1, len(pairs) + 1)
    long = np.zeros((len(pairs) + 1) * width, np.int64)
    long[(row + 1) * width + codes3 % width] = width + len(codes2) + np.arange(len(codes3))
    costs = -np.log(np.concatenate([one, two, three])).astype(np.float32)
    return LanguageModel(languages, symbols, short, middle, long, costs)


def _after(context: np.ndarray, symbol: np.ndarray, lang: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of each symbol after each context and in each language, with escapes to `shorter`."""
    counts = np.zeros(shorter.shape)
    np.add.at(counts, (context, symbol, lang), n)
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True) + kinds
    escaped = np.where(total > 0, kinds / np.maximum(total, 1), 1) * shorter
    return np.where(counts > 0, counts / np.maximum(total, 1), escaped)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Append the language of each whole text and the share of its probability among all languages.

    Texts that are null or hold no letter get `UNKNOWN` and 0; equal code lengths go to the
    first language by name.  Columns already named `lang` or `score` are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c not in (lang, score)])
    names = [*docs.columns, lang, score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                column = part.column(text)
                spelt = [bool(model.languages) and any(map(str.isalpha, t or "")) for t in column.to_pylist()]
                nats = model.code_lengths(column)
                best = nats.argmin(axis=1) if model.languages else []
                sure = 1 / np.exp(nats.min(axis=1, keepdims=True) - nats).sum(axis=1) if model.languages else [0.0] * len(spelt)
                yield pa.RecordBatch.from_arrays([
                    *part.columns,
                    pa.array([model.languages[b] if s else UNKNOWN for b, s in zip(best, spelt)] if model.languages
                             else [UNKNOWN] * len(spelt), pa.string()),
                    pa.array([float(p) if s else 0.0 for p, s in zip(sure, spelt)], pa.float64())], names=names)

    return docs.mapInArrow(run, docs.withColumn(lang, F.lit("")).withColumn(score, F.lit(0.0)).schema)
