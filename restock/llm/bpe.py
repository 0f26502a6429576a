"""Byte-level BPE encoding and decoding as a tree reduction.

Token lists under `join` form a monoid: `join(encode(a), encode(b)) == encode(a + b)`.
A long text is halved until its pieces are short, the pieces are encoded on their own,
and neighbours are joined by encoding again only a window around their boundary.

The window grows until it reaches, on both sides, a place where a visible ASCII
character is followed by white space.  The split pattern has no match across such a
place and looks no further back, so every split restarts there: tokens outside the
window can't change, whatever stands on the other side.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.columns import slices

# The split pattern that belongs to the byte_bpe vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096
STABLE = re.compile(rb"[!-~](?=[ \t\n\r])")


class TreeCodec:
    """Encodes and decodes with the ranks of a .tiktoken file (its bytes)."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT, leaf_chars: int = LEAF_CHARS):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.leaf_chars = max(1, leaf_chars)
        self.tokens = {rank: token for token, rank in table.items()}
        self.bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.bpe.encode_ordinary(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the joined text, from the tokens of its two parts."""
        if not left or not right:
            return left or right
        keep, tail = self._stable_end(left)
        skip, head = self._stable_start(right)
        return left[:keep] + self.bpe.encode_ordinary((tail + head).decode()) + right[skip:]

    def _stable_end(self, ids: list[int]) -> tuple[int, bytes]:
        """How many tokens stay whatever follows, and the bytes of the others."""
        size = 8
        while True:
            window = [self.tokens[i] for i in ids[-size:]]
            cuts = [m.end() for m in STABLE.finditer(b"".join(window))]
            if cuts:
                return self._aligned(window, cuts[-1], len(ids) - len(window), False)
            if size >= len(ids):
                return 0, b"".join(window)
            size *= 2

    def _stable_start(self, ids: list[int]) -> tuple[int, bytes]:
        """How many tokens may change with what stands before, and their bytes."""
        size = 8
        while True:
            window = [self.tokens[i] for i in ids[:size]]
            cut = STABLE.search(b"".join(window))
            if cut:
                return self._aligned(window, cut.end(), 0, True)
            if size >= len(ids):
                return len(ids), b"".join(window)
            size *= 2

    @staticmethod
    def _aligned(window: list[bytes], cut: int, before: int, head: bool) -> tuple[int, bytes]:
        count = length = 0
        while length < cut:
            length += len(window[count])
            count += 1
        return before + count, b"".join(window[:count] if head else window[count:])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, concatenated up the tree."""
        if len(ids) <= self.leaf_chars:
            return self.bpe.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_codecs: dict[int, TreeCodec] = {}


def codec(ranks: bytes) -> TreeCodec:
    """One codec for each vocabulary and Python worker."""
    key = hash(ranks)
    if key not in _codecs:
        _codecs[key] = TreeCodec(ranks)
    return _codecs[key]


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file's bytes; `TOKENIZER_DIR` names the folder of the default one."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append the token ids of each whole text as array<int>; a null text has none.

    All columns are kept, and one already named `ids` is replaced.  Empty tables, repeated
    rows and texts of any length are encoded like any other; each row stands alone.
    """
    docs = docs.drop(ids) if ids != text else docs
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = codec(ranks)
        for batch in batches:
            for part in slices(batch, text):
                found = [np.array(tree.encode(x or ""), np.int32) for x in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(found)], names=[*kept, ids])

    schema = docs.withColumn(ids, F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Append the bytes that the token ids stand for; null ids give empty bytes."""
    encoded = encoded.drop(decoded) if decoded != ids else encoded
    kept = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = codec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                column = part.column(ids)
                values = column.values.to_numpy(zero_copy_only=False)
                ends = column.offsets.to_numpy()
                found = [tree.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], names=[*kept, decoded])

    return encoded.mapInArrow(run, encoded.withColumn(decoded, F.lit(None).cast("binary")).schema)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))
