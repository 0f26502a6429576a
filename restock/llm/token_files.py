"""Token ids in flat binary files for training.

A part file holds, in little-endian order and without padding:

    ids       unsigned integers of 16 bits (32 for vocabularies over 65,536), all documents in a row
    offsets   64 bits each: where each document's ids start, and where the last one's end
    keys      64 bits each: the document keys
    n         64 bits: the number of documents

Part files are in ascending order of the keys.  The folder `bases` beside them tells how
many ids stand before each part: the prefix sums of the parts' totals.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restock.llm import binary_files
from restock.llm.bpe import SPLIT
from restock.llm.columns import BYTE_LETTERS, slices

NO_KEY = np.iinfo(np.int64).min
PART_BYTES = 16 << 20  # of text; on stores that tasks can't open, a part file is held in memory whole
BEYOND_LATIN = re.compile("[^\0-\u024f]")  # the letters of the Latin blocks are settled


@dataclass(frozen=True)
class TokenPart:
    """One part file: its ids, where documents start in them, and the documents' keys."""

    ids: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, id_bytes: int) -> TokenPart:
        """View a file's bytes; nothing is copied."""
        n = int(data[-8:].view(np.int64)[0])
        tail = len(data) - 8 * (2 * n + 2)
        words = np.frombuffer(data, np.int64, 2 * n + 1, tail)
        return cls(np.frombuffer(data, f"<u{id_bytes}", tail // id_bytes), words[:n + 1], words[n + 1:])

    @classmethod
    def open(cls, path: str, id_bytes: int) -> TokenPart:
        """Map a local file into memory."""
        return cls.of(np.memmap(path, np.uint8, "r"), id_bytes)


class Encoder:
    """Encodes whole texts as the tokenizers library does, for a byte-level BPE tokenizer file (its text).

    Texts of Latin letters go through a faster library with the same vocabulary, if the file
    splits them by the usual pattern and numbers its tokens in the order of their merges.
    """

    def __init__(self, tokenizer: str):
        spec, self.tokenizer = json.loads(tokenizer), Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.id_bytes = id_size(self.tokenizer)
        vocabulary, splitter = spec["model"]["vocab"], spec["pre_tokenizer"] or {}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        self.fast = None
        if (spec["normalizer"] is None and splitter.get("type") == "ByteLevel" and not splitter["add_prefix_space"]
                and splitter.get("use_regex", True) and merged == sorted(merged)):
            letters = {chr(BYTE_LETTERS.get(byte, byte)): byte for byte in range(256)}
            added = {token["content"] for token in spec["added_tokens"]}
            ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in added}
            self.fast = tiktoken.Encoding("tokens", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The text's ids as bytes."""
        if self.fast and not BEYOND_LATIN.search(text):
            ids = self.fast.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, f"<u{self.id_bytes}").tobytes()


_encoders: dict[int, Encoder] = {}


def encoder(tokenizer: str) -> Encoder:
    """One encoder for each tokenizer and Python worker."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer)
    return _encoders[key]


def id_size(tokenizer: Tokenizer) -> int:
    return 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text; `TOKENIZER_DIR` names the folder of the default one."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode each whole text, append `end_id`, and write all ids to `path` in ascending order of `key`.

    Null texts count as empty, and rows without a key come first.  Repeated keys are written
    one after the other.
    """
    id_bytes = id_size(Tokenizer.from_str(tokenizer))
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = docs.repartitionByRange(max(1, -(-size // PART_BYTES), docs.sparkSession.sparkContext.defaultParallelism), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in binary_files.pieces(_file(batches, encoder(tokenizer), end_id)):
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.binary())], names=["value"])

    binary_files.write(parts.sortWithinPartitions("id").mapInArrow(run, "value binary"), f"{path}/parts")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [int(part.offsets[-1]) for part in _parts(batch, id_bytes)]
            yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(n, pa.int64())], names=["file", "n"])

    # One row for each part file comes to the driver.
    files = binary_files.read(docs.sparkSession, f"{path}/parts", mapped=True)
    totals = sorted(files.mapInArrow(total, "file string, n long").collect(), key=lambda r: int(r.file.split("-")[1]))
    bases = accumulate((r.n for r in totals), initial=0)
    docs.sparkSession.createDataFrame([(r.file, base, id_bytes) for r, base in zip(totals, bases)],
                                      "file string, base long, id_bytes int").coalesce(1).write.parquet(f"{path}/bases")


def _file(batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int) -> Iterator[bytes]:
    end, sizes, keys = np.array([end_id], f"<u{encoder.id_bytes}").tobytes(), [0], []
    for batch in batches:
        for part in slices(batch):
            for key, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                sizes.append(len(ids) // encoder.id_bytes)
                keys.append(NO_KEY if key is None else key)
                yield ids
    if keys:
        yield np.cumsum(sizes, dtype="<i8").tobytes() + np.array([*keys, len(keys)], "<i8").tobytes()


def _parts(batch: pa.RecordBatch, id_bytes: int) -> Iterator[TokenPart]:
    """The part files of a batch: mapped into memory, or as Spark read them."""
    if "local" in batch.schema.names:
        for path in batch.column("local").to_pylist():
            yield TokenPart.open(path, id_bytes)
    else:
        for content in batch.column("content"):
            yield TokenPart.of(np.frombuffer(content.as_buffer(), np.uint8), id_bytes)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of all part files: `doc_id`, `start` (ids of all documents before it) and `ids` (32 bits each)."""
    # One row for each part file.
    bases = F.broadcast(spark.read.schema("file string, base long, id_bytes int").parquet(f"{path}/bases"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, part in zip(batch.column("base").to_pylist(), _parts(batch, batch.column("id_bytes")[0].as_py())):
                for first in range(0, len(part.keys), 200):
                    cuts = np.array(part.offsets[first:first + 201])
                    ids = [part.ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                    keys = np.array(part.keys[first:first + 200])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_KEY), pa.array(base + cuts[:-1]), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "ids"])

    return binary_files.read(spark, f"{path}/parts", mapped=True).join(bases, "file").mapInArrow(
        run, "doc_id long, start long, ids binary")
