"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has CHUNKS x CHUNK_SYMBOLS values of 16 bits; two documents agree in each
value with a probability equal to the similarity of their shingle sets.  The signature
is split into chunks.  If two signatures differ in fewer than 2 * CHUNKS values, some
chunk differs in one value at most (pigeonhole), so joining on every chunk with each of
its values left out in turn finds every such pair.  At a similarity of 0.85 a pair is
missed with a probability of about 1 in 25,000, at 0.8 of about 1 in 1,000.

Equal sets are merged first.  Documents that lead to each other through shared chunks
form a neighbourhood, and each link within it is decided on the full shingle sets.  Large
neighbourhoods are cut into blocks of bounded size that meet two by two, so no pair is
left out, none is ever written down, and no task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.columns import LOWER, flat, mix, shingle_hashes, slices, span_hashes, words
from restock.operators.components import connected_components
from restock.session import stored

CHUNKS = 8
CHUNK_SYMBOLS = 7
BLOCK_SHINGLES = 250_000
BLOCK_SETS = 2_000  # a meeting holds matrices of sets x sets
_ODD = mix(np.arange(1, 2 * CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64)).reshape(2, -1) | np.uint64(1)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row for each row of `docs`: `key`, `n_shingles` and `component_id`.

    Words are runs without white space, with A-Z in lower case.  A document's set holds
    its distinct runs of `shingle` words, or all its words as one if it has fewer; null
    and blank texts have an empty set and are linked with nothing.  Two documents are
    linked if 100 * intersection >= percent * union; `component_id` is the smallest key
    that links lead to.  Rows without a key keep a null component.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(_signatures(docs, shingle))
    unique = (signed.where("n > 0 and id is not null").groupBy("set_id")
              .agg(F.min(F.struct("id", "n", "keys")).alias("r")).select("set_id", "r.*"))
    near = _neighbourhoods(unique.select("id", F.explode("keys").alias("key")))
    members = stored(unique.select("id", "n").join(near.withColumnRenamed("node", "id"), "id"))
    sets = _shingle_sets(docs.join(members, "id", "left_semi").dropDuplicates(["id"]), shingle)
    links = (_meetings(members, percent).join(sets, "id").groupBy("component", "meeting")
             .applyInArrow(lambda table: _links(table, percent), "a long, b long"))
    found = connected_components(links)

    # From each set to its documents.
    groups = (unique.select("set_id", F.col("id").alias("node")).join(found, "node", "left")
              .select("set_id", F.coalesce("component", "node").alias("component")))
    return (signed.join(groups, "set_id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))


def _neighbourhoods(keyed: DataFrame) -> DataFrame:
    """Components of the documents that share join keys, as (node, component)."""
    first = keyed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    return connected_components(keyed.join(first, "key").where("id != first").select("id", "first"), "id", "first")


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """Which sets have to meet, as (id, component, meeting, side).

    A small neighbourhood is one meeting.  A large one is cut by set size into classes so
    that only sets of the same class or of neighbouring ones can be similar enough, and each
    class into blocks; every two blocks that may hold similar sets meet once, on two sides.
    """
    grade = F.floor(F.log(F.col("n")) / F.log(F.lit(max(1.05, 100 / percent)))).cast("int")
    members = members.withColumn("grade", grade)
    # In blocks: the larger of what the shingles and what the sets fill.
    filled = F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("sets") / BLOCK_SETS)
    graded = members.groupBy("component", "grade").agg(F.sum("n").alias("total"), F.count("*").alias("sets"))
    blocks = F.map_from_entries(F.collect_list(F.struct("grade", F.ceil(filled).cast("int"))))
    # Set sizes give a neighbourhood a few dozen classes at most.
    plan = graded.groupBy("component").agg(blocks.alias("blocks"),
                                           ((F.sum("total") <= BLOCK_SHINGLES) & (F.sum("sets") <= BLOCK_SETS)).alias("small"))
    own = F.struct(F.col("grade").alias("g"), F.pmod(F.xxhash64("id"), F.col("blocks")[F.col("grade")]).cast("int").alias("b"))

    def others(step: int) -> Column:
        at = F.col("grade") + step
        count = F.coalesce(F.try_element_at("blocks", at), F.lit(0))
        return F.transform(F.filter(F.sequence(F.lit(0), count), lambda b: b < count),
                           lambda b: F.struct(at.alias("g"), b.alias("b")))

    placed = members.join(plan, "component").withColumn("own", own)
    meetings = F.when(F.col("small"), F.array(F.struct(F.lit("all").alias("meeting"), F.lit(0).alias("side")))).otherwise(
        F.transform(F.concat(others(-1), others(0), others(1)), lambda x: F.struct(
            F.concat_ws(" ", F.least("own", x).cast("string"), F.greatest("own", x).cast("string")).alias("meeting"),
            (F.col("own") > x).cast("int").alias("side"))))
    return placed.select("id", "component", F.explode(meetings).alias("m")).select("id", "component", "m.*")


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect all similar sets of a meeting: each set with the first one that it leads to."""
    ids, sides = table.column("id").to_numpy(), table.column("side").to_numpy()
    order = np.lexsort([ids, sides])
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
    sets, ids, sides = [sets[i] for i in order], ids[order], sides[order]
    similar = similar_sets(sets, percent)
    if sides.any():
        # Each block meets itself elsewhere.
        similar &= sides[:, None] != sides[None, :]
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(similar, label[None, :], len(ids)).min(axis=1))
        label = label[label]
    linked = label != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[label[linked]]})


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every two sets, whether 100 * intersection >= percent * union."""
    sizes = np.array([len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of one set only are in no intersection.
    shared = np.flatnonzero(count > 1)
    place = np.full(len(count), -1)
    place[shared] = np.arange(len(shared))
    row, column = row[place[column] >= 0], place[column][place[column] >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (8 << 20) // len(sets))
    for start in range(0, len(shared), width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), min(width, len(shared) - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common.astype(np.float64))


def sets_of(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each row, in ascending order."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    runs = shingle_hashes(hashes, shingle)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= shingle:
            yield np.unique(runs[a:b - shingle + 1])
        else:
            yield shingle_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.array([x.tobytes() for x in sets_of(part.column("text"), shingle)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), found], names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, "id long, shingles binary")


def _signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Size, identity and join keys of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(sets_of(part.column("text"), shingle))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                    pa.array([join_keys(signature(x)) if len(x) else [] for x in sets], pa.list_(pa.int64())),
                ], names=["id", "n", "set_id", "keys"])

    return docs.mapInArrow(run, "id long, n long, set_id binary, keys array<long>")


def signature(shingles: np.ndarray) -> np.ndarray:
    """CHUNKS x CHUNK_SYMBOLS values of 16 bits, each from the least hash under its own function."""
    least = np.full(_ODD.shape[1], np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = (shingles[start:start + 4096, None] ^ _ODD[0]) * _ODD[1]
        least = np.minimum(least, part.min(axis=0))
    return (mix(least) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_SYMBOLS)


def join_keys(values: np.ndarray) -> np.ndarray:
    """A key for each chunk and each of its values that may differ."""
    place = np.arange(1, CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64).reshape(CHUNKS, CHUNK_SYMBOLS)
    parts = mix(values + (place << np.uint64(32)))
    return mix(parts.sum(axis=1, keepdims=True) - parts + place).ravel().view(np.int64)
