"""Exact top-k search by inner product, term at a time.

Each task turns its vectors into postings: for every dimension, which vectors hold a value
there.  A query walks through its own non-zero dimensions and scatters weight times value
into a dense array of scores, one for each vector.  The k best are then selected by
partitioning, first in each task, then over all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8_192
_TILE = 256
_ROWS = 2_048


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k vectors with the highest inner product with each query, as (query_id, rank, `key`, score).

    Components are integers (array<long>).  A row with the query's own key is no candidate.
    Ties go to the smaller key.  Rows whose key or vector is null, or whose vector holds a
    null, take no part; vectors of different lengths are compared over the dimensions both have.

    Queries go to the tasks in blocks of QUERY_BLOCK, so memory stays bounded for any number
    of them; the vectors are read once for each block.
    """
    clean = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where(
        "id is not null and v is not null and not exists(v, x -> x is null)")
    vectors, found = clean(vectors), None
    for ids, weights in _blocks(clean(queries)):
        part = vectors.mapInArrow(_search(ids, weights, k), "query_id long, id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows: list = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == QUERY_BLOCK:
            yield _dense([r.id for r in rows], [r.v for r in rows])
            rows = []
    if rows:
        yield _dense([r.id for r in rows], [r.v for r in rows])


def _dense(ids: list[int], vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and a row of weights for each vector, padded with zeros."""
    out = np.zeros((len(ids), max(map(len, vectors), default=0)), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return np.array(ids, np.int64), out


def _search(ids: np.ndarray, weights: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 3), np.int64) for _ in range(0, len(ids), _TILE)]
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                column = part.column("v")
                ends = column.offsets.to_numpy()
                values = column.values.to_numpy(zero_copy_only=False)
                rows, postings = _postings(part.column("id").to_numpy(), values, ends)
                for t in range(len(best)):
                    tile = slice(t * _TILE, (t + 1) * _TILE)
                    scores = accumulate(weights[tile], postings, len(rows))
                    best[t] = _merge(best[t], _select(scores, ids[tile], rows, k), k)
        for found in best:
            yield pa.RecordBatch.from_arrays([pa.array(found[:, i]) for i in (0, 2, 1)], names=["query_id", "id", "score"])

    return run


def _postings(ids: np.ndarray, values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list]:
    """For each dimension, the rows that hold a value there and their values."""
    row = np.repeat(np.arange(len(ids)), np.diff(ends))
    dimension = np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
    values = values[ends[0]:ends[-1]]
    used = np.flatnonzero(values)
    order = used[np.argsort(dimension[used], kind="stable")]
    cuts = np.searchsorted(dimension[order], np.arange(dimension.max(initial=-1) + 2))
    return ids, [(row[order[a:b]], values[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]


def accumulate(weights: np.ndarray, postings: list, rows: int) -> np.ndarray:
    """Scores of all rows for each query, one dimension after the other."""
    largest = [max((int(np.abs(v).max(initial=0)) for _, v in postings), default=0), int(np.abs(weights).max(initial=0))]
    # Sums that fit 32 bits are exact in 32 bits, and faster.
    kind = np.int32 if largest[0] * largest[1] * max(1, len(postings)) < 1 << 31 else np.int64
    scores = np.zeros((len(weights), rows), kind)
    for (where, value), weight in zip(postings, weights.T.astype(kind)):
        if len(where) == rows:
            scores += weight[:, None] * value.astype(kind)
        elif len(where):
            asked = np.flatnonzero(weight)
            scores[np.ix_(asked, where)] += weight[asked, None] * value.astype(kind)
    return scores.astype(np.int64)


def _select(scores: np.ndarray, queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """(query, score, row key) of all candidates that reach a query's k-th best score."""
    lowest = np.iinfo(np.int64).min
    scores[queries[:, None] == rows[None, :]] = lowest
    bar = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), lowest)
    q, r = np.nonzero((scores >= bar[:, None]) & (scores > lowest))
    return np.stack([queries[q], scores[q, r], rows[r]], axis=1)


def _merge(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    """The k best of each query from two lists; ties go to the smaller key."""
    both = np.concatenate([a, b])
    both = both[np.lexsort([both[:, 2], -both[:, 1], both[:, 0]])]
    starts = np.flatnonzero(np.concatenate([[True], both[1:, 0] != both[:-1, 0]])) if len(both) else np.zeros(0, int)
    nth = np.arange(len(both)) - np.repeat(starts, np.diff(np.append(starts, len(both))))
    return both[nth < k]
