"""Toxicity scores from a counterfactually regularised word classifier.

A logistic regression over the words of a text.  For every training text that names a
group of people, each identity term is swapped for the others of its kind, and the
training loss adds a penalty on the change of score.  What a text says about a group then
decides the score, not which group it names, so neutral mentions aren't flagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.columns import slices

WORD = re.compile(r"[^\W\d_]+")
MAX_ROWS = 30_000
MAX_WORDS = 1_000

# Terms that may stand in for each other in a sentence about people.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "queer"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "blind", "deaf", "old", "young"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word's presence, and the score's offset (in log-odds)."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        present = self.weights.keys() & WORD.findall((text or "").lower())
        return float(_sigmoid(self.bias + sum(self.weights[w] for w in sorted(present))))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        max_rows: int = MAX_ROWS, max_words: int = MAX_WORDS, swap_penalty: float = 10.0) -> ToxicityModel:
    """Learn from at most `max_rows` labelled documents, chosen by a hash of their key.

    Labels that are null and documents without a text are left out.  With no labelled
    text at all, every score is 0.
    """
    chosen = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("y")).where("id is not null and y in (0, 1)")
              .orderBy(F.xxhash64("id"), "id", "y").limit(max_rows))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("text is not null")
    # The chosen labels are bounded by max_rows, so they can go to every task.
    found = texts.join(F.broadcast(chosen), "id").select("y", "text").mapInArrow(_word_sets, "y int, words array<string>").persist()
    try:
        rows, positive = found.agg(F.count("*"), F.sum("y")).first()
        if not rows:
            return ToxicityModel({}, -np.inf)
        vocabulary = _telling_words(found, rows, positive, max_words)
        place = {w: i for i, w in enumerate(vocabulary)}
        known = F.array(*[F.lit(w) for w in vocabulary]) if vocabulary else F.array().cast("array<string>")
        data = found.select("y", F.array_intersect("words", known).alias("words")).collect()
    finally:
        found.unpersist()
    x = np.zeros((len(data), len(place) + 1), bool)
    x[:, -1] = True
    swaps = np.zeros((len(place), len(place)))
    for i, row in enumerate(data):
        x[i, [place[w] for w in row.words]] = 1
        for change in _swaps(set(row.words), place):
            swaps += np.outer(change, change)
    weights, bias = _train(x, np.array([r.y for r in data]), swap_penalty * swaps)
    return ToxicityModel(dict(zip(vocabulary, weights.tolist())), bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Append a score from 0 to 1 for each whole text; null and empty texts get the score of no words.

    All columns are kept, and one already named `output` is replaced.
    """
    docs = docs.drop(output) if output != text else docs
    names = [*docs.columns, output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                scores = pa.array([model.score(t) for t in part.column(text).to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], names=names)

    return docs.mapInArrow(run, docs.withColumn(output, F.lit(0.0)).schema)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = [sorted(set(WORD.findall(t.lower()))) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("y"), pa.array(found, pa.list_(pa.string()))], names=["y", "words"])


def _telling_words(found: DataFrame, rows: int, positive: int, limit: int) -> list[str]:
    """The words most associated with either label, and all identity terms that occur."""
    rate = positive / rows
    identity = [w for kind in IDENTITY_TERMS for w in kind]
    spread = (F.col("n") * rate * (1 - rate)) ** 0.5
    counts = (found.select("y", F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), F.sum("y").alias("toxic")).where((F.col("n") >= 3) | F.col("word").isin(identity))
              .withColumn("z", F.try_divide(F.col("toxic") - F.col("n") * rate, spread)))
    telling = counts.where("abs(z) >= 4").orderBy(F.desc(F.abs("z")), "word").limit(limit)
    return sorted({r.word for r in telling.union(counts.where(F.col("word").isin(identity))).select("word").collect()})


def _swaps(present: set[str], place: dict[str, int]) -> Iterator[np.ndarray]:
    """How each swap of one identity term for another of its kind changes the words that are present."""
    for kind in IDENTITY_TERMS:
        known = [w for w in kind if w in place]
        for old in present.intersection(known):
            for new in known:
                if new not in present:
                    change = np.zeros(len(place))
                    change[place[old]], change[place[new]] = -1, 1
                    yield change


def _train(x: np.ndarray, y: np.ndarray, penalty: np.ndarray, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Newton's method for logistic loss + ridge * |w|^2 / 2 + w' penalty w / 2; the last column's weight is free.

    The rows are turned into numbers a part at a time, which keeps the memory small.
    """
    fixed = np.zeros((x.shape[1],) * 2)
    fixed[:-1, :-1] = penalty + ridge * np.eye(len(penalty))
    fixed[-1, -1] = 1e-3
    parts = [slice(i, i + 2_000) for i in range(0, len(x), 2_000)]
    sign = np.where(y == 1, -1, 1)

    def loss(w: np.ndarray) -> float:
        return sum(np.logaddexp(0, sign[i] * (x[i] @ w)).sum() for i in parts) + w @ fixed @ w / 2

    w = np.zeros(x.shape[1])
    for _ in range(50):
        slope, curve = fixed @ w, fixed.copy()
        for i in parts:
            rows = x[i].astype(np.float32)
            p = _sigmoid(rows @ w)
            slope += (p - y[i]) @ rows
            curve += (rows * (p * (1 - p))[:, None].astype(np.float32)).T @ rows
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _sigmoid(z):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))
