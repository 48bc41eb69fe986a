"""Quality classifier: logistic regression on hashed word n-grams.

Texts are cut into runs of letters and digits and runs of other signs; single
runs and pairs are hashed to weights, and a run that repeats the one before has a
weight of its own.  A document's score is the sigmoid of the mean weight.  The
weights are learned with follow-the-regularised-leader updates, one document at a time,
on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.words import RUNS, hashed_words, ngram_hashes

BUCKETS = 1 << 18
#: Labelled documents that the weights are learned from at most.
SAMPLE = 6000
_REPEAT = 0  # bucket of a run equal to the one before
_TEXTS = 512


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all texts' single runs and pairs, and where each text's begin."""
    runs, bounds = hashed_words(texts, lower=False, kinds=RUNS)
    pairs = ngram_hashes(np.append(runs, np.uint64(0)), 2) if len(runs) else runs
    pairs = pairs % np.uint64(BUCKETS - 1) + np.uint64(1)
    if len(runs):
        pairs[:-1][runs[1:] == runs[:-1]] = _REPEAT
        ends = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        pairs[ends] = runs[ends] % np.uint64(BUCKETS - 1) + np.uint64(1)  # the last run of a text has no successor
    both = np.empty(2 * len(runs), np.int64)
    both[0::2], both[1::2] = runs % np.uint64(BUCKETS - 1) + np.uint64(1), pairs
    return both, 2 * bounds


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    scale: float = 30.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance of good quality of every text; a text without words gets that of the bias alone."""
        at, bounds = features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[at], dtype=np.float64)])
        counts = np.diff(bounds)
        return _sigmoid(self.bias + self.scale * (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(counts, 1))


def fit(rows: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 0.3, l1: float = 1e-4, l2: float = 1e-3, scale: float = 30.0) -> QualityModel:
    """Learn from (buckets, label) rows in the given order; without rows every score is 0.5."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def leader(at):
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((1 + np.sqrt(n[at])) / alpha + l2))

    counted = []
    for buckets, label in rows:
        at, counts = np.unique(buckets, return_counts=True)
        counted.append((np.append(at, BUCKETS), np.append(scale * counts / max(1, len(buckets)), 1.0), label))
    for _ in range(epochs):
        for at, x, label in counted:
            w = leader(at)
            g = (_sigmoid(w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    weights = leader(np.arange(BUCKETS + 1))
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]), scale)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on up to ``sample`` rows of ``labels`` (``doc_id, quality``), taken by a hash of the id."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(at, _TEXTS)
                buckets, bounds = features(some.column("text"))
                own = [buckets[a:b].astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch({"doc_id": some.column("doc_id"), "quality": some.column("quality"), "buckets": pa.array(own, pa.binary())})

    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality").cast("int")).alias("quality"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    rows = texts.mapInArrow(run, "doc_id long, quality int, buckets binary").toArrow().to_pylist()
    rows = sorted({r["doc_id"]: r for r in sorted(rows, key=lambda r: r["buckets"])}.values(), key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["doc_id"]))
    return fit([(np.frombuffer(r["buckets"], "<i4"), r["quality"]) for r in rows])


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its text alone."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(at, _TEXTS)
                yield pa.record_batch({"doc_id": some.column("doc_id"), "score": pa.array(model.score(some.column("text")))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")
